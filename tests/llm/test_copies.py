"""Exact duplicates against a comparison of the plain texts."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logdelta.llm import copies


def _plain(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    found = []
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        keep = max(known) if known else None
        digest = hashlib.sha256(text.encode()).hexdigest()
        found += [(i, keep, len(ids), digest) for i in ids]
    return sorted(found, key=repr)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["alpha", "better", "común", "gamma", "letter", "漢字", "𝒳𝒳", "\n", "ß", "hill"]
    long = " ".join(rng.choice(words) for _ in range(60_000))
    some = [" ".join(rng.choice(words) for _ in range(n)) for n in (1, 5, 400, 3000)]
    return [None, "", " ", "a", "A", "a ", long, long, long + "x", "x" + long, "ab" * 20_000, "ab" * 20_000, *some, *some, *["same"] * 50]


@pytest.mark.parametrize("kinds", [None, 3])
def test_groups_equal_those_of_plain_texts(spark, monkeypatch, texts, kinds):
    if kinds:  # so few hashes that most chunks clash
        monkeypatch.setattr(copies, "_identifier", lambda chunk: F.pmod(F.xxhash64(chunk), F.lit(kinds)))
        monkeypatch.setattr(copies, "SHORTEST", 16)
    rows = [*enumerate(texts), (3, "a"), (3, "a"), (None, "a"), (None, "alone"), (None, "alone")]
    table = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, row int, ids string")
    got = copies.exact_duplicates(spark, table.repartition(5)).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=repr) == _plain(rows)
    kept = [r for r in got if r.kept]
    assert all(r.doc_id == r.keep_id for r in kept)
    assert len(kept) == len({r.text_sha256 for r in got}) == len({r.text_sha256 for r in kept})


def test_hot_groups_give_the_same_rows(spark, monkeypatch, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    usual = copies.exact_duplicates(spark, table).collect()
    monkeypatch.setattr(copies.join_counted, "__defaults__", (3,))
    assert sorted(copies.exact_duplicates(spark, table).collect()) == sorted(usual)


def test_chunks_join_to_the_text_and_meet_again_after_an_insertion(spark, texts):
    long = texts[6]
    table = spark.createDataFrame([(t or "",) for t in texts] + [(long[:5000] + "inserted" + long[5000:],)], "text string")
    found = [r.c for r in table.select(copies.chunks(F.col("text")).alias("c")).collect()]
    assert ["".join(c) for c in found] == [r.text for r in table.collect()]
    assert all(len(c) <= copies.LONGEST for chunks in found for c in chunks)
    assert len(set(found[6]) - set(found[-1])) < len(found[6]) / 10


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert copies.exact_duplicates(spark, empty).collect() == []
