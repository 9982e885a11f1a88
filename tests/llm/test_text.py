"""Line removal, shards, benchmark passages and packing against plain versions of their rules."""

import hashlib
import random
import unicodedata
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from logdelta.llm import decontaminate, lines, packing, queries, shards

ODD = [None, "", "\n", " ", "a line that is long enough\n\nA LINE that is long enough \n", "É a line with an accent\né a line with an accent"]


def _docs(spark, texts):
    rows = [(i * 3, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, hash string, n_dropped int").repartition(5)


def _line_texts():
    rng = random.Random(4)
    pool = [f"shared line number {i}" for i in range(30)] + ["short"]
    texts = list(ODD)
    for i in range(200):
        own = [f"own line {i} {n}" for n in range(rng.randrange(4))]
        some = own + rng.sample(pool, rng.randrange(6)) + ["\tA very common line\r"] * rng.randrange(3)
        rng.shuffle(some)
        texts.append("\n".join(some))
    return [*texts, "\n".join(f"line {i} of many" for i in range(5000)), "\n".join(f"line {i} of many" for i in range(0, 9000, 2))]


@pytest.mark.parametrize("common", [1000, 10**9])
def test_repeated_lines_go_from_all_but_the_first_document(spark, monkeypatch, common):
    monkeypatch.setattr(lines, "COMMON", common)
    texts = _line_texts()
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in lines.drop_repeated_lines(spark, _docs(spark, texts)).collect()}

    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))

    first, expected = {}, {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
    for i, text in enumerate(texts):
        all_lines = (text or "").split("\n")
        kept = [line for line in all_lines if len(key(line)) < 10 or first[key(line)] == i]
        expected[i * 3] = ("\n".join(kept), len(all_lines), len(all_lines) - len(kept))
    assert got == expected


def test_bitmaps_of_long_documents_have_no_gaps(spark):
    """Repeated lines far apart in a document of many lines."""
    repeated = {0, 63, 64, 1000, 9_999}
    texts = ["\n".join(f"a repeated line {i}" for i in repeated)]
    texts.append("\n".join(f"a repeated line {i}" if i in repeated else f"a line of its own {i}" for i in range(20_000)))
    (found,) = lines.keep_bitmaps(spark, _docs(spark, texts)).collect()
    dropped = {64 * at + bit for at, word in enumerate(found.keep) for bit in range(64) if not word >> bit & 1}
    assert (dropped, found.n_dropped, len(found.keep)) == (repeated, 5, 157)


def test_shards_are_gapless_balanced_and_whole(spark):
    texts = ODD + [f"text {i} " * (i % 40) for i in range(3000)] + ["the same text"] * 3000
    found = shards.byte_shards(spark, _docs(spark, texts), shards=8).collect()
    assert Counter(r.doc_id for r in found) == Counter(i * 3 for i in range(len(texts)))
    by, slots = Counter(), defaultdict(list)
    for r in found:
        text = (texts[r.doc_id // 3] or "").encode()
        assert (r["size"], r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        by[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(by) == set(range(8)) and max(by.values()) < 1.03 * min(by.values())


def test_equal_texts_share_a_shard(spark):
    """Copies of all sizes up to half a shard, beside one text with a third of all bytes."""
    texts = [f"text {i} of a few words" for i in range(4000) for _ in range(1 + i % 3)]
    texts += [f"common text {i} " * 5 for i in range(12) for _ in range(40 * i)] + ["the most common text of all " * 2] * 4000
    found = shards.byte_shards(spark, _docs(spark, texts), shards=8).collect()
    places, by = defaultdict(set), Counter()
    for r in found:
        places[texts[r.doc_id // 3]].add(r.shard)
        by[r.shard] += r["size"]
    split = {text for text, where in places.items() if len(where) > 1}
    assert len(found) == len(texts) and split == {texts[-1]}
    assert max(by.values()) < 1.02 * min(by.values())


def test_benchmark_passages_are_found_with_few_edits_only(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randrange(2, 9)))
    items = [" ".join(word() for _ in range(40)) for _ in range(20)]
    noise = lambda n: " ".join(word() for _ in range(n))
    texts, expected = list(ODD), set()
    for i in range(120):
        item = i % 20
        passage = list(items[item])
        kind = i % 4
        for _ in range((0, 6, 90, 3)[kind]):
            passage[rng.randrange(len(passage))] = rng.choice("xyz")
        shown = "".join(passage).upper().replace(" ", ", ") if kind == 3 else "".join(passage)
        texts.append(f"{noise(rng.randrange(300))} {shown}. {noise(20)}")
        if kind != 2:
            expected.add(((len(texts) - 1) * 3, item))
    texts.append(" ".join([noise(60_000), items[0], noise(9)]))
    expected.add(((len(texts) - 1) * 3, 0))
    texts.append(items[1][: len(items[1]) // 3])  # a part of a passage is no leak
    rows = [*enumerate(items), (98, None), (99, "too short")]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    found = decontaminate.benchmark_matches(spark, _docs(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    exact = next(r for r in found if r.edits == 0)
    words = decontaminate.normalized(texts[exact.doc_id // 3]).split()
    assert " ".join(words[exact.first_word :][: exact.n_words]) == items[exact.item_id]
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.benchmark_matches(spark, _docs(spark, texts), nothing).collect() == []


def test_benchmark_passages_are_found_whatever_their_typography(spark):
    # Made-up passages.
    items = [
        "the quick brown fox isn't able to jump over the lazy dog on a cold day in may so it goes home to eat",
        "où est passée la clé de l'école déjà fermée où le garçon a été élevé près de la forêt après l'été",
        "быстрая лиса прыгает через ленивую собаку и бежит домой чтобы поесть горячего супа",
        "敏捷的棕色狐狸跳过了懒狗然后回家吃饭因为天气很冷所以它想喝一碗热汤再睡觉明天早上它还要去森林里找朋友",
    ]
    shown = [
        items[0].replace(" ", "\u00a0"),
        items[0].replace(" ", "\u201d \u2014 \u201c").replace("'", "\u2019").upper(),
        items[1].replace(" ", "\u202f\u00bb "),
        unicodedata.normalize("NFD", items[1]),
        items[2].upper().replace(" ", "\u2026 "),
        items[3],
        items[1].replace("é", "e", 9),  # nine edits of one character each
    ]
    texts = [f"Some words “before” it: {s}. And after" for s in shown] + ["быстрая собака " * 30]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = decontaminate.benchmark_matches(spark, _docs(spark, texts), benchmark).collect()
    assert {(r.doc_id // 3, r.item_id, r.edits) for r in found} == {
        (0, 0, 0), (1, 0, 0), (2, 1, 0), (3, 1, 0), (4, 2, 0), (5, 3, 0), (6, 1, 9)
    }
    assert {r.first_word for r in found} == {4}


def test_short_benchmark_items_are_found_as_whole_words(spark):
    # Made-up items, two of them alike but for punctuation.
    items = ["Capital of Peru: Lima", "yes", "capital of Peru? Lima!", "...", "什么是河", "a b"]
    texts = ["The capital of Peru, Lima.", "the capital of peru limab", "eyes yesterday", "Well, YES - yes", "什么是河？ a-b a", None, "", "a c b"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontaminate.benchmark_matches(spark, _docs(spark, texts), benchmark).collect()
    assert {(r.doc_id // 3, r.item_id, r.edits, r.first_word, r.n_words) for r in found} == {
        (0, 0, 0, 1, 4), (0, 2, 0, 1, 4), (3, 1, 0, 1, 1), (4, 4, 0, 0, 1), (4, 5, 0, 1, 2)
    }
    assert len(found) == 5


def test_banded_distance_is_the_edit_distance_to_the_best_part():
    rng = random.Random(6)
    for _ in range(200):
        passage = [rng.choice(b"ab") for _ in range(rng.randrange(1, 12))]
        text = [rng.choice(b"ab") for _ in range(rng.randrange(0, 15))]
        row = [0] * (len(text) + 1)
        for letter in passage:
            new = [row[0] + 1]
            for t, other in enumerate(text):
                new.append(min(row[t] + (letter != other), row[t + 1] + 1, new[-1] + 1))
            row = new
        found, _ = decontaminate.banded_distance(np.array(passage, np.uint8), np.array(text, np.uint8), -15, 20, 6)
        assert found == min(row) or found > 6 < min(row)


def test_vocabulary_gives_the_ids_of_the_tokenizers_library():
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(queries.tokenizer_path())
    known.encode_special_tokens = True
    fast = packing.byte_tokenizer(packing.byte_vocabulary(queries.tokenizer_path()))
    for text in ["", " ", "It's 12,345 naïve\n\n  tests\t<|endoftext|> \r\n", "ÄÖÜ ñandú 漢字 🙂‍↔️ \x00\x7f  x", *map(str, ODD[1:])]:
        assert fast.encode_ordinary(text) == known.encode(text, add_special_tokens=False).ids


def test_long_white_space_gives_the_ids_of_the_tokenizers_library():
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(queries.tokenizer_path())
    known.encode_special_tokens = True
    fast = packing.byte_tokenizer(packing.byte_vocabulary(queries.tokenizer_path()))
    run = " " * 1_200_000
    mixed = "\n\t \u00a0\u3000" * 12_000
    for text in [run, f"a{run}b", f"a {run}\n1{mixed}", f"{mixed}\x1c{mixed}.", f"a{mixed}\n", " " * packing.LONG_RUN + "x"]:
        assert packing.text_ids(fast, text) == known.encode(text, add_special_tokens=False).ids


def test_every_id_is_packed_once(spark):
    texts = ODD + [f"text {i} " * (i % 70) for i in range(400)] + ["long " * 5000]
    found = packing.pack(spark, _docs(spark, texts), queries.tokenizer_path()).collect()
    fast = packing.byte_tokenizer(packing.byte_vocabulary(queries.tokenizer_path()))
    ids = {i * 3: np.array([*fast.encode_ordinary(t or ""), 0], "<u4") for i, t in enumerate(texts)}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        assert r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length, r.sequence_tokens, r.tier))
    for spans, total in ((pieces[d], len(ids[d])) for d in ids):
        assert [s for s, _ in sorted(spans)] == [0, *np.cumsum([n for _, n in sorted(spans)])[:-1]]
        assert sum(n for _, n in spans) == total
    padding = 0
    for spans in sequences.values():
        spans.sort()
        assert [s[0] for s in spans] == [0, *np.cumsum([s[1] for s in spans])[:-1]]
        used = sum(s[1] for s in spans)
        assert {s[2] for s in spans} == {used} and used <= spans[0][3] <= 1024
        padding += spans[0][3] - used
    assert padding <= 5 * 1024


@pytest.mark.parametrize("run", [
    lambda s, d: lines.drop_repeated_lines(s, d),
    lambda s, d: shards.byte_shards(s, d),
    lambda s, d: packing.pack(s, d, queries.tokenizer_path()),
])
def test_no_documents(spark, run):
    assert run(spark, _docs(spark, [])).collect() == []
