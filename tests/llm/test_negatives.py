"""Hard negatives against a plain search, and the recursive matrix product against the direct one."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from logdelta.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def _plain(rows, anchors, keep=5):
    known = {}
    for vec_id, vector, label, _ in rows:
        if None in (vec_id, vector, label) or not all(x is not None and math.isfinite(x) for x in vector):
            continue
        known[vec_id] = min(known.get(vec_id, (label, vector)), (label, vector))
    scaled = {i: [math.floor(256 * x) for x in np.float32(v).astype(float)] for i, (_, v) in known.items()}
    found = []
    for a in sorted(i for i in known if anchors(i)):
        score = {i: sum(x * y for x, y in zip(scaled[a], v, strict=False)) for i, v in scaled.items()}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and known[i][0] == known[a][0]][:keep]:
            near = [i for i in order if known[i][0] != known[a][0] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            found += [(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(near[:keep], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    made = [(i, rng.normal(size=6).astype(np.float32).tolist(), int(rng.integers(3)), "x") for i in range(600)]
    made += [(i, [0.5] * 6, i % 3, "x") for i in range(600, 900)]  # equal vectors, hence tied scores
    odd = [None, [], [0.0] * 6, [1.0, math.nan], [1.0, math.inf], [1.0, None], [1.0, 2.0], [0.3] * 9]
    made += [(900 + i, v, 0, "x") for i, v in enumerate(odd)]
    return [*made, (910, [1.0] * 6, None, "x"), (None, [1.0] * 6, 1, "x"), made[20], (20, [0.1] * 6, 0, "x"), (20, [0.1] * 6, 2, "x")]


@pytest.mark.parametrize("small", [False, True])
def test_same_as_a_plain_search(spark, monkeypatch, rows, small):
    if small:  # many tiles, files and slices
        for name, value in {"ANCHORS": 4, "CANDIDATES": 40, "FILE_ROWS": 100, "SLICE": 60, "LEAF": 2}.items():
            monkeypatch.setattr(negatives, name, value)
    got = negatives.hard_negatives(spark, spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = _plain(rows, lambda i: i % 20 == 0)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 300


def test_no_vectors_and_no_anchors(spark, rows):
    empty = spark.createDataFrame([], SCHEMA)
    assert negatives.hard_negatives(spark, empty, F.lit(True)).collect() == []
    assert negatives.hard_negatives(spark, spark.createDataFrame(rows, SCHEMA), F.lit(None).cast("boolean")).collect() == []


def test_scores_that_cannot_be_exact_stop_the_job(spark):
    table = spark.createDataFrame([(1, [1e9], 0, "x")], SCHEMA)
    with pytest.raises(ValueError, match="too large"):
        negatives.hard_negatives(spark, table, F.lit(True))


@pytest.mark.parametrize("sides", [(1, 1, 1), (0, 3, 4), (33, 65, 70), (64, 7, 129)])
def test_recursive_product(sides):
    rng = np.random.default_rng(5)
    for largest in (300, 1 << 28):
        a = rng.integers(-largest, largest, sides[:2])
        b = rng.integers(-largest, largest, sides[1:])
        assert (negatives.multiply(a, b, leaf=4) == a @ b).all()
