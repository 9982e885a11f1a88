"""Order-dependent steps split into line blocks give the same result as one window per run."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from logdelta.operators.blocks import with_next, with_next_in_block, with_position
from logdelta.operators.sequences import first_departures, successions, template_ngrams, transition_probabilities, transitions_of_lines


def _lines(spark):
    rnd = random.Random(7)
    rows = []
    for run in range(4):
        n = [0, 1, 37, 250][run]
        nos = sorted(rnd.sample(range(n * 5 + 1), n))  # gaps in line numbers
        rows += [(run, no, f"t{rnd.randint(0, 4)}") for no in nos]
    return spark.createDataFrame(rows, "run_id long, line_no long, template_id string")


def test_with_next_matches_lead(spark):
    df = _lines(spark)
    expected = df.withColumn("nxt", F.lead("template_id").over(Window.partitionBy("run_id").orderBy("line_no")))
    for block in (1, 3, 16, 1 << 20):
        got = with_next(df, "run_id", "line_no", "template_id", "nxt", block)
        assert sorted(map(tuple, got.select(*expected.columns).collect())) == sorted(map(tuple, expected.collect()))


def test_transitions_of_blocks_match_those_of_whole_runs(spark):
    df = _lines(spark)
    expected = sorted(map(tuple, transition_probabilities(template_ngrams(df, 1 << 20)).collect()))
    for block in (1, 3, 16, 1 << 20):
        placed = with_next_in_block(df.union(df), "run_id", "line_no", "template_id", "next_id", block, replayed=True)
        assert placed.count() == df.count()
        assert sorted(map(tuple, transitions_of_lines(placed).collect())) == expected


def test_successions_count_replayed_lines_once(spark):
    df = _lines(spark)
    unnumbered = spark.createDataFrame([(3, None, None)], df.schema)
    df = df.union(unnumbered).withColumn("is_error", F.lit(False))
    for block in (3, 1 << 20):
        once, replayed = successions(df, "run_id", block), successions(df.union(df), "run_id", block, replayed=True)
        assert set(map(tuple, replayed.collect())) == set(map(tuple, once.collect()))
        assert once.agg(F.sum("n")).first()[0] == df.count()


def test_a_block_is_gathered_once_for_replays_and_order(spark):
    placed = with_next_in_block(_lines(spark), "run_id", "line_no", "template_id", "next_id", 16, replayed=True)
    plan = placed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_with_position_matches_row_number(spark):
    df = _lines(spark)
    expected = df.withColumn("pos", (F.row_number().over(Window.partitionBy("run_id").orderBy("line_no")) - 1).cast("long"))
    for block in (1, 7, 1 << 20):
        got = with_position(df, "run_id", "line_no", "pos", block)
        assert sorted(map(tuple, got.select(*expected.columns).collect())) == sorted(map(tuple, expected.collect()))


def test_ngrams_ignore_block_size(spark):
    df = _lines(spark)
    a = sorted(map(tuple, template_ngrams(df, 5).collect()))
    b = sorted(map(tuple, template_ngrams(df, 1 << 20).collect()))
    assert a == b and len(a) == 36 + 249


@pytest.mark.parametrize("size", [2, 3, 6])
def test_longer_sequences_match_a_plain_version(spark, size):
    df = _lines(spark)
    logs = defaultdict(list)
    for r in sorted(df.collect()):
        logs[r.run_id].append((r.line_no, r.template_id))
    expected = sorted(
        (run, log[i][0], " ".join(t for _, t in log[i : i + size - 1]), log[i + size - 1][1])
        for run, log in logs.items() for i in range(len(log) - size + 1)
    )
    for block in (1, 7, 40, 1 << 20):
        assert sorted(map(tuple, template_ngrams(df, block, size).collect())) == expected


def test_departures_come_earlier_with_longer_sequences(spark):
    logs = {1: "abcabd", 2: "abcabd", 3: "abdabc", 4: "", 5: "abcab"}
    lines = spark.createDataFrame([(run, 10 * i, t) for run, log in logs.items() for i, t in enumerate(log)], "run_id long, line_no long, template_id string")
    pairs = spark.createDataFrame([(run, 1) for run in (2, 3, 4, 5)], "run_id long, baseline_run_id long")
    for block in (3, 1000):
        got = {(r.run_id, r.length): tuple(r)[2:] for r in first_departures(pairs, lines, (1, 2, 3), block).collect()}
        assert [got[2, n] for n in (1, 2, 3)] == [(False, 6, None, None)] * 3
        assert [got[3, n] for n in (1, 2, 3)] == [(False, 6, None, None), (True, 3, 30, "a"), (True, 3, 30, "a")]
        assert [got[4, n] for n in (1, 2, 3)] == [(False, 0, None, None), (True, 0, None, None), (True, 0, None, None)]
        assert [got[5, n] for n in (1, 2, 3)] == [(False, 5, None, None), (True, 5, None, None), (True, 5, None, None)]


def test_sequences_are_compared_without_their_text(spark):
    lines = spark.createDataFrame([(run, i, t) for run in (1, 2) for i, t in enumerate("abcab")], "run_id long, line_no long, template_id string")
    found = first_departures(spark.createDataFrame([(2, 1)], "run_id long, baseline_run_id long"), lines, (2,), 3)
    stored = {file.rpartition("/")[0] for file in found.inputFiles() if "seen_sequences" in file}
    assert len(stored) == 1
    assert {kind for _, kind in spark.read.parquet(*stored).dtypes} <= {"int", "bigint"}


def test_replays_are_dropped_where_the_next_row_is_found(spark):
    rows = [(1, n, f"v{n}") for n in (0, 1, 2, 5, 9) for _ in range(1 + n % 3)] + [(2, 0, "w"), (2, 0, "w")]
    df = spark.createDataFrame(rows, "k long, n long, v string")
    placed = with_next_in_block(df, "k", "n", "v", "next", 4, replayed=True)
    got = sorted(((r.k, r.n, r.v, r.next) for r in placed.collect()), key=repr)
    assert got == [(1, 0, "v0", "v1"), (1, 1, "v1", "v2"), (1, 2, "v2", None), (1, 5, "v5", None), (1, 9, "v9", None), (2, 0, "w", None)]
    # One pass over the sorted rows does both; an aggregate would go through them once more.
    assert "Aggregate" not in placed._jdf.queryExecution().optimizedPlan().toString()
