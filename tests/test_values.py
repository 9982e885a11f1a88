from pyspark.sql import functions as F

from logdelta.functions import template_id
from logdelta.functions.text import pack_id, unpack_id
from logdelta.operators.deltas import branching_deltas, entropy_changes
from logdelta.operators.values import changed_values, held_values, with_values


def test_changed_values_are_found_without_sorting_lines(spark):
    logs = {1: ["tool v1 took 5s", "tool v1 took 6s"], 2: ["tool v1 took 5s"], 3: ["tool v2 took 5s", "tool v2 took 7s"]}
    lines = spark.createDataFrame([(run, line) for run, log in logs.items() for line in log], "run_id long, line string")
    runs = spark.range(1, 4).select(
        F.col("id").alias("run_id"), F.lit(1).alias("workflow_id"), F.lit("main").alias("base_branch"), F.timestamp_seconds("id").alias("created_at")
    )
    held = held_values(lines)
    assert "SortAggregate" not in held._jdf.queryExecution().executedPlan().toString()
    found = with_values(changed_values(runs, held, 2), lines)
    assert [(r.run_id, r.position, r.previous_value, r.value, r.held_runs) for r in found.collect()] == [(3, 1, "v1", "v2", 2)]


def test_packed_ids_are_short_and_give_back_any_text(spark):
    texts = ["a", "", "h:xyz", "h:" + "A" * 32, "x" * 16, "start\u00e9", "h:" + "0" * 32 + " h:" + "1" * 32]
    ids = spark.createDataFrame([(t,) for t in texts], "id string")
    ids = ids.union(ids.select(template_id("id"))).withColumn("packed", pack_id("id"))
    rows = ids.select("id", unpack_id("packed").alias("again"), F.octet_length("packed").alias("size")).collect()
    assert [r.again for r in rows] == [r.id for r in rows]
    assert [r.size == 16 for r in rows] == [False] * len(texts) + [True] * len(texts)


def test_branching_follows_from_the_probabilities_of_both_sides(spark):
    bigrams = [(1, "a", "b", 0.5, 1.0), (1, "a", "c", 0.5, None), (1, "b", "a", None, 1.0)]
    df = spark.createDataFrame(bigrams, "run_id long, src string, dst string, previous_probability double, current_probability double")
    assert sorted(map(tuple, branching_deltas(df).collect())) == [(1, "a", 1.0, 0.0, -1.0), (1, "b", 0.0, 0.0, 0.0)]


def test_moved_entropies_are_found_without_unchanged_bigrams(spark):
    bigrams = [
        (1, "moved", "a", 0.25, 0.5), (1, "moved", "b", 0.25, 0.5), (1, "moved", "c", 0.5, None),
        (1, "same", "a", 0.25, 0.25), (1, "same", "b", 0.75, 0.75),
        (1, "other successor", "a", 1.0, None), (1, "other successor", "b", None, 1.0),
        (1, "partly", "a", 0.5, 0.5), (1, "partly", "b", 0.5, 0.25), (1, "partly", "c", None, 0.25),
        (None, None, None, 0.5, None), (None, None, "a", 0.5, 1.0),
    ]
    df = spark.createDataFrame(bigrams, "run_id long, src string, dst string, previous_probability double, current_probability double")
    kept = entropy_changes(df)
    # Probabilities of a half and a quarter add the same to an entropy.
    assert {(r.src, r.dst) for r in kept.collect()} == {("moved", "c"), ("partly", "c"), (None, None), (None, "a")}
    moved = [{(r.run_id, r.template_id): r.delta_bits for r in branching_deltas(x).where("abs(delta_bits) > 1e-9").collect()} for x in (df, kept)]
    assert moved[0] == moved[1] == {(1, "moved"): -0.5, (1, "partly"): 0.5, (None, None): -1.0}
