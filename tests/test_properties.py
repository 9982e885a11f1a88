"""Laws of the comparison over real tables: self-diffs, side swaps, symmetry, order independence."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from logdelta.operators import deltas
from logdelta.plans import jobs
from logdelta.plans.context import RunDiff
from logdelta.sources.runs import normalize_runs
from logdelta.tables import Tables

from .conftest import sf_dir


def _pairs(spark, root):
    runs = normalize_runs(Tables(spark, root).workflow_runs)
    w = Window.partitionBy("workflow_id").orderBy("created_at", "run_id")
    return runs.select(F.col("run_id").alias("pair_id"), F.lag("run_id").over(w).alias("baseline_run_id"), "run_id").where(
        F.col("baseline_run_id").isNotNull()
    )


def test_self_pairs_are_clean(spark):
    root = sf_dir("sf0.001")
    runs = normalize_runs(Tables(spark, root).workflow_runs)
    selves = runs.select(F.col("run_id").alias("pair_id"), F.col("run_id").alias("baseline_run_id"), "run_id")
    got = jobs.diff_pairs(spark, Tables(spark, root).log_lines, selves).collect()
    assert len(got) == runs.count()
    assert all(r.state == "clean" and r.total_changes == 0 and r.js_divergence == 0.0 for r in got)


def test_swapping_sides_swaps_new_and_vanished(spark):
    root = sf_dir("sf0.001")
    pairs = _pairs(spark, root)
    swapped = pairs.select("pair_id", F.col("run_id").alias("baseline_run_id"), F.col("baseline_run_id").alias("run_id"))
    lines = Tables(spark, root).log_lines
    a = RunDiff(lines, None, None, user_pairs=pairs)
    b = RunDiff(lines, None, None, user_pairs=swapped)
    new_a = sorted(map(tuple, deltas.new_templates(a.deltas).select("run_id", "template_id", F.col("current_count")).collect()))
    van_b = sorted(map(tuple, deltas.vanished_templates(b.deltas).select("run_id", "template_id", F.col("previous_count")).collect()))
    assert new_a == van_b and new_a
    js_a = {r.run_id: r.js_divergence for r in a.divergences.collect()}
    js_b = {r.run_id: r.js_divergence for r in b.divergences.collect()}
    assert js_a.keys() == js_b.keys()
    assert all(abs(js_a[k] - js_b[k]) < 1e-12 and 0.0 <= js_a[k] <= 1.0 for k in js_a)


def test_permuting_and_repartitioning_changes_nothing(spark):
    root = sf_dir("odd")
    t = Tables(spark, root)
    base = jobs.run_summary(RunDiff(t.log_lines, t.workflow_runs, t.artifacts))
    shuffled = jobs.run_summary(
        RunDiff(
            t.log_lines.orderBy(F.rand(3)).repartition(5),
            t.workflow_runs.orderBy(F.rand(4)).repartition(3),
            t.artifacts.repartition(2),
        )
    )
    assert sorted(map(tuple, base.collect()), key=repr) == sorted(map(tuple, shuffled.collect()), key=repr)


def test_whole_job_agrees_with_parts(spark):
    root = sf_dir("odd")
    whole = {r.run_id: r for r in jobs.diff_all_runs(spark, root).collect()}
    verdicts = {r.run_id: r for r in jobs.run_verdicts(spark, root).collect()}
    assert whole.keys() == verdicts.keys()
    assert all(whole[k].state == verdicts[k].state and whole[k].total_changes == verdicts[k].total_changes for k in whole)
    ranked = {r.run_id: r for r in jobs.rank_changes(spark, root).where("rank = 1").collect()}
    assert all(whole[k].top_template_id == (ranked[k].template_id if k in ranked else None) for k in whole)


def test_backfill_ranges_compose(spark):
    root = sf_dir("sf0.001")
    one = jobs.backfill_verdicts(spark, root, "2026-03-01", "2026-06-01")
    from logdelta.session import run_dir

    path = run_dir(spark, "verdicts_by_day")
    jobs.backfill(spark, root, path, "2026-03-01", "2026-04-15")
    jobs.backfill(spark, root, path, "2026-04-15", "2026-06-01")
    twice = jobs.backfill(spark, root, path, "2026-04-15", "2026-06-01")
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, twice.union(jobs.backfill(spark, root, path, "2026-03-01", "2026-04-15")).collect()))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, spark.read.parquet(path).select(*one.columns).collect()))


def test_lineage_agrees_with_pairs(spark):
    root = sf_dir("odd")
    lineage = {r.run_id: r for r in jobs.baseline_lineage(spark, root).collect()}
    pairs = {r.run_id: r.baseline_run_id for r in jobs.resolve_baselines(spark, root).collect()}
    for run, base in pairs.items():
        if base is None:
            assert (lineage[run].depth, lineage[run].root_run_id) == (0, run)
        else:
            assert lineage[run].depth == lineage[base].depth + 1
            assert lineage[run].root_run_id == lineage[base].root_run_id


def test_approximations_within_bounds(spark):
    root = sf_dir("odd")
    d = RunDiff.load(spark, root)
    exact = {
        (r.workflow_id, r.day): r.n
        for r in d.profile_rows.join(d.runs, "run_id")
        .groupBy("workflow_id", F.to_date("created_at").alias("day"))
        .agg(F.count_distinct("template_id").alias("n"))
        .collect()
    }
    approx = {(r.workflow_id, r.day): r.approx_templates for r in jobs.approx_distinct_templates(spark, root).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    lengths = {}
    for r in d.runs.join(d.stats, "run_id", "left").select("workflow_id", F.coalesce("lines_observed", F.lit(0)).alias("n")).collect():
        lengths.setdefault(r.workflow_id, []).append(r.n)
    for r in jobs.approx_log_length_quantiles(spark, root).collect():
        xs = sorted(lengths[r.workflow_id])
        assert r.runs == len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = max(0, int(-(-q * len(xs) // 1)) - 1)
            ranks = [i for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(i - exact_rank) for i in ranks) <= max(1, 0.01 * len(xs))
