"""The phase of a run (setup, build, test and so on) that a change belongs to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .asof import latest_before


def template_phases(lines: DataFrame, run_steps: DataFrame, block_size: int) -> DataFrame:
    """Lines of each template in each phase of its run: ``run_id``, ``template_id``, ``phase``, ``n``.

    A line (``run_id``, ``line_no``, ``template_id``) belongs to the last step that began at or before it. Phases are read in lower
    case without surrounding spaces; lines before the first step or of a step without a phase are left out. Rows that
    repeat a step are copies.
    """
    steps = run_steps.where("first_line_no is not null").dropDuplicates(["run_id", "step_no"]).select(
        "run_id", F.col("first_line_no").alias("line_no"), F.col("step_no").cast("long").alias("step_no"),
        # Never null, so that a step without a phase hides the steps before it.
        F.coalesce(F.lower(F.trim("phase")), F.lit("")).alias("phase"),
    )
    after_all_steps = F.lit((1 << 63) - 1)
    probes = lines.select("run_id", "line_no", after_all_steps.alias("step_no"), F.struct("run_id", "template_id").alias("place"))
    phased = latest_before(
        probes, steps, keys=["run_id"], order=["line_no", "step_no"], bucket=F.floor(F.col("line_no") / block_size), probe_id="place",
        value="phase", out="phase",
    )
    return phased.where("phase <> ''").groupBy("place", "phase").agg(F.count(F.lit(1)).alias("n")).select("place.*", "phase", "n")


def change_phases(ranked: DataFrame, templated: DataFrame, run_steps: DataFrame, block_size: int) -> DataFrame:
    """The phase in which the lines of each ranked change differ most between its two runs.

    One row per change: ``run_id``, ``rank``, ``template_id``, ``phase``, and the template's lines in that phase of the baseline
    run (``previous_count``) and of the run (``current_count``). Of equal differences the first phase in
    binary order counts; null and 0 if no phase differs.
    """
    side = {"previous_count": "baseline_run_id", "current_count": "current_run_id"}
    changed = None
    for log in side.values():
        keys = ranked.select(F.col(log).alias("run_id"), "template_id")
        changed = keys if changed is None else changed.unionByName(keys)
    lines = templated.select("run_id", "line_no", "template_id").join(changed.distinct(), ["run_id", "template_id"], "left_semi")
    phases = template_phases(lines, run_steps, block_size)

    counted = None
    for name, log in side.items():
        other = next(c for c in side if c != name)
        found = ranked.select("run_id", "rank", "template_id", F.col(log).alias("log")).join(
            phases.withColumnRenamed("run_id", "log"), ["log", "template_id"]
        ).select("run_id", "rank", "phase", F.col("n").alias(name), F.lit(0).cast("long").alias(other))
        counted = found if counted is None else counted.unionByName(found)
    sums = counted.groupBy("run_id", "rank", "phase").agg(*[F.sum(c).alias(c) for c in side])
    difference = F.abs(F.col("current_count") - F.col("previous_count"))
    largest = F.min(F.struct((-difference).alias("order"), "phase", *side)).alias("best")
    best = sums.where(difference > 0).groupBy("run_id", "rank").agg(largest)
    return ranked.select("run_id", "rank", "template_id").join(best, ["run_id", "rank"], "left").select(
        "run_id", "rank", "template_id", "best.phase", *[F.coalesce(f"best.{c}", F.lit(0)).alias(c) for c in side]
    )
