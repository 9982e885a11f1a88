"""Noise limits learned from a workflow's own green runs, instead of one limit for all."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .blocks import running_sums

# Shares are summed in ranges of this width, so a template of very many runs spreads over many tasks.
SHARE_RANGE = 0.01


def learning_runs(runs: DataFrame, profiles: DataFrame, learned_until: dt.datetime | str) -> DataFrame:
    """Runs that limits are learned from: successful, with a log and created before ``learned_until``."""
    before = F.col("created_at") < F.lit(learned_until).cast("timestamp")
    green = runs.where((F.col("conclusion") == "success") & before & F.col("workflow_id").isNotNull())
    return green.join(profiles.select("run_id"), "run_id", "left_semi").select("run_id", "workflow_id")


def learned_limits(learned_from: DataFrame, profiles: DataFrame) -> DataFrame:
    """The usual shares of each template in the logs of each workflow.

    One row per workflow and template that any of its N runs in ``learned_from`` shows: ``n_runs`` (N), ``low`` and ``high``. These are the shares at the positions N/20 and
    19N/20, rounded up, when the shares of all N runs are sorted; a run without the template has share 0. The row with a null ``template_id`` gives
    N alone, for templates that no run shows.
    """
    sizes = learned_from.groupBy("workflow_id").agg(F.count(F.lit(1)).alias("n_runs"))
    group = ["workflow_id", "template_id"]
    shares = profiles.select("run_id", "template_id", F.col("frequency").alias("share")).join(learned_from, "run_id")
    counted = shares.groupBy(*group, "share").agg(F.count(F.lit(1)).alias("n"))
    shown = counted.groupBy(*group).agg(F.sum("n").alias("n_shown"))
    placed = running_sums(counted.withColumn("until", F.col("n")), group, ["share"], ["until"], SHARE_RANGE)
    known = placed.join(shown, group).join(sizes, "workflow_id").withColumn("absent", F.col("n_runs") - F.col("n_shown"))

    def at(twentieths: int) -> Column:
        position = F.ceil(F.col("n_runs") * twentieths / 20)
        share = F.when(F.col("absent") >= position, F.lit(0.0)).when(F.col("absent") + F.col("until") >= position, F.col("share"))
        return F.min(share)

    limits = known.groupBy(*group, "n_runs").agg(at(1).alias("low"), at(19).alias("high"))
    return limits.unionByName(sizes, allowMissingColumns=True)


def unusual_changes(classified: DataFrame, runs: DataFrame, limits: DataFrame, learned_until: dt.datetime | str, min_runs: int) -> DataFrame:
    """Significant changes of later runs, each with the usual shares of its template and whether it leaves them.

    One row per significant change of a run created at ``learned_until`` or later: ``run_id``, ``template_id``, ``kind``, ``share`` (0 if the run lacks the template), ``low``,
    ``high``, ``unusual``. With fewer than ``min_runs`` runs to learn from, a workflow has no limits and every change is unusual.
    """
    later = runs.where(F.col("created_at") >= F.lit(learned_until).cast("timestamp")).select("run_id", "workflow_id")
    sizes = limits.where("template_id is null").select("workflow_id", "n_runs")
    known = limits.where("template_id is not null").select("workflow_id", "template_id", "low", "high")
    found = classified.where("significant").join(later, "run_id").join(sizes, "workflow_id", "left").join(known, ["workflow_id", "template_id"], "left")
    enough = F.coalesce(F.col("n_runs") >= min_runs, F.lit(False))
    share = F.coalesce("current_share", F.lit(0.0))
    low, high = (F.when(enough, F.coalesce(side, F.lit(0.0))) for side in ("low", "high"))
    unusual = F.coalesce((share < low) | (share > high), F.lit(True))
    return found.select("run_id", "template_id", "kind", share.alias("share"), low.alias("low"), high.alias("high"), unusual.alias("unusual"))
