"""Per-run template histograms and log statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import pack_id, unpack_id

PROFILE_COLUMNS = ("run_id", "template_id", "n", "frequency")


def profile_rows(templated: DataFrame) -> DataFrame:
    """Count of each template per run, with its share of the run's lines.

    The count is combined map-side, so even a run holding a large share of all
    lines leaves each task with one row per template.  The run total comes
    from a count of its lines joined back on run_id, not a window: a run
    with very many templates is then one skewed join key, which adaptive
    execution splits, instead of one window sorted on a single task.  Error flag
    and time span ride along for later steps; text is joined where it is shown.
    """
    # The error flag follows from the template id, so it is a grouping key
    # rather than a first() value: every aggregate buffer is then
    # fixed-width and Spark plans a hash aggregate instead of sorting the lines.
    counts = templated.withColumn("template_id", pack_id("template_id")).groupBy("run_id", "template_id", "is_error").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )
    totals = templated.groupBy("run_id").agg(F.count(F.lit(1)).alias("run_lines"))
    rows = counts.join(totals, "run_id", "inner").withColumn("frequency", F.col("n") / F.col("run_lines"))
    return rows.withColumn("template_id", unpack_id("template_id"))


def of_successions(rows: DataFrame) -> DataFrame:
    """Profiles of logs known by the successions of their templates, without times."""
    time = F.lit(None).cast("timestamp")
    counts = rows.withColumn("template_id", pack_id("template_id")).groupBy("run_id", "template_id", "is_error").agg(F.sum("n").alias("n"))
    return counts.withColumns({"template_id": unpack_id("template_id"), "min_ts": time, "max_ts": time})


def template_profiles(profiles: DataFrame) -> DataFrame:
    return profiles.select(*PROFILE_COLUMNS)


def run_stats(profiles: DataFrame) -> DataFrame:
    """Per run with lines: lines observed, distinct templates and time span."""
    return profiles.groupBy("run_id").agg(
        F.sum("n").alias("lines_observed"),
        F.count(F.lit(1)).alias("unique_templates"),
        F.min("min_ts").alias("window_start"),
        F.max("max_ts").alias("window_end"),
    )


def input_provenance(runs: DataFrame, stats: DataFrame) -> DataFrame:
    """One row per run, including runs without lines (zero counts, null span)."""
    return (
        runs.select("run_id")
        .join(stats, "run_id", "left")
        .select(
            "run_id",
            F.col("run_id").cast("string").alias("label"),
            F.coalesce("lines_observed", F.lit(0)).cast("long").alias("lines_observed"),
            F.coalesce("unique_templates", F.lit(0)).cast("long").alias("unique_templates"),
            "window_start",
            "window_end",
        )
    )
