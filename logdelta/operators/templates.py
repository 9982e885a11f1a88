"""Log lines to templates: variable tokens masked, a stable id and an error flag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import error_flag, mask_template, template_id


def extract_templates(lines: DataFrame) -> DataFrame:
    """Add ``template``, ``template_id`` and ``is_error`` to every line.

    Stateless and row-local, so it runs inside the scan's code-generated stage and
    works unchanged on a stream.  Equal lines give equal templates everywhere.
    """
    t = mask_template("line")
    return lines.withColumn("template", t).select(
        "*", template_id("template").alias("template_id"), error_flag("template").alias("is_error")
    )


def template_catalog(profiles: DataFrame, texts: DataFrame) -> DataFrame:
    """One row per template over all runs: text, error flag, lines and runs holding it.

    Built from per-run profiles, which are already aggregated, so the shuffle
    carries one row per (run, template) rather than one per line.
    """
    catalog = profiles.groupBy("template_id").agg(
        F.first("is_error").alias("is_error"),
        F.sum("n").alias("n_lines"),
        F.count(F.lit(1)).alias("n_runs"),
    )
    return catalog.join(texts, "template_id").select("template_id", "template", "is_error", "n_lines", "n_runs")
