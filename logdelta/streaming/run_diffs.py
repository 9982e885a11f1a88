"""Verdicts as runs finish."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, Options
from ..operators import baselines, profiles, sequences
from ..operators.templates import extract_templates
from ..operators.verdicts import VERDICT_COLUMNS
from ..plans.context import RunDiff
from ..session import run_dir
from ..sources import runs as run_source
from ..sources.lines import ingest_log_lines, received_lines
from ..sources.sinks import overwrite_partitions, write_table
from ..tables import Tables, remove
from .common import first_per_key, read_batches, read_days, run_stream, table_stream, write_batch

VERDICT_SCHEMA = "run_id BIGINT, state STRING, total_changes BIGINT, significant_changes BIGINT, regression BOOLEAN"
RUN_SCHEMA = (
    "run_id BIGINT, workflow_id BIGINT, branch STRING, conclusion STRING, created_at TIMESTAMP, run_attempt INT, updated_at TIMESTAMP"
)
SUCCESSION_SCHEMA = "run_id BIGINT, template_id STRING, is_error BOOLEAN, next_id STRING, n BIGINT"


def _span(df: DataFrame, column: str) -> tuple:
    """Smallest and largest value of ``column``."""
    return tuple(df.agg(F.min(column), F.max(column)).first())


def _of_runs(table: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows of ``table`` that belong to ``runs``. The range of their ids reaches the scan, which skips files and row groups outside it."""
    low, high = _span(runs, "run_id")
    return table.where(F.col("run_id").between(low, high)).join(runs.select("run_id"), "run_id", "left_semi")


def run_diff_stream(
    spark: SparkSession, root: str, out: str, options: Options = DEFAULT, max_files_per_trigger: int | None = None,
    available_now: bool = True, memory_days: int = 120,
):
    """Stream ``workflow_runs``; compare each newly arrived run with its last green run.

    The stream remembers every run for ``memory_days``, and how often each template of its log followed each other one. A micro-batch
    finds baselines among the remembered runs of its workflows and compares with what it remembers of their logs, so it reads only the logs of
    the runs that arrive, however long the history is. Baselines older than that are forgotten: ``memory_days`` has to exceed the
    retention of stored logs, after which a run is a cold start anyway.

    A run that has a verdict is not compared again: a re-delivered record adds nothing, but a new attempt can make the run a baseline
    for later ones. A late run does not revise earlier verdicts. Logs of possible baselines are stored as runs arrive. Everything is written by batch
    id, so a repeated micro-batch replaces its own output. A log counts as it is when its run arrives.
    """
    stream = table_stream(spark, root, "workflow_runs", max_files_per_trigger)

    def batch(records: DataFrame, batch_id: int) -> None:
        steps = run_dir(spark, "stream_steps")
        latest = run_source.latest_attempts(records)
        runs = run_source.normalize_runs(latest).join(latest.select("run_id", "updated_at"), "run_id").withColumn("day", F.to_date("created_at"))
        runs = write_table(runs, f"{steps}/delivered")
        first, last = _span(runs, "day")
        if first is not None:
            compare(runs, first - dt.timedelta(memory_days), last, batch_id, steps)
        remove(spark, steps)

    def compare(delivered: DataFrame, first: dt.date, last: dt.date, batch_id: int, steps: str) -> None:
        slim = [c.split()[0] for c in RUN_SCHEMA.split(", ")]
        number = F.lit(batch_id).cast("long").alias("batch_id")
        overwrite_partitions(delivered.select(*slim, "day", number), f"{out}/runs", ("day", "batch_id"))
        known = read_days(spark, f"{out}/runs", RUN_SCHEMA, first, last).where(F.col("batch_id") <= batch_id)
        known = known.join(delivered.select("workflow_id").distinct(), "workflow_id", "left_semi")
        runs = delivered.join(known.where(F.col("batch_id") < batch_id).select("run_id"), "run_id", "left_anti")
        runs = write_table(runs, f"{steps}/arrived")

        present = known.groupBy("run_id").agg(F.max_by(F.struct(*slim[1:5]), F.struct("run_attempt", "updated_at")).alias("r")).select("run_id", "r.*")
        present = write_table(present, f"{steps}/remembered")
        candidates = write_table(baselines.last_green_runs(runs, present), f"{steps}/candidates")
        compared_with = candidates.select(F.col("candidate_run_id").alias("run_id")).where("run_id is not null").distinct()
        compared_with = write_table(compared_with.join(present.select("run_id", F.to_date("created_at").alias("day")), "run_id"), f"{steps}/baselines")

        t = Tables(spark, root)
        # Lines are masked where they are read, so that replays and successions are found by shuffling ids without any text.
        templated = extract_templates(received_lines(_of_runs(t.log_lines, runs))).select("run_id", "line_no", "template_id", "is_error")
        templated = write_table(templated, f"{steps}/templated_lines")
        found = sequences.successions(templated, "run_id", options.block_size, replayed=True).join(runs.select("run_id", "day"), "run_id")
        overwrite_partitions(found.withColumn("batch_id", number), f"{out}/successions", ("day", "batch_id"))

        needed = runs.select("run_id", "day").union(compared_with).distinct()
        days = [row.day for row in needed.select("day").distinct().collect()]  # at most one for each remembered day
        logs = read_days(spark, f"{out}/successions", SUCCESSION_SCHEMA, days=days).where(F.col("batch_id") <= batch_id)
        logs = write_table(logs.join(needed.select("run_id"), "run_id", "left_semi"), f"{steps}/successions")

        d = RunDiff(logs, delivered, _of_runs(t.artifacts, compared_with), options, stage_dir=steps)
        d.runs, d.candidates = runs, candidates
        d.profile_rows = write_table(profiles.of_successions(logs), f"{steps}/profiles")
        d.transitions = write_table(sequences.of_successions(logs), f"{steps}/transitions")
        write_batch(d.verdicts.select(*VERDICT_COLUMNS), f"{out}/verdicts", batch_id)

        seeded = write_table(baselines.baseline_candidates(runs, d.stats, options.retention_days), f"{steps}/seeded")
        write_batch(seeded, f"{out}/baseline_store/index", batch_id)
        write_batch(ingest_log_lines(_of_runs(t.log_lines, seeded)), f"{out}/baseline_store/logs", batch_id)

    return run_stream(stream.writeStream.foreachBatch(batch), f"{out}/_checkpoint", available_now)


def streamed_verdicts(spark: SparkSession, out: str) -> DataFrame:
    return first_per_key(read_batches(spark, f"{out}/verdicts", VERDICT_SCHEMA), ["run_id"]).select(*VERDICT_COLUMNS)
