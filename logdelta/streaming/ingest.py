"""Continuous ingestion of log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.lines import LINE_COLUMNS, ingest_log_lines
from .common import first_per_key, read_batches, run_stream, table_stream, write_batch

LINE_SCHEMA = "run_id BIGINT, line_no BIGINT, ts TIMESTAMP, line STRING"


def ingest_stream(
    spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None, available_now: bool = True,
):
    """Stream ``log_lines`` into a clean lines table under ``out``.

    Files may arrive in any order and at any time: no line is ever too late. Replays are
    dropped inside each micro-batch, and ``ingested_lines`` drops those that came in several, so the stream keeps no state.
    """
    stream = table_stream(spark, root, "log_lines", max_files_per_trigger)

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(ingest_log_lines(df), f"{out}/lines", batch_id)

    return run_stream(stream.writeStream.foreachBatch(batch), f"{out}/_checkpoint", available_now)


def ingested_lines(spark: SparkSession, out: str) -> DataFrame:
    """The lines written so far; a line delivered in two micro-batches counts once."""
    return first_per_key(read_batches(spark, f"{out}/lines", LINE_SCHEMA), ["run_id", "line_no"]).select(*LINE_COLUMNS)
