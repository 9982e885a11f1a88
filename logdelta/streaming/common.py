"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import is_file, table_path


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``root``: a folder ``name`` or ``name.parquet``,
    or the single file ``name.parquet``."""
    path = table_path(spark, root, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace the output of micro-batch ``batch_id`` (idempotent on retry)."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str, batch_id: int | None = None) -> DataFrame:
    """Output under ``path`` of all micro-batches, or of the one with ``batch_id``, without looking at the others (empty when none was written)."""
    if batch_id is not None:
        return spark.read.schema(schema).parquet(f"{path}/batch_id={batch_id}")
    return _read_written(spark, path, path, schema + ", batch_id BIGINT")


def read_days(
    spark: SparkSession, path: str, schema: str, first: dt.date | None = None, last: dt.date | None = None, days: list[dt.date] | None = None
) -> DataFrame:
    """Output under ``path`` of all micro-batches for some ``days``, or from ``first`` to ``last``, without looking at other days."""
    if days is None:
        days = [first + dt.timedelta(n) for n in range((last - first).days + 1)]
    some = f"{path}/day={{{','.join(map(str, days))}}}"
    return _read_written(spark, some, path, schema + ", day DATE, batch_id BIGINT")


def _read_written(spark: SparkSession, path: str, base: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).option("basePath", base).parquet(path)
    except Exception as exc:  # an empty or absent folder has nothing to read
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def run_stream(writer, checkpoint: str, available_now: bool = True):
    """Start the stream with its checkpoint.

    With ``available_now`` it processes what is there, emits what the last input has
    closed, and returns when it is done, however long that takes; else it runs until stopped.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if not available_now:
        return writer.trigger(processingTime="0 seconds").start()
    handle = writer.trigger(availableNow=True).start()
    handle.awaitTermination()
    return handle


def first_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep, per key, the row of the earliest micro-batch."""
    cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    return df.groupBy(*keys).agg(
        F.min_by(F.struct(*cols), F.col("batch_id")).alias("_r")
    ).select(*keys, "_r.*")
