"""Collected log lines to a clean lines table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import strip_trailing_cr
from . import sinks

LINE_COLUMNS = ("run_id", "line_no", "ts", "line")


def received_lines(log_lines: DataFrame) -> DataFrame:
    """Every delivered line, replays included, with one trailing CR removed. Row-local: nothing is shuffled."""
    return log_lines.select("run_id", "line_no", "ts", "line", "ingested_at").withColumn("line", strip_trailing_cr("line"))


def drop_replays(lines: DataFrame) -> DataFrame:
    """One row for each (run_id, line_no), any of its copies. Drop text before this step where it isn't needed: all columns are shuffled.

    Replays are rare, so lines are dealt by key first. Looking for copies before that would sort every input split with its text, and spill it.
    """
    return lines.repartition("run_id", "line_no").dropDuplicates(["run_id", "line_no"])


def clean_lines(log_lines: DataFrame) -> DataFrame:
    """One row per distinct (run_id, line_no), with one trailing CR removed.

    Rows that agree on (run_id, line_no) are replays of one delivery, so any of
    them may be kept.  ``ingested_at`` is kept for validation jobs; the rest of
    the text (case, blanks, tabs, Unicode, empty lines) is left as it is.
    Rows are dealt by the whole (run_id, line_no) key, so a huge run spreads
    over every shuffle partition.
    """
    return drop_replays(received_lines(log_lines))


def ingest_log_lines(log_lines: DataFrame) -> DataFrame:
    """The clean lines table: run_id, line_no, ts, line."""
    return clean_lines(log_lines).select(*LINE_COLUMNS)


def write_lines(log_lines: DataFrame, path: str, buckets: int = 64) -> DataFrame:
    """Clean ``log_lines``, write the result partitioned by run bucket and report
    how many replayed rows were dropped: one row of ``rows_in``, ``rows_written`` and ``replayed_rows_dropped``.

    ``run_bucket`` is a hash of run_id, so the number of folders stays fixed as runs
    grow. The rebalance lets adaptive execution split large buckets over as many tasks as their
    size asks for; lines are sorted by run inside each file, so a filter on ``run_id`` skips most of it.
    """
    out = ingest_log_lines(log_lines).withColumn("run_bucket", sinks.run_bucket("run_id", buckets))
    out = out.hint("rebalance", F.col("run_bucket")).sortWithinPartitions("run_bucket", "run_id", "line_no")
    out.write.mode("overwrite").partitionBy("run_bucket").parquet(path)
    # Both counts are answered from Parquet metadata.
    total = log_lines.agg(F.count(F.lit(1)).alias("rows_in"))
    written = out.sparkSession.read.parquet(path).agg(F.count(F.lit(1)).alias("rows_written"))
    return total.crossJoin(written).withColumn("replayed_rows_dropped", F.col("rows_in") - F.col("rows_written"))


# Default rule for the run id of a log file: the digits of a ``run_id=`` folder
# (as Spark writes partitioned output), else the last group of digits in the
# file name, leaving aside a compression suffix.
RUN_ID_FROM_PATH = r"(?:run_id=(\d+)/)|(\d+)[^/0-9]*(?:\.(?:bz2|lz4|gz|xz|zst|snappy|deflate))?$"


# Files that hold a packed log.
PACKED = r"(?i)\.(gz|zip)$"


def run_id_of(path: str, pattern: str = RUN_ID_FROM_PATH) -> Column:
    """Run id in a file's path: the first of the pattern's two groups that matches."""
    first, second = (F.nullif(F.regexp_extract(path, pattern, group), F.lit("")) for group in (1, 2))
    return F.coalesce(first, second).cast("long")


def read_logs(spark, path: str, run_id_pattern: str = RUN_ID_FROM_PATH, skip: str | None = None) -> DataFrame:
    """Read a corpus of plain or gzip text logs, in ``path`` and its folders, into lines (run_id, line_no, ts, line).

    Files whose name matches ``skip`` are not opened.

    Lines end at LF only; one trailing CR is removed.  ``line_no`` counts from 0
    in file order.  A text scan has no row index, so each row gets
    ``monotonically_increasing_id()`` straight on the scan, which increases
    within a split, and the split is named by ``_metadata.file_block_start``.
    Rows are numbered inside each split and shifted by the line count of the
    file's earlier splits, taken from a per-split count table, so a huge log
    file is numbered by as many tasks as it has splits.  ``run_id`` comes from
    the first non-empty group of ``run_id_pattern`` matched against the path (the first match of its groups in turn).
    Two files with one run id stop the job, since their lines could not be told apart.
    """
    files = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
    if skip:
        files = files.where(~F.col("_metadata.file_name").rlike(skip))
    scanned = files.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    run_id = run_id_of("_file", run_id_pattern)
    sizes = scanned.groupBy("_file", "_split").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    same_run = Window.partitionBy("run_id")
    clash = F.min("_file").over(same_run) != F.max("_file").over(same_run)
    message = F.concat(F.lit("two log files have the run id "), F.col("run_id").cast("string"), F.lit(", one is "), F.col("_file"))
    offset = F.when(clash, F.raise_error(message).cast("long")).otherwise(F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    offsets = sizes.withColumn("run_id", run_id).select("_file", "_split", "run_id", offset.alias("_offset"))
    inner = F.row_number().over(Window.partitionBy("_file", "_split").orderBy("_seq")) - 1
    numbered = scanned.withColumn("_inner", inner).join(offsets, ["_file", "_split"], "inner")
    return numbered.select(
        "run_id",
        (F.col("_offset") + F.col("_inner")).cast("long").alias("line_no"),
        F.lit(None).cast("timestamp").alias("ts"),
        strip_trailing_cr("line").alias("line"),
    )
