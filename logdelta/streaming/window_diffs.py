"""Template counts of closed windows of the line stream, each compared with the window before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import strip_trailing_cr
from ..operators.templates import extract_templates
from ..session import run_dir
from ..sources.sinks import write_table
from ..tables import remove
from .common import read_batches, run_stream, table_stream, write_batch

STATE_SCHEMA = "window_start TIMESTAMP, template_id STRING, n BIGINT"
PROGRESS_SCHEMA = "largest TIMESTAMP, first_window TIMESTAMP"
DIFF_SCHEMA = "window_start TIMESTAMP, template_id STRING, previous_count BIGINT, current_count BIGINT, delta BIGINT"
DIFF_COLUMNS = ("window_start", "template_id", "previous_count", "current_count", "delta")
_ORDER = ("ingested_at", "run_id", "line_no")


def on_time(lines: DataFrame, largest: dt.datetime | None, lateness: str, steps: str) -> DataFrame:
    """``lines`` without those whose ``ts`` is more than ``lateness`` below the largest one read before them.

    Lines are read in the order of (ingested_at, run_id, line_no), after earlier ones that reached ``largest``. Only if some
    line could be late are they put in order: in ranges of equal size, so that lines of one moment can fill many.
    """
    delay = F.expr(f"INTERVAL {lateness}")
    earlier = F.lit(largest).cast("timestamp")
    highest = lines.agg(F.greatest(F.max("ts"), earlier)).first()[0]
    if lines.where(F.col("ts") < F.lit(highest).cast("timestamp") - delay).isEmpty():
        return lines
    ranges = write_table(lines.repartitionByRange(*_ORDER).withColumn("_range", F.spark_partition_id()), f"{steps}/ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    carried = ranges.groupBy("_range").agg(F.max("ts").alias("_max")).select("_range", F.max("_max").over(before).alias("_carried"))
    inside = Window.partitionBy("_range").orderBy(*_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(earlier, F.col("_carried"), F.col("_inside"))
    found = ranges.withColumn("_inside", F.max("ts").over(inside)).join(carried, "_range")
    return found.where(seen.isNull() | (F.col("ts") >= seen - delay)).select(*lines.columns)


def window_diff_stream(
    spark: SparkSession, root: str, out: str, lateness: str = "3 days", size: str = "1 day", max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Stream ``log_lines``; count templates per window of ``ts`` and emit each window once it is closed.

    A window of ``size`` closes when its end is ``lateness`` or more below the largest ``ts`` read, and lines that are later than that are dropped,
    each judged by the lines read before it. So the result doesn't depend on how the stream is cut into micro-batches. A closed
    window without lines is emitted if the one before had some.

    Replayed lines are recognised in Spark's state store. The counts of open windows, and of the last closed one, are the state of a micro-batch: the next
    one starts from them and reads nothing older. All output is written by batch id, so a repeated micro-batch replaces its own.
    """
    stream = table_stream(spark, root, "log_lines", max_files_per_trigger)
    # The state store forgets lines a little later than they would be dropped.
    lines = stream.where(F.col("ts").isNotNull()).withWatermark("ts", f"{lateness} 1 minute").dropDuplicatesWithinWatermark(["run_id", "line_no"])
    templated = extract_templates(lines.withColumn("line", strip_trailing_cr("line"))).select("ts", *_ORDER, "template_id")
    delay, step = F.expr(f"INTERVAL {lateness}"), F.expr(f"INTERVAL {size}")
    written: list[str] = []

    def batch(arrived: DataFrame, batch_id: int) -> None:
        steps = run_dir(spark, "stream_steps")
        # A plan with state can't run twice, so its rows are written first.
        new = write_table(arrived, f"{steps}/lines")
        last = batch_id - 1
        progress = read_batches(spark, f"{out}/progress", PROGRESS_SCHEMA, last).first() if batch_id else None
        largest, first_window = progress[:2] if progress else (None, None)
        counted = on_time(new, largest, lateness, steps).groupBy(F.window("ts", size).start.alias("window_start"), "template_id")
        counts = counted.agg(F.count(F.lit(1)).alias("n"))
        if batch_id:
            counts = counts.unionByName(read_batches(spark, f"{out}/state", STATE_SCHEMA, last).select("window_start", "template_id", "n"))
            counts = counts.groupBy("window_start", "template_id").agg(F.sum("n").alias("n"))
        counts = write_table(counts, f"{steps}/counts")

        reached = new.agg(F.greatest(F.max("ts"), F.lit(largest).cast("timestamp")).alias("largest"))
        begun = counts.agg(F.least(F.min("window_start"), F.lit(first_window).cast("timestamp")).alias("first_window"))
        write_batch(reached.crossJoin(begun), f"{out}/progress", batch_id)  # one row each
        now = read_batches(spark, f"{out}/progress", PROGRESS_SCHEMA, batch_id).first()
        closed_before, closed = (F.lit(at).cast("timestamp") - delay for at in (largest, now.largest))

        start = F.col("window_start")
        none = F.lit(0).cast("long")
        sides = counts.select(start, "template_id", none.alias("previous_count"), F.col("n").alias("current_count")).unionByName(
            counts.select((start + step).alias("window_start"), "template_id", F.col("n").alias("previous_count"), none.alias("current_count"))
        )
        due = (start + step <= closed) & F.coalesce(start + step > closed_before, F.lit(True)) & (start > F.lit(now.first_window).cast("timestamp"))
        diffs = sides.where(due).groupBy("window_start", "template_id").agg(
            F.sum("previous_count").alias("previous_count"), F.sum("current_count").alias("current_count")
        )
        write_batch(diffs.withColumn("delta", F.col("current_count") - F.col("previous_count")), f"{out}/diffs", batch_id)
        write_batch(counts.where(F.coalesce(start + step + step > closed, F.lit(True))), f"{out}/state", batch_id)
        remove(spark, steps)
        written.append(f"{out}/state/batch_id={batch_id}")
        if len(written) > 2:  # the state before the last one is needed no more
            remove(spark, written.pop(0))

    return run_stream(templated.writeStream.outputMode("append").foreachBatch(batch), f"{out}/_checkpoint", available_now)


def streamed_window_diffs(spark: SparkSession, out: str) -> DataFrame:
    return read_batches(spark, f"{out}/diffs", DIFF_SCHEMA).select(*DIFF_COLUMNS)
