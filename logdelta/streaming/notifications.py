"""Validation and upsert of rendered messages as they are uploaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import notifications as notes
from ..session import run_dir
from ..sources.runs import normalize_runs
from ..sources.sinks import overwrite_partitions, write_table
from ..tables import Tables, remove
from .common import read_batches, run_stream, table_stream, write_batch

STATE_SCHEMA = (
    "surface STRING, target STRING, run_id BIGINT, created_at TIMESTAMP, body STRING, source STRING, message_id BIGINT"
)
CURRENT_SCHEMA = "bucket INT, version BIGINT"
# Parts of the table; a micro-batch rewrites those that its messages belong to.
BUCKETS = 256


def _bucket() -> Column:
    return F.pmod(F.xxhash64("surface", "target"), F.lit(BUCKETS)).cast("int")


def _messages(spark: SparkSession, out: str, current: dict[int, int]) -> DataFrame:
    """Messages in the current version of some buckets."""
    paths = [f"{out}/messages/bucket={bucket}/version={version}" for bucket, version in sorted(current.items())]
    return spark.read.schema(STATE_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], STATE_SCHEMA)


def notification_stream(
    spark: SparkSession, root: str, out: str, expected_workflow: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True,
):
    """Stream ``outbox``; validate each message and fold the accepted ones into the
    notifications table, which begins with ``posted_messages``.

    The table lies in buckets of targets. A micro-batch merges its messages into their buckets, writes these anew and
    leaves all others; the list of current versions, one for each micro-batch, then takes the new ones in. A repeated micro-batch
    starts from the list before it and writes the same again. Rejected messages go to a quarantine folder with their reason. The merge
    is the one-message-per-target rule, so a duplicate upload has no effect.
    """
    stream = table_stream(spark, root, "outbox", max_files_per_trigger)

    def batch(uploads: DataFrame, batch_id: int) -> None:
        # Opened for every micro-batch, so runs and pull requests that came meanwhile are known.
        t = Tables(spark, root)
        runs = normalize_runs(t.workflow_runs)
        prs = notes.resolve_pull_requests(runs, t.pull_requests)
        steps = run_dir(spark, "stream_steps")
        checked = write_table(notes.validate_outbox(uploads, runs, prs, expected_workflow), steps)
        write_batch(checked.where(F.col("reject_reason").isNotNull()), f"{out}/quarantine", batch_id)
        accepted = checked.where(F.col("reject_reason").isNull())
        if batch_id:
            # At most one row for each bucket.
            current = {r.bucket: r.version for r in read_batches(spark, f"{out}/current", CURRENT_SCHEMA, batch_id - 1).collect()}
            touched = {r.bucket for r in accepted.select(_bucket().alias("bucket")).distinct().collect()}
            before = _messages(spark, out, {b: v for b, v in current.items() if b in touched})
        else:
            current = {}
            before = t.posted_messages.withColumn("source", F.lit("existing"))
        names = [c.split()[0] for c in STATE_SCHEMA.split(", ")]
        merged = notes.merge_notifications(before.select(*names), accepted).withColumns({"bucket": _bucket(), "version": F.lit(batch_id).cast("long")})
        overwrite_partitions(merged.repartition("bucket"), f"{out}/messages", ("bucket", "version"))
        written = touched if batch_id else {r.bucket for r in before.select(_bucket().alias("bucket")).union(accepted.select(_bucket())).distinct().collect()}
        rows = sorted((current | dict.fromkeys(written, batch_id)).items())
        write_batch(spark.createDataFrame(rows, CURRENT_SCHEMA).coalesce(1), f"{out}/current", batch_id)
        remove(spark, steps)

    return run_stream(stream.writeStream.foreachBatch(batch), f"{out}/_checkpoint", available_now)


def current_notifications(spark: SparkSession, root: str, out: str) -> DataFrame:
    lists = read_batches(spark, f"{out}/current", CURRENT_SCHEMA)
    latest = lists.agg(F.max("batch_id")).first()[0]
    if latest is None:  # no micro-batch yet: the starting messages stand
        return Tables(spark, root).posted_messages.withColumn("source", F.lit("existing")).select(*notes.NOTIFICATION_COLUMNS)
    current = {r.bucket: r.version for r in lists.where(F.col("batch_id") == latest).collect()}
    return _messages(spark, out, current).select(*notes.NOTIFICATION_COLUMNS)
