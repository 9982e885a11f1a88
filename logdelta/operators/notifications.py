"""Pull request lookup, outbox validation and the one-message-per-target upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ARCHIVE_BYTES = 1048576  # stored message archive limit: 1 MiB
MAX_BODY_BYTES = 65536  # message body limit in UTF-8 bytes


def resolve_pull_requests(runs: DataFrame, pull_requests: DataFrame) -> DataFrame:
    """The pull request of each run by exact head sha in the same repository.

    Open pull requests come first, then the smallest listing position, then the
    smallest number.  Pull requests are reduced to one row per (repo, sha) by a
    map-side-combined aggregate before the join.
    """
    best = pull_requests.groupBy("repo", "head_sha").agg(
        F.min_by("number", F.struct((F.col("state") != "open"), F.col("list_pos"), F.col("number"))).alias("pr_number")
    )
    return runs.select("run_id", "repo", "head_sha").join(best, ["repo", "head_sha"], "left").select("run_id", "pr_number")


OUTBOX_COLUMNS = (
    "run_id", "surface", "target", "created_at", "body", "head_sha", "should_post", "context_version", "size_bytes", "digest",
)


def validate_outbox(outbox: DataFrame, runs: DataFrame, run_prs: DataFrame, expected_workflow: str | None = None) -> DataFrame:
    """Every distinct outbox row with the first reason it must not be posted (null if none)."""
    o = outbox.select(*OUTBOX_COLUMNS).dropDuplicates()
    r = runs.select(
        "run_id",
        F.col("event").alias("_event"),
        "workflow_name",
        "workflow_path",
        F.col("head_sha").alias("_run_sha"),
        F.lit(True).alias("_known"),
    ).join(run_prs.withColumnRenamed("pr_number", "_pr"), "run_id", "left")
    j = o.join(r, "run_id", "left")
    body_sha = F.sha2(F.col("body"), 256)
    path = F.col("workflow_path")
    if expected_workflow is None:
        wrong = F.lit(False)
    else:
        e = F.lit(expected_workflow)
        last = F.substring_index(path, "/", -1)
        wrong = ~(F.coalesce(F.col("workflow_name") == e, F.lit(False)) | F.coalesce(last == e, F.lit(False)) | F.coalesce(path == e, F.lit(False)))
    reason = (
        F.when(F.col("_known").isNull() | ~F.coalesce(F.col("_event") == "pull_request", F.lit(False)), "not_pull_request")
        .when(wrong, "wrong_workflow")
        .when(F.coalesce(F.col("size_bytes") > MAX_ARCHIVE_BYTES, F.lit(False)), "too_large")
        .when(F.col("digest").isNotNull() & (F.col("digest") != body_sha), "digest_mismatch")
        .when(F.octet_length("body") > MAX_BODY_BYTES, "body_too_long")
        .when(F.coalesce(F.col("should_post"), F.lit(True)) == F.lit(False), "not_requested")
        .when(~F.col("head_sha").eqNullSafe(F.col("_run_sha")), "sha_mismatch")
        .when(F.col("_pr").isNull(), "no_pull_request")
    )
    return j.select(*[F.col(c) for c in OUTBOX_COLUMNS], body_sha.alias("body_sha256"), reason.alias("reject_reason"), "_pr").select(
        "*", F.when(F.col("reject_reason").isNull(), F.col("_pr")).alias("pr_number")
    ).drop("_pr")


VALIDATION_COLUMNS = ("run_id", "created_at", "body_sha256", "reject_reason", "pr_number")

NOTIFICATION_COLUMNS = ("surface", "target", "run_id", "created_at", "body", "source")


def _merge(both: DataFrame) -> DataFrame:
    order = F.struct("created_at", "run_id", "_incoming", F.coalesce("_mid", F.lit(-1).cast("long")), "body")
    row = F.struct("run_id", "created_at", "body", "source", "_mid")
    return (
        both.groupBy("surface", "target")
        .agg(F.max_by(row, order).alias("_w"))
        .select("surface", "target", "_w.run_id", "_w.created_at", "_w.body", "_w.source", F.col("_w._mid").alias("message_id"))
    )


def _incoming_rows(incoming: DataFrame) -> DataFrame:
    return incoming.select(
        "surface", "target", "run_id", "created_at", "body",
        F.lit("incoming").alias("source"), F.lit(1).alias("_incoming"), F.lit(None).cast("long").alias("_mid"),
    )


def merge_notifications(state: DataFrame, incoming: DataFrame) -> DataFrame:
    """Fold accepted messages into a notifications state that keeps ``source`` and
    ``message_id``; the result is the same as one upsert over all messages so far."""
    s = state.select(
        "surface", "target", "run_id", "created_at", "body", "source",
        F.when(F.col("source") == "incoming", 1).otherwise(0).alias("_incoming"), F.col("message_id").cast("long").alias("_mid"),
    )
    return _merge(s.unionByName(_incoming_rows(incoming)))


def upsert_notifications(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """One current message per (surface, target).

    The row with the greatest (created_at, run_id) wins; on a tie an incoming row
    beats an existing one, and among existing rows the greater message_id wins.
    ``existing`` carries message_id; ``incoming`` holds accepted messages only.
    The winner is a ``max_by`` aggregate, combined map-side, so a target with many
    messages never gathers them in one place.
    """
    e = existing.select(
        "surface", "target", "run_id", "created_at", "body",
        F.lit("existing").alias("source"), F.lit(0).alias("_incoming"), F.col("message_id").cast("long").alias("_mid"),
    )
    return _merge(e.unionByName(_incoming_rows(incoming))).select(*NOTIFICATION_COLUMNS)
