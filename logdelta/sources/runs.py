"""Delivered run records to one clean run table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_COLUMNS = (
    "run_id",
    "run_attempt",
    "repo",
    "workflow_id",
    "workflow_name",
    "workflow_path",
    "event",
    "head_sha",
    "branch",
    "base_branch",
    "pr_number",
    "conclusion",
    "build_status",
    "created_at",
    "run_url",
)

RAW_COLUMNS = (
    "run_id",
    "run_attempt",
    "repo",
    "workflow_id",
    "workflow_name",
    "workflow_path",
    "event",
    "payload",
    "conclusion",
    "build_status",
    "created_at",
    "updated_at",
    "run_url",
)


def latest_attempts(workflow_runs: DataFrame) -> DataFrame:
    """The record of each run's highest attempt; a tie goes to the latest update.

    ``max_by`` is a plain aggregate, so Spark combines it map-side before the
    shuffle on run_id and duplicate deliveries cost nothing extra.
    """
    record = F.struct(*[F.col(c) for c in RAW_COLUMNS])
    return (
        workflow_runs.groupBy("run_id")
        .agg(F.max_by(record, F.struct("run_attempt", "updated_at")).alias("r"))
        .select("r.*")
    )


def _parsed(df: DataFrame) -> DataFrame:
    """Adds the payload as a JSON value ``_p``, null unless it is a readable object."""
    value = F.try_parse_json("payload")
    return df.withColumn("_p", F.when(F.schema_of_variant(value).startswith("OBJECT"), value))


def _payload(path: str, kind: str = "string") -> Column:
    """A field of the payload, null if it is missing or not of this kind."""
    return F.try_variant_get("_p", f"$.{path}", kind)


def normalize_runs(workflow_runs: DataFrame) -> DataFrame:
    """One row per run with event, branch, base branch, head sha, PR number and build status.

    Pull requests take the head ref and sha and the base ref of the pull request;
    other events take ``after`` and their own ref without ``refs/heads/``.
    Enumerations are trimmed and lower-cased; build status folds to green, red or
    unknown.  A missing or unreadable payload leaves the four payload columns null.
    """
    df = _parsed(latest_attempts(workflow_runs))
    event = F.lower(F.trim("event"))
    is_pr = event == "pull_request"
    ref = F.regexp_replace(_payload("ref"), "^refs/heads/", "")
    status = F.lower(F.trim("build_status"))
    return df.select(
        "run_id",
        "run_attempt",
        "repo",
        "workflow_id",
        "workflow_name",
        "workflow_path",
        event.alias("event"),
        F.when(is_pr, _payload("pull_request.head.sha")).otherwise(_payload("after")).alias("head_sha"),
        F.when(is_pr, _payload("pull_request.head.ref")).otherwise(ref).alias("branch"),
        F.when(is_pr, _payload("pull_request.base.ref")).otherwise(ref).alias("base_branch"),
        F.when(is_pr, _payload("number", "bigint")).alias("pr_number"),
        F.lower(F.trim("conclusion")).alias("conclusion"),
        F.when(status.isin("success", "green"), "green")
        .when(status.isin("failure", "red"), "red")
        .otherwise("unknown")
        .alias("build_status"),
        "created_at",
        "run_url",
    )


def unparseable_payloads(workflow_runs: DataFrame) -> DataFrame:
    """Run records whose payload is present but is not a readable JSON object."""
    df = _parsed(workflow_runs.dropDuplicates())
    bad = F.col("payload").isNotNull() & F.col("_p").isNull()
    return df.filter(bad).select(*RAW_COLUMNS).withColumn("reason", F.lit("unparseable_payload"))
