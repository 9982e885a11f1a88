"""Baseline selection and the store of logs kept as future baselines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .asof import latest_before


def last_green_runs(runs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Every run with the latest earlier successful run of the same workflow on its base branch.

    Candidates are runs with conclusion ``success``; a candidate's ``branch`` must
    equal the probe's ``base_branch``.  Order is (created_at, run_id), strictly
    below the run's own.  Stored logs play no part here: the newest green run is
    chosen first and only then is its log looked up.  Candidates come from ``history``
    if given, else from ``runs`` themselves.
    """
    probes = runs.select("run_id", "workflow_id", F.col("base_branch").alias("_branch"), "created_at")
    greens = (runs if history is None else history).where(F.col("conclusion") == "success").select(
        F.col("run_id").alias("candidate_run_id"),
        "workflow_id",
        F.col("branch").alias("_branch"),
        "created_at",
        F.col("run_id").alias("_rid"),
    )
    probes = probes.withColumn("_rid", F.col("run_id"))
    return latest_before(
        probes,
        greens,
        keys=["workflow_id", "_branch"],
        order=["created_at", "_rid"],
        bucket=F.to_date("created_at"),
        probe_id="run_id",
        value="candidate_run_id",
        out="candidate_run_id",
    )


def live_baseline_logs(artifacts: DataFrame, name: str) -> DataFrame:
    return artifacts.where(F.lower("name") == name.lower()).select(
        F.col("run_id").alias("candidate_run_id"),
        "artifact_id",
        F.col("created_at").alias("artifact_created_at"),
        "expires_at",
    )


def stored_log_of_candidate(runs: DataFrame, candidates: DataFrame, artifacts: DataFrame, artifact_name: str) -> DataFrame:
    """Every run with its candidate and the candidate's stored log: ``run_id``, ``candidate_run_id``, ``artifact_id``.

    A stored log is live for run r when created_at <= r.created_at < expires_at;
    the live one with the greatest (created_at, artifact_id) is used, null if there is none.
    """
    probes = runs.select("run_id", "created_at").join(candidates, "run_id", "left")
    logs = live_baseline_logs(artifacts, artifact_name)
    cond = (
        (probes["candidate_run_id"] == logs["candidate_run_id"])
        & (logs["artifact_created_at"] <= probes["created_at"])
        & (probes["created_at"] < logs["expires_at"])
    )
    return (
        probes.join(logs, cond, "left")
        .groupBy(probes["run_id"])
        .agg(
            F.first(probes["candidate_run_id"]).alias("candidate_run_id"),
            F.max_by(logs["artifact_id"], F.struct(logs["artifact_created_at"], logs["artifact_id"])).alias(
                "artifact_id"
            ),
        )
    )


def resolve_baselines(
    runs: DataFrame, candidates: DataFrame, artifacts: DataFrame, runs_with_lines: DataFrame, artifact_name: str
) -> DataFrame:
    """Pair every run with its last green run's stored log, or give a cold-start reason.

    Reasons, first that applies: no_green_run, no_stored_log, empty_log.  There is no
    fallback to an older green run.
    """
    with_log = stored_log_of_candidate(runs, candidates, artifacts, artifact_name)
    has_lines = runs_with_lines.select(F.col("run_id").alias("candidate_run_id"), F.lit(True).alias("_has_lines"))
    j = with_log.join(has_lines, "candidate_run_id", "left")
    reason = (
        F.when(F.col("candidate_run_id").isNull(), "no_green_run")
        .when(F.col("artifact_id").isNull(), "no_stored_log")
        .when(F.col("_has_lines").isNull(), "empty_log")
    )
    j = j.withColumn("cold_start_reason", reason)
    ok = F.col("cold_start_reason").isNull()
    return j.select(
        "run_id",
        F.when(ok, F.col("candidate_run_id")).alias("baseline_run_id"),
        F.when(ok, F.col("artifact_id")).alias("baseline_artifact_id"),
        "cold_start_reason",
    )


def baseline_candidates(runs: DataFrame, stats: DataFrame, retention_days: int) -> DataFrame:
    """Runs whose log is stored as a future baseline.

    A run is stored when it has at least one line and is not a red push; unknown
    pushes and red pull requests are stored.
    """
    red_push = (F.col("event") == "push") & (F.col("build_status") == "red")
    return (
        runs.where(~red_push)
        .join(stats.select("run_id", "lines_observed"), "run_id", "inner")
        .select(
            "run_id",
            "workflow_id",
            F.col("lines_observed").alias("n_lines"),
            F.col("created_at").alias("stored_at"),
            (F.col("created_at") + F.make_dt_interval(F.lit(retention_days))).alias("expires_at"),
        )
    )


def expire_baselines(artifacts: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Stored logs whose retention has passed at ``as_of`` (expires_at <= as_of)."""
    return artifacts.where(F.col("expires_at") <= F.lit(as_of).cast("timestamp")).select(
        "artifact_id", "run_id", "path", "expires_at"
    )
