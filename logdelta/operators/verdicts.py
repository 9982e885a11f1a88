"""Verdict of every run, the advisory gate, and where each run's message goes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERDICT_COLUMNS = ("run_id", "state", "total_changes", "significant_changes", "regression")

COLD_START, CLEAN, DRIFT, REGRESSION = "cold-start", "clean", "drift", "regression"
LEVELS = ("never", "regression", "significant", "always")
GATE_POLICIES = ("none", "significant", "regression")


def run_verdicts(runs: DataFrame, resolved: DataFrame, summaries: DataFrame) -> DataFrame:
    """Label every run cold-start, clean, drift or regression, tested in that order.

    No baseline: cold start with zero counts.  No significant change: clean, even
    if a suppressed row has regression polarity.  A significant regression row:
    regression.  Otherwise drift, which includes recoveries only.
    """
    j = (
        runs.select("run_id")
        .join(resolved.select("run_id", "baseline_run_id"), "run_id", "left")
        .join(summaries, "run_id", "left")
    )
    sig = F.coalesce("significant_changes", F.lit(0)).cast("long")
    total = F.coalesce("total_changes", F.lit(0)).cast("long")
    cold = F.col("baseline_run_id").isNull()
    state = (
        F.when(cold, COLD_START)
        .when(sig == 0, CLEAN)
        .when(F.coalesce("has_regression", F.lit(False)), REGRESSION)
        .otherwise(DRIFT)
    )
    return j.select(
        "run_id",
        state.alias("state"),
        F.when(cold, F.lit(0).cast("long")).otherwise(total).alias("total_changes"),
        F.when(cold, F.lit(0).cast("long")).otherwise(sig).alias("significant_changes"),
    ).withColumn("regression", F.col("state") == REGRESSION)


def latest_runs(runs: DataFrame, run_prs: DataFrame, pull_requests: DataFrame) -> DataFrame:
    """The last run of every workflow on the current head of each open pull request: ``repo``, ``number``, ``run_id``."""
    still_open = pull_requests.where("state = 'open'").select("repo", "number").distinct()
    found = runs.select("run_id", "repo", "workflow_id", "created_at").join(run_prs.withColumnRenamed("pr_number", "number"), "run_id")
    last = F.max_by("run_id", F.struct("created_at", "run_id")).alias("run_id")
    return found.join(still_open, ["repo", "number"], "left_semi").groupBy("repo", "number", "workflow_id").agg(last).drop("workflow_id")


def pull_request_verdicts(pull_requests: DataFrame, latest: DataFrame, verdicts: DataFrame) -> DataFrame:
    """One verdict for each open pull request: the worst state of its ``latest`` runs, and the run that decides it.

    Of several runs in that state the one with the most significant changes decides, then the one with the greatest id. A pull request
    without runs has no state.
    """
    severity = F.array_position(F.array(*map(F.lit, (COLD_START, CLEAN, DRIFT, REGRESSION))), F.col("state"))
    worst = F.max(F.struct(severity.alias("severity"), "significant_changes", "run_id", "state")).alias("worst")
    judged = (
        latest.join(verdicts, "run_id")
        .groupBy("repo", "number")
        .agg(F.count(F.lit(1)).alias("n_workflows"), F.sum("significant_changes").alias("significant_changes"), worst)
    )
    found = pull_requests.where("state = 'open'").select("number", "repo").join(judged, ["repo", "number"], "left")
    return found.select(
        "number",
        "repo",
        F.coalesce("n_workflows", F.lit(0)).cast("long").alias("n_workflows"),
        "worst.state",
        F.col("worst.run_id").alias("deciding_run_id"),
        F.coalesce("significant_changes", F.lit(0)).cast("long").alias("significant_changes"),
    )


def _setting(value: str | Column, allowed: tuple[str, ...]) -> Column:
    """A level or policy as a column: one word for all runs, which must be allowed, or a column with each run's own."""
    if isinstance(value, str):
        if value not in allowed:
            raise ValueError(f"{value!r} is not one of {allowed}")
        return F.lit(value)
    return value


def gate_runs(verdicts: DataFrame, fail_on: str | Column = "none") -> DataFrame:
    """exit_code 2 for runs the policy fails, else 0; cold starts never fail.

    ``fail_on`` is one policy for all runs or a column of ``verdicts``.
    """
    policy, state = _setting(fail_on, GATE_POLICIES), F.col("state")
    fails = ((policy == "significant") & state.isin(DRIFT, REGRESSION)) | ((policy == "regression") & (state == REGRESSION))
    return verdicts.select("run_id", "state", F.when(fails, 2).otherwise(0).cast("int").alias("exit_code"))


def fires(level: str | Column, state: Column) -> Column:
    """Whether a message of this state is posted at this level."""
    level = _setting(level, LEVELS)
    return (
        F.when(level == "never", False)
        .when(level == "regression", state == REGRESSION)
        .when(level == "significant", state.isin(DRIFT, REGRESSION))
        .otherwise(True)
    )


def policies_of_runs(runs: DataFrame, policies: DataFrame) -> DataFrame:
    """The policy that each run's workflow had when the run was created.

    One row per run: ``run_id``, ``policy_id``, ``fail_on``, ``pr_level`` and ``commit_level``. Of a workflow's policies that hold by then, the latest
    counts, and of several that start together that with the largest id. Case and surrounding blanks are ignored; a missing or
    unknown value takes its default (none, always, never), never that of an older policy. Policies are few for each workflow, so
    they are gathered as a list that each run looks through.
    """
    listed = policies.groupBy("workflow_id").agg(
        F.collect_list(F.struct("effective_at", "policy_id", "fail_on", "pr_level", "commit_level")).alias("listed")
    )
    known = runs.select("run_id", "workflow_id", "created_at").join(listed, "workflow_id", "left")
    holding = F.array_max(F.filter("listed", lambda p: p["effective_at"] <= F.col("created_at")))

    def value(name: str, allowed: tuple[str, ...], default: str) -> Column:
        word = F.lower(F.trim(F.col("p")[name]))
        return F.when(word.isin(*allowed), word).otherwise(default).alias(name)

    return known.withColumn("p", holding).select(
        "run_id", F.col("p.policy_id"), value("fail_on", GATE_POLICIES, "none"), value("pr_level", LEVELS, "always"),
        value("commit_level", LEVELS, "never"),
    )


def route_by_policy(verdicts: DataFrame, runs: DataFrame, policies: DataFrame) -> DataFrame:
    """Where each run's message goes and whether it is posted, by its own workflow's policy."""
    judged = verdicts.join(policies_of_runs(runs, policies), "run_id")
    return route_notifications(judged, runs, F.col("pr_level"), F.col("commit_level"))


def enforce_policies(verdicts: DataFrame, runs: DataFrame, policies: DataFrame) -> DataFrame:
    """Exit code and message routing of every run by its own workflow's policy."""
    judged = verdicts.join(policies_of_runs(runs, policies), "run_id")
    gated = gate_runs(judged, F.col("fail_on")).select("run_id", "exit_code")
    routed = route_notifications(judged, runs, F.col("pr_level"), F.col("commit_level"))
    return (
        judged.select("run_id", "policy_id")
        .join(gated, "run_id")
        .join(routed, "run_id")
        .select("run_id", "policy_id", "state", "exit_code", "surface", "should_post")
    )


def route_notifications(
    verdicts: DataFrame, runs: DataFrame, pr_level: str | Column = "always", commit_level: str | Column = "never"
) -> DataFrame:
    """Surface, target, level and whether to post, for every run.

    A run with a PR number posts on the PR, else on its commit.  Runs with
    neither a PR number nor a head sha have no target and do not post.  A level is one
    word for all runs or a column of ``verdicts``.
    """
    j = verdicts.join(runs.select("run_id", "pr_number", "head_sha"), "run_id", "left")
    on_pr = F.col("pr_number").isNotNull()
    target = F.when(on_pr, F.col("pr_number").cast("string")).otherwise(F.col("head_sha"))
    state = F.col("state")
    should = F.when(on_pr, fires(pr_level, state)).otherwise(fires(commit_level, state))
    return j.select(
        "run_id",
        F.when(on_pr, "pr").otherwise("commit").alias("surface"),
        target.alias("target"),
        F.when(on_pr, _setting(pr_level, LEVELS)).otherwise(_setting(commit_level, LEVELS)).alias("level"),
        (target.isNotNull() & should).alias("should_post"),
        "state",
    )
