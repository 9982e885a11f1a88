"""Errors over time and across repositories: how long they stayed, where else they struck, which earlier run
failed alike, and which log lines go with failed runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources import sinks
from .asof import latest_before
from .blocks import running_sums, with_next

HOUR = 3_600_000_000  # microseconds

def error_incidents(runs: DataFrame, profile_rows: DataFrame) -> DataFrame:
    """Every stretch of consecutive runs of a branch whose logs all hold an error template.

    Counts runs with a log and a branch that no pull request started, in the order of creation for each workflow and branch. One row per
    stretch: its first run and commit, the run and commit directly before it (null if there is none), the run directly after it (null while
    the error is still there) and the number of runs.
    """
    branch = ["workflow_id", "branch"]
    logged = profile_rows.select("run_id").distinct()
    placed = (
        runs.where("event <> 'pull_request' and branch is not null")
        .join(logged, "run_id", "left_semi")
        .select(*branch, "run_id", "head_sha", F.row_number().over(Window.partitionBy(*branch).orderBy("created_at", "run_id")).alias("place"))
    )
    found = placed.join(profile_rows.where("is_error").select("run_id", "template_id").distinct(), "run_id")
    # Places of consecutive runs grow as fast as their row numbers, so the difference names the stretch.
    number = F.row_number().over(Window.partitionBy(*branch, "template_id").orderBy("place"))
    stretches = (
        found.withColumn("stretch", F.col("place") - number)
        .groupBy(*branch, "template_id", "stretch")
        .agg(F.min("place").alias("first"), F.max("place").alias("last"), F.count(F.lit(1)).alias("n_runs"))
        .withColumns({"before": F.col("first") - 1, "after": F.col("last") + 1})
    )

    def run_at(place: str, run_id: str, sha: str) -> DataFrame:
        return placed.select(*branch, F.col("place").alias(place), F.col("run_id").alias(run_id), F.col("head_sha").alias(sha))

    return (
        stretches.join(run_at("first", "first_run_id", "first_sha"), [*branch, "first"])
        .join(run_at("before", "last_good_run_id", "last_good_sha"), [*branch, "before"], "left")
        .join(run_at("after", "fixed_run_id", "fixed_sha"), [*branch, "after"], "left")
        .select(*branch, "template_id", "first_run_id", "first_sha", "last_good_run_id", "last_good_sha", "fixed_run_id", "n_runs")
    )


def failure_signals(runs: DataFrame, profile_rows: DataFrame) -> DataFrame:
    """How strongly each template of a workflow goes with failed runs.

    Counts successful and failed runs with a log. ``signal`` is the share of failures among runs whose log holds the
    template less that among the others, from -1 to 1; null if every run holds it.
    """
    judged = (
        runs.where("conclusion in ('success', 'failure')")
        .join(profile_rows.select("run_id").distinct(), "run_id", "left_semi")
        .select("run_id", "workflow_id", (F.col("conclusion") == "failure").alias("failed"))
    )
    failed, passed = F.count_if("failed"), F.count_if(~F.col("failed"))
    totals = judged.groupBy("workflow_id").agg(failed.alias("all_failed"), passed.alias("all_passed"))
    seen = (
        profile_rows.select("run_id", "template_id", "is_error")
        .join(judged, "run_id")
        .groupBy("workflow_id", "template_id")
        .agg(F.bool_or("is_error").alias("is_error"), failed.alias("failed_with"), passed.alias("passed_with"))
    )
    counted = seen.join(totals, "workflow_id").select(
        "workflow_id", "template_id", "is_error", "failed_with", "passed_with",
        (F.col("all_failed") - F.col("failed_with")).alias("failed_without"),
        (F.col("all_passed") - F.col("passed_with")).alias("passed_without"),
    )

    def share(kind: str) -> Column:
        return F.try_divide(F.col(f"failed_{kind}"), F.col(f"failed_{kind}") + F.col(f"passed_{kind}"))

    return counted.withColumn("signal", share("with") - share("without"))


def errors_elsewhere(new_errors: DataFrame, runs: DataFrame, window_hours: int = 6) -> DataFrame:
    """For each new error of a run (``run_id``, ``template_id``): runs and repositories elsewhere that got it at about the same time.

    ``other_runs`` counts runs of other repositories created at most ``window_hours`` before or after, ``other_repos`` their repositories.
    Every run reaches ``window_hours`` to both sides, so what a moment sees is the number of reaches that have begun less those that
    have ended: running sums, with no pair of runs ever built. A repository's reaches are cut where its next one begins, so that it
    counts once.
    """
    reach = window_hours * HOUR
    seen = new_errors.select("run_id", "template_id").join(
        runs.select("run_id", "repo", F.unix_micros("created_at").alias("at")), "run_id"
    )
    seen = with_next(
        seen.withColumns({"place": F.struct("template_id", "repo"), "moment": F.col("at")}),
        key="place", order="at", value="moment", out="next_at", block_size=24 * HOUR,
    )
    at, no_run = F.col("at"), F.lit(None).cast("long")
    end = at + reach
    cut = F.least(end, F.col("next_at") - reach - 1)

    def mark(when: Column, turn: int, runs: int, repos: int, run_id: Column) -> Column:
        """A change of the sums; at one moment reaches begin (0), runs look (1) and reaches end (2)."""
        values = {"at": when, "turn": F.lit(turn), "n_runs": F.lit(runs).cast("long"), "n_repos": F.lit(repos).cast("long"), "run_id": run_id}
        return F.struct(*[value.alias(name) for name, value in values.items()])

    marks = F.array(
        mark(at - reach, 0, 1, 1, no_run), mark(at, 1, 0, 0, F.col("run_id")), mark(end, 2, -1, 0, no_run), mark(cut, 2, 0, -1, no_run)
    )
    marks = seen.select("template_id", "repo", F.explode(marks).alias("m")).select("template_id", "repo", "m.*")
    order = ["at", "turn"]
    everywhere = running_sums(marks, ["template_id"], order, ["n_runs", "n_repos"], HOUR).where("run_id is not null")
    here = running_sums(marks.drop("n_repos"), ["template_id", "repo"], order, ["n_runs"], 24 * HOUR).where("run_id is not null")
    return everywhere.join(here.select("run_id", "template_id", F.col("n_runs").alias("n_here")), ["run_id", "template_id"]).select(
        "run_id", "template_id", (F.col("n_runs") - F.col("n_here")).alias("other_runs"), (F.col("n_repos") - 1).alias("other_repos")
    )


def _error_sets(runs: DataFrame, profile_rows: DataFrame) -> DataFrame:
    """Runs with errors and the ids of their error templates, those that few runs have first."""
    errors = profile_rows.where("is_error").select("run_id", "template_id").distinct()
    spread = errors.groupBy("template_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        errors.join(spread, "template_id")
        .groupBy("run_id")
        .agg(F.array_sort(F.collect_list(F.struct("n", "template_id"))).alias("listed"))
        .join(runs.select("run_id", "created_at"), "run_id")
        .select("run_id", "created_at", F.col("listed.template_id").alias("errors"))
    )


def similar_failures(runs: DataFrame, profile_rows: DataFrame, scratch: str, levels: tuple[float, ...] = (0.5, 0.0)) -> DataFrame:
    """For every run with errors, the earlier run whose errors are most alike.

    Similarity is the number of error templates in both runs by that in either; of equally similar runs the latest counts. One row per
    run: ``run_id``, ``similar_run_id``, ``n_shared``, ``similarity``; null, 0 and 0 if no earlier run shares an error.

    Runs with the same errors form a set, named by its first run. Later runs of a set are like the one before them, so only
    sets are compared. This goes level by level: sets at least as similar as a level must share one of their rarest errors
    (all but the level's share of them), so very common errors are looked up only for sets that are like nothing else. Steps
    are written under ``scratch``, a shared folder.
    """
    failed = sinks.write_table(_error_sets(runs, profile_rows), f"{scratch}/runs")
    first = F.min(F.struct("created_at", "run_id")).alias("first")
    sets = sinks.write_table(
        failed.groupBy("errors").agg(first).select(F.col("first.run_id").alias("set_id"), "first", "errors"), f"{scratch}/sets"
    )
    members = sinks.write_table(failed.join(sets.select("errors", "set_id"), "errors").select(
        "run_id", "created_at", "set_id", F.size("errors").cast("long").alias("n_errors")
    ), f"{scratch}/members")

    waiting, alike = sets, []
    for number, level in enumerate(levels):
        size = F.size("errors")
        rarest = F.explode(F.slice("errors", 1, (size - F.ceil(size * F.lit(level)) + 1).cast("int"))).alias("error")
        other = sets.select(F.col("set_id").alias("other_id"), F.col("first").alias("other_first"), rarest)
        pairs = (
            waiting.select("set_id", "first", rarest).join(other, "error").where("other_first < first").select("set_id", "other_id").distinct()
        )
        shared = F.size(F.array_intersect("errors", "other_errors")).cast("long")
        scored = (
            pairs.join(sets.select("set_id", "errors"), "set_id")
            .join(sets.select(F.col("set_id").alias("other_id"), F.col("errors").alias("other_errors")), "other_id")
            .select("set_id", "other_id", shared.alias("n_shared"), (F.size("errors") + F.size("other_errors")).alias("sizes"))
            .withColumn("similarity", F.col("n_shared") / (F.col("sizes") - F.col("n_shared")))
            .where(F.col("similarity") >= level)
        )
        scored = sinks.write_table(scored.drop("sizes"), f"{scratch}/scored={number}")
        best = scored.groupBy("set_id").agg(F.max("similarity").alias("similarity"))
        alike.append(scored.join(best, ["set_id", "similarity"]))
        waiting = waiting.join(best, "set_id", "left_anti")

    found = alike[0]
    for more in alike[1:]:
        found = found.unionByName(more)
    # The first run of a set looks for the latest earlier run of the sets most like its own, any other run in its own set.
    firsts = found.join(sets.select("set_id", "first"), "set_id").select(
        F.col("other_id").alias("set_id"), "first.created_at", F.col("first.run_id").alias("order_id"), "n_shared", "similarity"
    )
    others = members.where("run_id <> set_id").select(
        "set_id", "created_at", F.col("run_id").alias("order_id"), F.col("n_errors").alias("n_shared"), F.lit(1.0).alias("similarity")
    )
    probes = firsts.unionByName(others).withColumn("probe", F.struct("order_id", "n_shared", "similarity"))
    candidates = members.select("set_id", "created_at", F.col("run_id").alias("order_id"), F.struct("created_at", "run_id").alias("run"))
    latest = latest_before(
        probes, candidates, keys=["set_id"], order=["created_at", "order_id"], bucket=F.to_date("created_at"), probe_id="probe", value="run", out="run"
    )
    chosen = latest.groupBy(F.col("probe.order_id").alias("run_id")).agg(F.max(F.struct("run", "probe")).alias("best"))
    return members.select("run_id").join(chosen, "run_id", "left").select(
        "run_id",
        F.col("best.run.run_id").alias("similar_run_id"),
        F.coalesce("best.probe.n_shared", F.lit(0)).cast("long").alias("n_shared"),
        F.coalesce("best.probe.similarity", F.lit(0.0)).alias("similarity"),
    )
