"""One job per question, each a function of (spark, root folder of the input tables).

Each job returns a DataFrame with a fixed set of columns.  Jobs that keep
tables (lines, runs, profiles, pairs, verdicts, ...) write them under the
session's warehouse folder (see ``logdelta.session``) and return what they
wrote, read back.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, Options
from ..operators import (
    asof,
    baselines,
    changes,
    consistency,
    deltas,
    failures,
    history,
    limits,
    phases,
    profiles,
    refine,
    render,
    sequences,
    templates,
    values,
    verdicts,
)
from ..operators import notifications as notes
from ..sources import archives
from ..sources import lines as line_source
from ..sources import reports as report_source
from ..sources import runs as run_source
from ..sources import sinks
from ..session import configure, run_dir, store_dir
from ..streaming import ingest, run_diffs, window_diffs
from ..streaming import notifications as stream_notes
from ..tables import Tables
from . import incremental
from .context import RunDiff


def job(fn):
    """Mark a job: it pins the session settings the library relies on (UTC, adaptive
    execution) before building its plan."""

    @functools.wraps(fn)
    def run(spark: SparkSession, root: str, *args, **kwargs) -> DataFrame:
        configure(spark)
        return fn(spark, root, *args, **kwargs)

    return run


def _diff(spark: SparkSession, root: str, options: Options = DEFAULT) -> RunDiff:
    return RunDiff.load(spark, root, options)


# ---------------------------------------------------------------- lines and runs


@job
def ingest_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Clean lines table, written partitioned by run bucket; reports replays dropped."""
    out = run_dir(spark, "lines")
    report = line_source.write_lines(Tables(spark, root).log_lines, f"{out}/lines")
    sinks.write_table(report, f"{out}/report")
    return spark.read.parquet(f"{out}/lines").select(*line_source.LINE_COLUMNS)


@job
def normalize_runs(spark: SparkSession, root: str) -> DataFrame:
    """Clean run table, written to the warehouse; unreadable payloads are quarantined."""
    raw = Tables(spark, root).workflow_runs
    base = run_dir(spark, "runs")
    sinks.write_table(run_source.unparseable_payloads(raw), f"{base}/quarantine")
    return sinks.write_table(run_source.normalize_runs(raw).select(*run_source.RUN_COLUMNS), f"{base}/runs")


@job
def orphan_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Runs that have log lines but no run record."""
    t = Tables(spark, root)
    lines = line_source.clean_lines(t.log_lines)
    known = t.workflow_runs.select("run_id")
    return (
        lines.join(known, "run_id", "left_anti")
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )


# ---------------------------------------------------------------- templates and profiles


@job
def extract_templates(spark: SparkSession, root: str) -> DataFrame:
    lines = templates.extract_templates(_diff(spark, root).lines)
    return lines.select("run_id", "line_no", "template", "template_id", "is_error")


@job
def template_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Per-run template histogram, written as the profiles table."""
    rows = _diff(spark, root).profile_rows
    return sinks.write_table(profiles.template_profiles(rows), run_dir(spark, "profiles"))


@job
def template_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Template dictionary over all logs, written as a table."""
    d = _diff(spark, root)
    cat = templates.template_catalog(d.profile_rows, d.template_texts)
    return sinks.write_table(cat, run_dir(spark, "templates"))


@job
def refine_templates(spark: SparkSession, root: str, min_variants: int = DEFAULT.min_variants) -> DataFrame:
    """Lines re-templated with their workflow's learned dictionary, which is written as a table."""
    d = _diff(spark, root)
    refined = refine.refine_templates(templates.extract_templates(d.lines), d.runs, min_variants)
    return sinks.write_table(refined.select(*refine.REFINED_COLUMNS), run_dir(spark, "refined_templates"))


@job
def input_provenance(spark: SparkSession, root: str) -> DataFrame:
    d = _diff(spark, root)
    return profiles.input_provenance(d.runs, d.stats)


def _sequences(size: int) -> Options:
    return dataclasses.replace(DEFAULT, sequence_size=size)


@job
def template_ngrams(spark: SparkSession, root: str, size: int = DEFAULT.sequence_size) -> DataFrame:
    """Sequences of ``size`` consecutive templates: the last one, and what comes before it."""
    return _diff(spark, root, _sequences(size)).ngrams


@job
def transition_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Transition table, written to the warehouse."""
    t = _diff(spark, root).transitions.select("run_id", "src", "dst", "n", "probability")
    return sinks.write_table(t, run_dir(spark, "transitions"))


@job
def branching_entropy(spark: SparkSession, root: str) -> DataFrame:
    return _diff(spark, root).entropies.select("run_id", "src", "n_out", "entropy_bits")


# ---------------------------------------------------------------- baselines


@job
def last_green_runs(spark: SparkSession, root: str) -> DataFrame:
    d = _diff(spark, root)
    return d.candidates


@job
def resolve_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Pairs table: every run with its baseline or a cold-start reason."""
    return sinks.write_table(_diff(spark, root).resolved, run_dir(spark, "pairs"))


@job
def publish_baselines(spark: SparkSession, root: str, retention_days: int = DEFAULT.retention_days) -> DataFrame:
    """Store each eligible run's log as a future baseline in the store of this history.

    The store is one table, partitioned by run bucket: a run's lines carry when it was stored and until when it is kept. Only the
    runs written are replaced, so publishing again replaces a run's copy and never adds a second.
    """
    d = _diff(spark, root)
    stored = baselines.baseline_candidates(d.runs, d.line_counts, retention_days).drop("n_lines")
    stored = sinks.write_table(stored, run_dir(spark, "published_runs"))
    store = store_dir(spark, "baseline_store", root)
    sinks.replace_runs(line_source.ingest_log_lines(d.log_lines).join(stored, "run_id"), stored, store)
    kept = spark.read.parquet(store).join(stored.select("run_id"), "run_id", "left_semi")
    return kept.groupBy("run_id", "workflow_id", "stored_at", "expires_at").agg(F.count(F.lit(1)).alias("n_lines")).select(
        "run_id", "workflow_id", "n_lines", "stored_at", "expires_at"
    )


@job
def expire_baselines(spark: SparkSession, root: str, as_of: str = "2026-06-09T00:00:00Z") -> DataFrame:
    return baselines.expire_baselines(Tables(spark, root).artifacts, as_of)


# ---------------------------------------------------------------- deltas


@job
def template_deltas(spark: SparkSession, root: str) -> DataFrame:
    return _diff(spark, root).deltas.select(*deltas.TEMPLATE_DELTA_COLUMNS)


@job
def kl_divergence(spark: SparkSession, root: str) -> DataFrame:
    return _diff(spark, root).divergences.select("run_id", "kl_divergence")


@job
def js_stability(spark: SparkSession, root: str) -> DataFrame:
    return _diff(spark, root).divergences.select("run_id", "js_divergence", "stability_score")


@job
def new_templates(spark: SparkSession, root: str) -> DataFrame:
    d = _diff(spark, root)
    return deltas.new_templates(d.deltas).join(d.template_texts, "template_id").select("run_id", "template_id", "template", "current_count")


@job
def vanished_templates(spark: SparkSession, root: str) -> DataFrame:
    d = _diff(spark, root)
    return deltas.vanished_templates(d.deltas).join(d.template_texts, "template_id").select("run_id", "template_id", "template", "previous_count")


@job
def new_ngrams(spark: SparkSession, root: str, size: int = DEFAULT.sequence_size) -> DataFrame:
    return deltas.new_ngrams(_diff(spark, root, _sequences(size)).bigrams)


@job
def vanished_ngrams(spark: SparkSession, root: str, size: int = DEFAULT.sequence_size) -> DataFrame:
    return deltas.vanished_ngrams(_diff(spark, root, _sequences(size)).bigrams)


@job
def ngram_rate_changes(spark: SparkSession, root: str, size: int = DEFAULT.sequence_size) -> DataFrame:
    return _diff(spark, root, _sequences(size)).rate_changes


@job
def first_departures(spark: SparkSession, root: str, lengths: tuple[int, ...] = (2, 3, 5)) -> DataFrame:
    """The first line at which each run's log leaves the course of its baseline: where to start reading."""
    d = _diff(spark, root)
    return sequences.first_departures(deltas.paired(d.resolved), d.templated, lengths, d.opts.block_size)


@job
def time_changes(spark: SparkSession, root: str) -> DataFrame:
    """After which log messages each run spent more or less time than its baseline: what slowed it down."""
    d = _diff(spark, root)
    spent = sinks.write_table(values.time_spent(d.templated, d.opts.block_size), run_dir(spark, "time_spent"))
    return values.time_changes(deltas.paired(d.resolved), spent)


@job
def changed_values(spark: SparkSession, root: str, min_held: int = 2) -> DataFrame:
    """Values in log messages, such as a tool's version, that changed after ``min_held`` or more runs in a row had the same one."""
    t = Tables(spark, root)
    lines = line_source.received_lines(t.log_lines)
    changed = values.changed_values(run_source.normalize_runs(t.workflow_runs), values.held_values(lines), min_held)
    return values.with_values(sinks.write_table(changed, run_dir(spark, "changed_values")), lines)


@job
def branching_deltas(spark: SparkSession, root: str) -> DataFrame:
    return _diff(spark, root).branching


# ---------------------------------------------------------------- changes


@job
def classify_changes(spark: SparkSession, root: str) -> DataFrame:
    return _diff(spark, root).classified.select(*changes.CLASSIFIED_COLUMNS)


@job
def unusual_changes(spark: SparkSession, root: str, learned_until: str = "2026-05-01T00:00:00Z", min_runs: int = 20) -> DataFrame:
    """Significant changes set against what is usual in the workflow's green runs until then; the learned limits are stored."""
    d = _diff(spark, root)
    learned_from = limits.learning_runs(d.runs, d.stats, learned_until)
    learned = sinks.write_table(limits.learned_limits(learned_from, d.profile_rows), run_dir(spark, "noise_limits"))
    return limits.unusual_changes(d.classified, d.runs, learned, learned_until, min_runs)


@job
def new_error_patterns(spark: SparkSession, root: str) -> DataFrame:
    c = changes.significant_of_kind(_diff(spark, root).classified, "new_error_pattern")
    return c.select("run_id", "template_id", "current_count", "severity", "polarity", "significance")


@job
def escalated_patterns(spark: SparkSession, root: str) -> DataFrame:
    c = changes.significant_of_kind(_diff(spark, root).classified, "escalated_pattern")
    return c.select("run_id", "template_id", "previous_count", "current_count", "severity", "polarity", "significance")


@job
def resolved_patterns(spark: SparkSession, root: str) -> DataFrame:
    c = changes.significant_of_kind(_diff(spark, root).classified, "resolved_pattern")
    return c.select("run_id", "template_id", "previous_count", "severity", "polarity", "significance")


@job
def frequency_shifts(spark: SparkSession, root: str) -> DataFrame:
    c = changes.significant_of_kind(_diff(spark, root).classified, "frequency_shift")
    return c.select(
        "run_id", "template_id", "previous_count", "current_count", "previous_share", "current_share",
        "severity", "significance",
    )


@job
def rank_changes(spark: SparkSession, root: str) -> DataFrame:
    """Ranked changes table, written to the warehouse."""
    r = _diff(spark, root).ranked.select(*changes.RANKED_COLUMNS)
    return sinks.write_table(r, run_dir(spark, "ranked_changes"))


@job
def top_changes(spark: SparkSession, root: str, k: int = DEFAULT.top_k) -> DataFrame:
    return changes.top_changes(_diff(spark, root).ranked, k)


@job
def describe_changes(spark: SparkSession, root: str) -> DataFrame:
    return _diff(spark, root).described.select("run_id", "rank", "summary", "evidence")


@job
def line_references(spark: SparkSession, root: str, cap: int = DEFAULT.line_ref_cap) -> DataFrame:
    d = _diff(spark, root)
    return changes.line_references(d.ranked, d.templated, cap)


@job
def change_summaries(spark: SparkSession, root: str) -> DataFrame:
    return _diff(spark, root).summaries.select("run_id", "total_changes", "significant_changes", "suppressed_changes")


# ---------------------------------------------------------------- verdicts


@job
def run_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts table, written to the warehouse."""
    v = _diff(spark, root).verdicts.select(*verdicts.VERDICT_COLUMNS)
    return sinks.write_table(v, run_dir(spark, "verdicts"))


@job
def refined_run_verdicts(spark: SparkSession, root: str, min_variants: int = DEFAULT.min_variants) -> DataFrame:
    """Verdicts of every run when runs are compared on templates refined per workflow.

    Same rows and columns as run_verdicts; set beside it, it shows how much of
    the drift came from values that the first pass left literal or masked.
    """
    opts = dataclasses.replace(DEFAULT, refine_templates=True, min_variants=min_variants)
    return _diff(spark, root, opts).verdicts.select(*verdicts.VERDICT_COLUMNS)


@job
def gate_runs(spark: SparkSession, root: str, fail_on: str = "none") -> DataFrame:
    return verdicts.gate_runs(_diff(spark, root).verdicts, fail_on)


@job
def enforce_policies(spark: SparkSession, root: str) -> DataFrame:
    """Gate every run and route its message by the policy that its workflow had at the time."""
    d = _diff(spark, root)
    return verdicts.enforce_policies(d.verdicts, d.runs, Tables(spark, root).workflow_policies)


@job
def route_notifications(
    spark: SparkSession, root: str, pr_level: str = "always", commit_level: str = "never"
) -> DataFrame:
    """Routing of every run's message; the outbox of rendered messages is written too."""
    d = _diff(spark, root)
    routed = verdicts.route_notifications(d.verdicts, d.runs, pr_level, commit_level)
    digests = _stored_digests(spark, d)
    outbox = render.outbox_rows(routed, digests, d.runs)
    sinks.write_table(outbox, run_dir(spark, "outbox"))
    return routed.select("run_id", "surface", "target", "level", "should_post")


# ---------------------------------------------------------------- notifications


@job
def resolve_pull_requests(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return notes.resolve_pull_requests(run_source.normalize_runs(t.workflow_runs), t.pull_requests)


@job
def pull_request_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """One verdict for each open pull request, over the last run of each workflow on its head commit.

    Only these runs and their baselines have their logs read.
    """
    t = Tables(spark, root)
    runs = run_source.normalize_runs(t.workflow_runs)
    latest = verdicts.latest_runs(runs, notes.resolve_pull_requests(runs, t.pull_requests), t.pull_requests)
    latest = sinks.write_table(latest, run_dir(spark, "latest_runs"))
    d = RunDiff(t.log_lines, t.workflow_runs, t.artifacts, probe_runs=latest)
    return verdicts.pull_request_verdicts(t.pull_requests, latest, d.verdicts)


def _validated(spark: SparkSession, root: str, expected_workflow: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    runs = run_source.normalize_runs(t.workflow_runs)
    prs = notes.resolve_pull_requests(runs, t.pull_requests)
    return notes.validate_outbox(t.outbox, runs, prs, expected_workflow)


@job
def validate_outbox(spark: SparkSession, root: str, expected_workflow: str | None = None) -> DataFrame:
    """Validation of every distinct outbox row; rejected rows go to a quarantine table."""
    v = _validated(spark, root, expected_workflow)
    sinks.write_table(v.where(F.col("reject_reason").isNotNull()), run_dir(spark, "outbox_quarantine"))
    return v.select(*notes.VALIDATION_COLUMNS)


@job
def upsert_notifications(spark: SparkSession, root: str) -> DataFrame:
    """Current message per PR or commit, written as a new snapshot of the notifications table."""
    v = _validated(spark, root)
    accepted = v.where(F.col("reject_reason").isNull())
    snap = notes.upsert_notifications(Tables(spark, root).posted_messages, accepted)
    return sinks.write_table(snap, run_dir(spark, "notifications"))


# ---------------------------------------------------------------- history reports


@job
def workflow_health_daily(spark: SparkSession, root: str) -> DataFrame:
    d = _diff(spark, root)
    return history.workflow_health_daily(d.verdicts, d.runs)


@job
def cold_start_reasons(spark: SparkSession, root: str) -> DataFrame:
    d = _diff(spark, root)
    return history.cold_start_reasons(d.resolved, d.runs)


@job
def baseline_fanout(spark: SparkSession, root: str) -> DataFrame:
    d = _diff(spark, root)
    return history.baseline_fanout(d.resolved, d.runs, d.verdicts)


@job
def error_pattern_history(spark: SparkSession, root: str) -> DataFrame:
    d = _diff(spark, root)
    return history.error_pattern_history(d.classified, d.runs)


@job
def template_churn_by_workflow(spark: SparkSession, root: str) -> DataFrame:
    d = _diff(spark, root)
    return history.template_churn(d.profile_rows, d.runs)


@job
def flaky_error_patterns(spark: SparkSession, root: str, min_repeats: int = 2) -> DataFrame:
    d = _diff(spark, root)
    return history.flaky_error_patterns(d.classified, d.runs, min_repeats)


@job
def baseline_lineage(spark: SparkSession, root: str) -> DataFrame:
    return history.baseline_lineage(_diff(spark, root).resolved, run_dir(spark, "lineage"))


@job
def approx_distinct_templates(spark: SparkSession, root: str) -> DataFrame:
    d = _diff(spark, root)
    return history.approx_distinct_templates(d.profile_rows, d.runs, d.opts.distinct_rsd)


@job
def approx_log_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    d = _diff(spark, root)
    return history.approx_log_length_quantiles(d.runs, d.line_counts, d.opts.quantile_accuracy)


@job
def daily_template_diffs(spark: SparkSession, root: str) -> DataFrame:
    return history.daily_template_diffs(_diff(spark, root).templated)


@job
def error_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Where each error of a branch began and ended, and the commits between which to look for its cause."""
    d = _diff(spark, root)
    return failures.error_incidents(d.runs, d.profile_rows)


@job
def failure_signals(spark: SparkSession, root: str) -> DataFrame:
    """Log templates that go with failed runs, per workflow, whether or not an error word marks them."""
    d = _diff(spark, root)
    return failures.failure_signals(d.runs, d.profile_rows)


@job
def errors_elsewhere(spark: SparkSession, root: str, window_hours: int = 6) -> DataFrame:
    """Runs and repositories elsewhere that got the same new error at about the same time: outages, not faulty changes."""
    d = _diff(spark, root)
    return failures.errors_elsewhere(changes.significant_of_kind(d.classified, "new_error_pattern"), d.runs, window_hours)


@job
def similar_failures(spark: SparkSession, root: str) -> DataFrame:
    """For every run with errors, the earlier run of any repository that failed most alike."""
    d = _diff(spark, root)
    return failures.similar_failures(d.runs, d.profile_rows, run_dir(spark, "similar_failures"))


@job
def change_phases(spark: SparkSession, root: str) -> DataFrame:
    """The phase of the run (setup, build, test and so on) in which each ranked change took place."""
    d = _diff(spark, root)
    return phases.change_phases(d.ranked, d.templated, Tables(spark, root).run_steps, d.opts.block_size)


# ---------------------------------------------------------------- stored logs and reports


@job
def read_log_archives(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every readable stored archive; unreadable or empty ones are listed with a reason."""
    t = Tables(spark, root)
    base = run_dir(spark, "archives")
    parsed = sinks.write_table(archives.parse_archives(t.log_archives, t.artifacts), f"{base}/parsed")
    sinks.write_table(archives.archive_problems(parsed), f"{base}/problems")
    return archives.read_log_archives(parsed)


@job
def archive_log_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Does each readable archive hold the same log as the line table for its run?"""
    t = Tables(spark, root)
    parsed = sinks.write_table(archives.parse_archives(t.log_archives, t.artifacts), run_dir(spark, "archives"))
    arch = archives.read_log_archives(parsed)
    return consistency.archive_log_consistency(arch, line_source.received_lines(t.log_lines), DEFAULT.block_size)


@job
def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """Readable stored reports; the unreadable ones are quarantined with their report_id."""
    parsed = report_source.parse_reports(Tables(spark, root).stored_reports)
    sinks.write_table(report_source.unreadable_reports(parsed), run_dir(spark, "reports_quarantine"))
    return report_source.read_reports(parsed)


@job
def read_report_changes(spark: SparkSession, root: str) -> DataFrame:
    return report_source.read_report_changes(report_source.parse_reports(Tables(spark, root).stored_reports))


@job
def report_kind_counts(spark: SparkSession, root: str) -> DataFrame:
    return report_source.report_kind_counts(read_report_changes(spark, root))


# ---------------------------------------------------------------- rendering


@job
def render_reports(spark: SparkSession, root: str) -> DataFrame:
    return render.render_reports(_diff(spark, root))


def _stored_digests(spark: SparkSession, d: RunDiff) -> DataFrame:
    """Messages of all runs; the reports that some of them refer to are stored."""
    path = run_dir(spark, "report_pages")
    return render.render_digests(d, reports=sinks.write_table(render.render_reports(d), path), stored_at=path)


@job
def render_digests(spark: SparkSession, root: str) -> DataFrame:
    """A message for every run, always small enough to post; full reports are stored as pages."""
    return _stored_digests(spark, _diff(spark, root))


@job
def notify_runs(spark: SparkSession, root: str) -> DataFrame:
    """From raw logs, run records and policies to the one current message on every pull request and commit.

    A run is due if its workflow's policy says so; on each target the latest due run speaks, and a later one that isn't due leaves its message
    in place. The messages are stored as one table for this history, which every run of the job replaces.
    """
    d = _diff(spark, root)
    routed = verdicts.route_by_policy(d.verdicts, d.runs, Tables(spark, root).workflow_policies)
    due = routed.where("should_post").join(d.runs.select("run_id", "repo", "created_at"), "run_id")
    latest = F.max_by(F.struct("run_id", "state"), F.struct("created_at", "run_id")).alias("r")
    speaking = due.groupBy("repo", "surface", "target").agg(latest).select("repo", "surface", "target", "r.run_id", "r.state")
    messages = speaking.join(_stored_digests(spark, d).select("run_id", "body"), "run_id")
    current = sinks.write_table(messages.select("repo", "surface", "target", "run_id", "state", "body"), run_dir(spark, "messages"))
    sinks.write_table(current, store_dir(spark, "current_messages", root))
    return current


@job
def write_reports(spark: SparkSession, root: str) -> DataFrame:
    """Store one nested JSON report per pair (JSON lines, gzip) and return what was stored.

    Reports with very long raw sections go on in further lines, numbered by ``part``.
    The lines behind each change are stored in full as a table beside the reports.
    """
    base = run_dir(spark, "reports")
    out = f"{base}/reports"
    d = _diff(spark, root)
    sinks.write_table(render.changed_line_table(d), f"{base}/changed_lines")
    reports = render.assemble_reports(d)
    reports.select("run_id", "baseline_run_id", "part", "report.*").write.mode("overwrite").option("compression", "gzip").json(out)
    stored = spark.read.schema(report_source.REPORT_FILE_SCHEMA).json(out)
    summary = [F.col(f"summary.{c}").alias(c) for c in ("total_changes", "significant_changes", "js_divergence")]
    changes_in_part = F.coalesce(F.size("ranked_changes"), F.lit(0)).cast("long")
    return stored.groupBy("run_id", "baseline_run_id", "report_version", *summary).agg(
        F.sum(changes_in_part).alias("n_changes"), F.lit(out).alias("path")
    )


# ---------------------------------------------------------------- whole jobs

DIFF_ALL_COLUMNS = (
    "run_id", "baseline_run_id", "cold_start_reason", "state", "total_changes", "significant_changes",
    "js_divergence", "top_kind", "top_template_id",
)


def run_summary(d: RunDiff) -> DataFrame:
    """Per run: baseline or cold-start reason, verdict, divergence and top change."""
    top = d.ranked.where(F.col("rank") == 1).select(
        "run_id", F.col("kind").alias("top_kind"), F.col("template_id").alias("top_template_id")
    )
    return (
        d.verdicts.join(d.resolved.select("run_id", "baseline_run_id", "cold_start_reason"), "run_id", "left")
        .join(d.divergences.select("run_id", "js_divergence"), "run_id", "left")
        .join(top, "run_id", "left")
        .select(*DIFF_ALL_COLUMNS)
    )


@job
def diff_all(spark: SparkSession, root: str, out: str, options: Options = DEFAULT) -> DataFrame:
    """The whole comparison, from raw tables to a verdict per run, keeping every table.

    Writes under ``out``: quarantined run records and archives, the clean lines
    (partitioned by run bucket), the runs, templates, profiles, transitions,
    pairs, deltas, ranked changes and verdicts, and the baseline store seeded
    from this history.  Each stored table is read back for the next step.
    """
    t = Tables(spark, root)
    sinks.write_table(run_source.unparseable_payloads(t.workflow_runs), f"{out}/quarantine/run_records")
    sinks.write_table(
        archives.archive_problems(archives.parse_archives(t.log_archives, t.artifacts)), f"{out}/quarantine/archives"
    )
    sinks.write_table(line_source.write_lines(t.log_lines, f"{out}/lines"), f"{out}/lines_report")
    lines = spark.read.parquet(f"{out}/lines")
    # Every shared step is written under ``out`` as it is first used (runs,
    # profiles, run_stats, pairs, sized_pairs, deltas, classified_changes,
    # ranked_changes, transitions, bigram_deltas, change_summaries, verdicts).
    d = RunDiff(lines, t.workflow_runs, t.artifacts, options, stage_dir=out, clean=True)
    for step in ("runs", "profile_rows", "transitions", "resolved", "deltas", "ranked", "verdicts"):
        getattr(d, step)
    sinks.write_table(templates.template_catalog(d.profile_rows, d.template_texts), f"{out}/templates")
    stored = baselines.baseline_candidates(d.runs, d.stats, options.retention_days)
    sinks.write_table(stored, f"{out}/baseline_store/index")
    logs = d.lines.select("run_id", "line_no", "ts", "line").join(stored.select("run_id"), "run_id", "left_semi")
    sinks.replace_runs(logs, stored, f"{out}/baseline_store/logs")
    return sinks.write_table(run_summary(d), f"{out}/summary")


@job
def diff_all_runs(spark: SparkSession, root: str) -> DataFrame:
    return diff_all(spark, root, run_dir(spark, "diff_all_runs"))


PAIR_DIFF_COLUMNS = ("pair_id", "total_changes", "significant_changes", "kl_divergence", "js_divergence", "state")


def diff_pairs(spark: SparkSession, log_lines: DataFrame, pairs: DataFrame, options: Options = DEFAULT) -> DataFrame:
    """Diff user-chosen pairs (pair_id, baseline_run_id, run_id) without baseline lookup.

    A run with no lines is an empty log.
    """
    d = RunDiff(log_lines, None, None, options, user_pairs=pairs)
    return d.pair_outcomes.withColumnRenamed("run_id", "pair_id")


def diff_build_folder(spark: SparkSession, builds: DataFrame, folder: str, options: Options = DEFAULT) -> DataFrame:
    """Compare every build log in a folder with that of the job's last successful build, for any build server.

    ``builds`` has ``job``, ``number`` and ``successful``; numbers are unique over all jobs, and each build's log is a plain text, gzip or zip file whose path holds its
    number. One row per build: ``job``, ``number``, ``baseline_number``, ``state``, ``total_changes``, ``significant_changes``. Without an earlier successful
    build, or if the last one has no readable log with lines, a build is a cold start; there is no fallback to an older one. A build without a
    file has an empty log. Packed files that can't be read are listed with a reason in the table ``unreadable_logs``.
    """
    steps = run_dir(spark, "build_folder")
    packed = sinks.write_table(archives.read_packed_logs(spark, folder), f"{steps}/packed")
    sinks.write_table(archives.archive_problems(packed).drop("artifact_id"), f"{steps}/unreadable_logs")
    plain = line_source.read_logs(spark, folder, skip=line_source.PACKED)
    lines = plain.unionByName(archives.read_log_archives(packed).drop("artifact_id"), allowMissingColumns=True)
    d = RunDiff(lines.withColumn("ingested_at", F.lit(None).cast("timestamp")), None, None, options)

    probes = builds.select("job", F.col("number").alias("at"), "number")
    good = builds.where("successful").select("job", F.col("number").alias("at"), F.col("number").alias("baseline_number"))
    last = asof.latest_before(probes, good, ["job"], ["at"], F.floor(F.col("at") / 4096), "number", "baseline_number", "baseline_number")
    logged = d.stats.select(F.col("run_id").alias("baseline_number"))
    pairs = sinks.write_table(last.join(logged, "baseline_number", "left_semi"), f"{steps}/pairs")
    d.user_pairs = pairs.select(F.col("number").alias("pair_id"), F.col("baseline_number").alias("baseline_run_id"), F.col("number").alias("run_id"))
    found = pairs.join(d.pair_outcomes.withColumnRenamed("run_id", "number"), "number")
    none = F.lit(0).cast("long")
    return builds.select("job", "number").join(found, "number", "left").select(
        "job", "number", "baseline_number", F.coalesce("state", F.lit(verdicts.COLD_START)).alias("state"),
        F.coalesce("total_changes", none).alias("total_changes"), F.coalesce("significant_changes", none).alias("significant_changes"),
    )


@job
def diff_stored_logs(spark: SparkSession, root: str) -> DataFrame:
    """Every run compared with the zipped log kept of its last green run, not with that run's lines.

    The profile of each stored log is kept, so an archive is unzipped once however often the job runs.
    """
    t = Tables(spark, root)
    return incremental.diff_stored_logs(
        spark, t.log_lines, t.workflow_runs, t.artifacts, t.log_archives, store_dir(spark, "stored_log_profiles", root)
    )


@job
def refresh_verdicts(spark: SparkSession, root: str, loaded_until: str = "2026-04-01T00:00:00Z") -> DataFrame:
    """Runs whose verdict is new or has changed since the lines ingested up to ``loaded_until``; updates the stored verdicts."""
    t = Tables(spark, root)
    return incremental.refresh_verdicts(
        spark, t.log_lines, t.workflow_runs, t.artifacts, store_dir(spark, "latest_verdicts", root), loaded_until
    )


BACKFILL_COLUMNS = ("run_id", "day", "state", "total_changes", "significant_changes", "regression")


def backfill(
    spark: SparkSession, root: str, verdicts_path: str, start_day: str = "2026-03-01", end_day: str = "2026-06-01",
    options: Options = DEFAULT,
) -> DataFrame:
    """Recompute verdicts of runs created in [start_day, end_day) and replace only those
    day partitions of the verdicts table at ``verdicts_path``.

    Baselines may come from before the range: the whole history stays the
    candidate set, only the probes are restricted.
    """
    t = Tables(spark, root)
    runs = run_source.normalize_runs(t.workflow_runs)
    first, end = dt.date.fromisoformat(start_day), dt.date.fromisoformat(end_day)
    day = F.to_date("created_at")
    in_range = runs.where((day >= first) & (day < end))
    d = RunDiff(t.log_lines, t.workflow_runs, t.artifacts, options, probe_runs=in_range.select("run_id"))
    rows = d.verdicts.join(runs.select("run_id", day.alias("day")), "run_id", "inner")
    rows = sinks.write_table(rows.select(*BACKFILL_COLUMNS), run_dir(spark, "backfill"))
    sinks.replace_days(rows, verdicts_path, first, end)
    stored = spark.read.schema(rows.schema).parquet(verdicts_path)
    return stored.where((F.col("day") >= first) & (F.col("day") < end)).select(*BACKFILL_COLUMNS)


@job
def backfill_verdicts(spark: SparkSession, root: str, start_day: str = "2026-03-01", end_day: str = "2026-06-01") -> DataFrame:
    return backfill(spark, root, store_dir(spark, "verdicts_by_day", root), start_day, end_day)


# ---------------------------------------------------------------- streams, run to completion


@job
def stream_ingest_lines(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "stream_ingest_lines")
    ingest.ingest_stream(spark, root, out)
    return ingest.ingested_lines(spark, out)


@job
def stream_run_diffs(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "stream_run_diffs")
    run_diffs.run_diff_stream(spark, root, out)
    return run_diffs.streamed_verdicts(spark, out)


@job
def stream_window_diffs(spark: SparkSession, root: str, lateness: str = "3 days", size: str = "1 day") -> DataFrame:
    out = run_dir(spark, "stream_window_diffs")
    window_diffs.window_diff_stream(spark, root, out, lateness, size)
    return window_diffs.streamed_window_diffs(spark, out)


@job
def stream_notifications(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "stream_notifications")
    stream_notes.notification_stream(spark, root, out)
    return stream_notes.current_notifications(spark, root, out)
