"""The comparison of every run with its baseline, as lazily built DataFrames.

``RunDiff`` wires the operators together once; each property is a DataFrame
built on first use.  Nothing is collected: every property is a logical plan
that Spark optimises as a whole when a job asks for it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, Options
from ..functions.text import pack_id, unpack_id
from ..operators import baselines, blocks, changes, deltas, profiles, refine, sequences, templates, verdicts
from ..sources import lines as line_source
from ..sources import runs as run_source
from ..session import run_dir
from ..sources import sinks
from ..tables import Tables


# Intermediates that several later steps share, each with the name of the table
# it is written as.  A written step is read back, so later plans start from a
# scan of a table instead of repeating the whole lineage: planning stays small,
# nothing is computed twice, and a lost executor re-runs one step only.
STAGED_TABLES = {
    "runs": "runs",
    "received": "received_lines",
    "templated": "templated_lines",
    "template_texts": "template_texts",
    "dictionary": "refined_dictionary",
    "profile_rows": "profiles",
    "stats": "run_stats",
    "resolved": "pairs",
    "pairs": "sized_pairs",
    "deltas": "deltas",
    "classified": "classified_changes",
    "ranked": "ranked_changes",
    "transitions": "transitions",
    "bigrams": "bigram_deltas",
    "summaries": "change_summaries",
    "verdicts": "verdicts",
}


class RunDiff:
    """Every run of the history compared with its last green run.

    Inputs are the raw tables (``log_lines``, ``workflow_runs``, ``artifacts``);
    ``probe_runs`` optionally restricts which runs get a verdict while the whole
    history still serves as candidates (used by streaming and backfills). ``clean`` says that
    ``log_lines`` is a clean lines table, without replays.
    """

    def __init__(
        self,
        log_lines: DataFrame,
        workflow_runs: DataFrame,
        artifacts: DataFrame | None = None,
        options: Options = DEFAULT,
        probe_runs: DataFrame | None = None,
        user_pairs: DataFrame | None = None,
        stage_dir: str | None = None,
        clean: bool = False,
    ):
        self.log_lines = log_lines
        self.workflow_runs = workflow_runs
        self.artifacts = artifacts
        self.opts = options
        self.probe_runs = probe_runs
        self.user_pairs = user_pairs
        self.stage_dir = stage_dir
        self.clean = clean

    def _staged(self, name: str, df: DataFrame) -> DataFrame:
        """Write step ``name`` as its table under ``stage_dir`` (a fresh folder in
        the warehouse when none was given) and return the table read back."""
        if self.stage_dir is None:
            self.stage_dir = run_dir(df.sparkSession, "steps")
        return sinks.write_table(df, f"{self.stage_dir}/{STAGED_TABLES[name]}")

    @classmethod
    def load(cls, spark: SparkSession, root: str, options: Options = DEFAULT) -> "RunDiff":
        t = Tables(spark, root)
        return cls(t.log_lines, t.workflow_runs, t.artifacts, options)

    # lines and templates
    @cached_property
    def needed_lines(self) -> DataFrame:
        """The given lines of all runs that take part, replays included."""
        raw = self.log_lines
        if self.probe_runs is not None:
            # Only the probes and their candidate baselines need their logs read.
            needed = self.probes.select("run_id").unionByName(
                self.candidates.select(F.col("candidate_run_id").alias("run_id"))
            )
            raw = raw.join(needed.where(F.col("run_id").isNotNull()).distinct(), "run_id", "left_semi")
        return raw if self.clean else line_source.received_lines(raw)

    def _without_replays(self, lines: DataFrame) -> DataFrame:
        return lines if self.clean else line_source.drop_replays(lines)

    @cached_property
    def lines(self) -> DataFrame:
        return self._without_replays(self.needed_lines)

    @property
    def refined(self) -> bool:
        return self.opts.refine_templates and self.workflow_runs is not None

    @cached_property
    def received(self) -> DataFrame:
        """Lines as delivered, masked where they were read and written without a shuffle; with their text if templates are refined."""
        t = templates.extract_templates(self.needed_lines)
        text = ["line"] if self.refined else []
        return self._staged("received", t.select("run_id", "line_no", "ts", "template_id", "is_error", "template", *text))

    @cached_property
    def dictionary(self) -> DataFrame:
        """Refined template of each workflow's templates.

        It is learned from the whole history even when only some runs are judged, so a run gets the same verdict either way.
        """
        history = self.received
        if self.probe_runs is not None:
            lines = templates.extract_templates(line_source.received_lines(self.log_lines))
            history = sinks.write_table(lines, run_dir(lines.sparkSession, "first_pass_lines"))
        return self._staged("dictionary", refine.refined_dictionary(history, refine.workflows_of(self.runs), self.opts.min_variants))

    @cached_property
    def template_texts(self) -> DataFrame:
        """Text of each template. Lines, counts and changes carry only the id until a text is shown."""
        texts = self.received.select("template_id", "template")
        if self.refined:
            texts = texts.union(self.dictionary.select("refined_template_id", "refined_template"))
        return self._staged("template_texts", texts.distinct())

    @cached_property
    def templated(self) -> DataFrame:
        """Each line once, with its template and the one after it in its block (``next_id``).

        Replays are found and templates refined by shuffling ids, without any text.
        """
        lines = self.received.drop("template", "line")
        if self.refined:
            lines = refine.refined_ids(lines, self.runs, self.dictionary)
        return self._staged("templated", self._with_next(lines, replayed=not self.clean))

    def _with_next(self, lines: DataFrame, replayed: bool = False) -> DataFrame:
        packed = lines.withColumn("template_id", pack_id("template_id"))
        placed = blocks.with_next_in_block(packed, "run_id", "line_no", "template_id", "next_id", self.opts.block_size, replayed)
        return placed.withColumns({name: unpack_id(name) for name in ("template_id", "next_id")})

    @cached_property
    def profile_rows(self) -> DataFrame:
        return self._staged("profile_rows", profiles.profile_rows(self.templated))

    @cached_property
    def line_counts(self) -> DataFrame:
        """Distinct lines of every run that has a log, without reading their text."""
        lines = self.log_lines.select("run_id", "line_no").distinct()
        return lines.groupBy("run_id").agg(F.count(F.lit(1)).alias("lines_observed"))

    @cached_property
    def stats(self) -> DataFrame:
        return self._staged("stats", profiles.run_stats(self.profile_rows))

    # runs and pairs
    @cached_property
    def runs(self) -> DataFrame:
        return self._staged("runs", run_source.normalize_runs(self.workflow_runs))

    @cached_property
    def probes(self) -> DataFrame:
        if self.probe_runs is None:
            return self.runs
        return self.runs.join(self.probe_runs.select("run_id").distinct(), "run_id", "left_semi")

    @cached_property
    def candidates(self) -> DataFrame:
        lg = baselines.last_green_runs(self.runs)
        if self.probe_runs is None:
            return lg
        return lg.join(self.probes.select("run_id"), "run_id", "left_semi")

    @cached_property
    def resolved(self) -> DataFrame:
        if self.artifacts is None:
            raise ValueError("baseline resolution needs the artifacts table")
        return self._staged(
            "resolved",
            baselines.resolve_baselines(
                self.probes, self.candidates, self.artifacts, self.log_lines.select("run_id").distinct(), self.opts.baseline_artifact_name
            ),
        )

    @cached_property
    def pairs(self) -> DataFrame:
        if self.user_pairs is not None:
            return self._staged("pairs", deltas.pair_sizes(deltas.user_pairs(self.user_pairs), self.stats))
        return self._staged("pairs", deltas.pair_sizes(deltas.paired(self.resolved), self.stats))

    # template comparison
    @cached_property
    def deltas(self) -> DataFrame:
        return self._staged("deltas", deltas.template_deltas(self.pairs, self.profile_rows))

    @cached_property
    def divergences(self) -> DataFrame:
        return deltas.divergences(self.pairs, self.deltas, self.opts.smoothing)

    @cached_property
    def classified(self) -> DataFrame:
        return self._staged("classified", changes.classify_changes(self.deltas, self.opts))

    @cached_property
    def ranked(self) -> DataFrame:
        return self._staged("ranked", changes.rank_changes(self.classified).join(self.template_texts, "template_id"))

    # sequences
    @cached_property
    def ngrams(self) -> DataFrame:
        return sequences.template_ngrams(self.templated, self.opts.block_size, self.opts.sequence_size)

    @cached_property
    def transitions(self) -> DataFrame:
        if self.opts.sequence_size == 2:
            return self._staged("transitions", sequences.transitions_of_lines(self.templated))
        return self._staged("transitions", sequences.transition_probabilities(self.ngrams))

    @cached_property
    def entropies(self) -> DataFrame:
        return sequences.branching_entropy(self.transitions)

    @cached_property
    def bigrams(self) -> DataFrame:
        return self._staged("bigrams", deltas.bigram_deltas(self.pairs, self.transitions))

    @cached_property
    def rate_changes(self) -> DataFrame:
        return deltas.ngram_rate_changes(self.bigrams)

    @cached_property
    def branching(self) -> DataFrame:
        return deltas.branching_deltas(self.bigrams)

    # outcomes
    @cached_property
    def summaries(self) -> DataFrame:
        # Only sources whose entropy moved are counted, so bigrams that can't move it are left out before they are shuffled.
        moved = deltas.branching_deltas(deltas.entropy_changes(self.bigrams))
        return self._staged(
            "summaries",
            changes.change_summaries(self.pairs, self.deltas, moved, self.rate_changes, self.classified, self.opts.entropy_tolerance),
        )

    @cached_property
    def verdicts(self) -> DataFrame:
        return self._staged("verdicts", verdicts.run_verdicts(self.probes, self.resolved, self.summaries))

    @cached_property
    def pair_outcomes(self) -> DataFrame:
        """State, counts and divergences of every pair, keyed by ``run_id``.

        State is clean without a significant change, regression when a significant
        change has regression polarity, else drift.
        """
        sig = F.coalesce("significant_changes", F.lit(0)).cast("long")
        state = (
            F.when(sig == 0, verdicts.CLEAN)
            .when(F.coalesce("has_regression", F.lit(False)), verdicts.REGRESSION)
            .otherwise(verdicts.DRIFT)
        )
        return (
            self.pairs.select("run_id")
            .join(self.summaries, "run_id", "left")
            .join(self.divergences, "run_id", "left")
            .select(
                "run_id",
                F.coalesce("total_changes", F.lit(0)).cast("long").alias("total_changes"),
                sig.alias("significant_changes"),
                "kl_divergence",
                "js_divergence",
                state.alias("state"),
            )
        )

    @cached_property
    def described(self) -> DataFrame:
        return changes.describe_changes(self.ranked)

    def with_runs(self, df: DataFrame, cols: tuple[str, ...] = ("workflow_id", "created_at")) -> DataFrame:
        return df.join(self.runs.select("run_id", *cols), "run_id", "inner")
