"""From template deltas to classified, ranked and described changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import Options
from ..functions import percent_text

CLASSIFIED_COLUMNS = (
    "run_id", "template_id", "previous_count", "current_count", "kind", "tier", "significant",
    "severity", "polarity", "significance",
)


def _share(count: str, lines: str) -> Column:
    return F.coalesce(F.try_divide(F.col(count).cast("double"), F.col(lines).cast("double")), F.lit(0.0))


def classify_changes(deltas: DataFrame, opts: Options) -> DataFrame:
    """Give every changed template of every pair a kind, tier, severity, polarity and score.

    The first matching rule wins: new error, escalated error, resolved error, new
    template, vanished template, frequency shift.  Rows matching none are kept as
    suppressed noise: severity low, no tier or polarity, and the kind and score of
    whichever side is empty (or of a shift).
    """
    d = deltas.where(F.col("delta") != 0)
    d = d.withColumn("previous_share", _share("previous_count", "previous_lines")).withColumn(
        "current_share", _share("current_count", "current_lines")
    )
    pc, cc = F.col("previous_count"), F.col("current_count")
    ps, cs = F.col("previous_share"), F.col("current_share")
    err = F.coalesce(F.col("is_error"), F.lit(False))
    both = (pc > 0) & (cc > 0)

    def present(count: Column, share: Column) -> Column:
        return (count >= opts.presence_min_count) & (share >= opts.presence_min_share)

    shift = (
        (F.greatest(pc, cc) >= opts.shift_min_count)
        & (F.abs(cs - ps) >= opts.shift_min_share_change)
        & (F.greatest(ps, cs) >= F.least(ps, cs) * opts.shift_min_ratio)
    )
    rules = [
        (err & (pc == 0), "new_error_pattern", 0, "high", "regression", opts.error_base + opts.error_slope * cs),
        (err & both & (cs > ps) & shift, "escalated_pattern", 0, "high", "regression", opts.error_base + opts.error_slope * cs),
        (err & (cc == 0), "resolved_pattern", 1, "high", "recovery", opts.error_base + opts.error_slope * ps),
        ((pc == 0) & present(cc, cs), "new_template", 2, "medium", None, cs),
        ((cc == 0) & present(pc, ps), "vanished_template", 2, "medium", None, ps),
        (both & shift, "frequency_shift", 3, "medium", None, F.abs(cs - ps)),
    ]

    def chain(pick):
        expr = None
        for cond, *values in rules:
            v = pick(values)
            v = v if isinstance(v, Column) else F.lit(v)
            expr = F.when(cond, v) if expr is None else expr.when(cond, v)
        return expr

    matched = F.greatest(*[cond for cond, *_ in rules]) if len(rules) > 1 else rules[0][0]
    noise_kind = F.when(pc == 0, "new_template").when(cc == 0, "vanished_template").otherwise("frequency_shift")
    noise_score = F.when(pc == 0, cs).when(cc == 0, ps).otherwise(F.abs(cs - ps))
    return d.select(
        "*",
        matched.alias("significant"),
        F.coalesce(chain(lambda v: v[0]), noise_kind).alias("kind"),
        chain(lambda v: v[1]).cast("int").alias("tier"),
        F.coalesce(chain(lambda v: v[2]), F.lit("low")).alias("severity"),
        chain(lambda v: v[3]).cast("string").alias("polarity"),
        F.coalesce(chain(lambda v: v[4]), noise_score).cast("double").alias("significance"),
    )


def significant_of_kind(classified: DataFrame, kind: str) -> DataFrame:
    return classified.where(F.col("significant") & (F.col("kind") == kind))


def rank_changes(classified: DataFrame) -> DataFrame:
    """Significant changes numbered within their pair: tier, then score descending,
    then template id in binary order."""
    w = Window.partitionBy("run_id").orderBy(
        F.col("tier").asc(), F.col("significance").desc(), F.col("template_id").asc()
    )
    return classified.where(F.col("significant")).withColumn("rank", F.row_number().over(w))


RANKED_COLUMNS = ("run_id", "rank", "template_id", "kind", "tier", "significance")


def top_changes(ranked: DataFrame, k: int) -> DataFrame:
    """The first k ranked changes of each pair and how many were left out.

    Ranks run 1..n within a pair, so n is the greatest rank: a partial
    aggregate, joined to the k kept rows.
    """
    sizes = ranked.groupBy("run_id").agg(F.max("rank").alias("_n"))
    return (
        ranked.where(F.col("rank") <= k)
        .join(sizes, "run_id", "inner")
        .select(
            "run_id", "rank", "template_id", "kind", "significance",
            F.greatest(F.col("_n") - k, F.lit(0)).cast("long").alias("remaining"),
        )
    )


DASH = "—"
ARROW = "→"


def describe_changes(ranked: DataFrame) -> DataFrame:
    """Readable summary and count evidence of every ranked change."""
    t = F.col("template")
    x_prev = F.concat(percent_text("previous_count", "previous_lines"), F.lit("%"))
    x_cur = F.concat(percent_text("current_count", "current_lines"), F.lit("%"))
    n, m = F.col("previous_count").cast("string"), F.col("current_count").cast("string")
    quoted = F.concat(F.lit('"'), t, F.lit('"'))
    appears = F.concat(F.lit("appears "), m, F.lit(f"x on changed, absent on baseline"))
    appeared = F.concat(F.lit("appeared "), n, F.lit("x on baseline, absent on changed"))
    moved = F.concat(n, F.lit(f"x {ARROW} "), m, F.lit("x"))
    kind = F.col("kind")
    summary = (
        F.when(kind == "new_error_pattern", F.concat(F.lit("New error: "), quoted, F.lit(f" {DASH} "), x_cur, F.lit(" of changed")))
        .when(kind == "resolved_pattern", F.concat(F.lit("Resolved error: "), quoted, F.lit(f" {DASH} was "), x_prev, F.lit(" of baseline")))
        .when(kind == "vanished_template", F.concat(F.lit("Disappeared: "), quoted, F.lit(f" {DASH} was "), x_prev, F.lit(" of baseline")))
        .when(kind == "new_template", F.concat(F.lit("New: "), quoted, F.lit(f" {DASH} "), x_cur, F.lit(" of changed")))
        .when(kind == "frequency_shift", F.concat(F.lit("Frequency shift: "), quoted, F.lit(" "), x_prev, F.lit(f" {ARROW} "), x_cur))
        .when(kind == "escalated_pattern", F.concat(F.lit("Escalated error: "), quoted, F.lit(" "), x_prev, F.lit(f" {ARROW} "), x_cur))
    )
    evidence = (
        F.when(kind.isin("new_error_pattern", "new_template"), F.array(appears))
        .when(kind.isin("resolved_pattern", "vanished_template"), F.array(appeared))
        .otherwise(F.array(moved))
    )
    return ranked.withColumn("summary", summary).withColumn("evidence", evidence)


def line_references(ranked: DataFrame, templated: DataFrame, cap: int) -> DataFrame:
    """The smallest ``cap`` line numbers on each side that carry each ranked change's template.

    The limit comes first: ``row_number() <= cap`` straight on the lines is planned as a
    group limit before the shuffle as well as after it, so a template covering a third
    of a huge run ships at most ``cap`` rows per task.  Only then are the lines cut
    down to the (run, template) keys of ranked changes.
    """
    keys = ranked.select(F.col("current_run_id").alias("run_id"), "template_id").unionByName(
        ranked.select(F.col("baseline_run_id").alias("run_id"), "template_id")
    ).distinct()
    lines = templated.select("run_id", "line_no", "template_id")
    w = Window.partitionBy("run_id", "template_id").orderBy("line_no")
    refs = (
        lines.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= cap)
        .join(keys, ["run_id", "template_id"], "left_semi")
        .groupBy("run_id", "template_id")
        .agg(F.array_sort(F.collect_list("line_no")).alias("refs"))
    )
    cur = refs.select(F.col("run_id").alias("current_run_id"), "template_id", F.col("refs").alias("changed_line_refs"))
    prev = refs.select(F.col("run_id").alias("baseline_run_id"), "template_id", F.col("refs").alias("baseline_line_refs"))
    empty = F.array().cast("array<bigint>")
    return (
        ranked.select("run_id", "rank", "template_id", "baseline_run_id", "current_run_id")
        .join(prev, ["baseline_run_id", "template_id"], "left")
        .join(cur, ["current_run_id", "template_id"], "left")
        .select(
            "run_id", "rank", "template_id",
            F.coalesce("baseline_line_refs", empty).alias("baseline_line_refs"),
            F.coalesce("changed_line_refs", empty).alias("changed_line_refs"),
        )
    )


def change_summaries(
    sized_pairs: DataFrame, deltas: DataFrame, branching: DataFrame, rate_changes: DataFrame, classified: DataFrame,
    tolerance: float,
) -> DataFrame:
    """Total, significant and suppressed change counts per pair.

    total = changed templates + source templates whose successor entropy moved +
    bigrams whose probability changed; new and vanished bigrams are not counted.
    """
    t = deltas.where(F.col("delta") != 0).groupBy("run_id").agg(F.count(F.lit(1)).alias("_t"))
    b = branching.where(F.abs("delta_bits") > tolerance).groupBy("run_id").agg(F.count(F.lit(1)).alias("_b"))
    r = rate_changes.groupBy("run_id").agg(F.count(F.lit(1)).alias("_r"))
    s = classified.groupBy("run_id").agg(
        F.count_if(F.col("significant")).alias("_s"),
        F.bool_or(F.col("significant") & F.col("polarity").eqNullSafe("regression")).alias("_reg"),
    )
    out = sized_pairs.select("run_id").join(t, "run_id", "left").join(b, "run_id", "left").join(r, "run_id", "left").join(s, "run_id", "left")
    total = (F.coalesce("_t", F.lit(0)) + F.coalesce("_b", F.lit(0)) + F.coalesce("_r", F.lit(0))).cast("long")
    sig = F.coalesce("_s", F.lit(0)).cast("long")
    return out.select(
        "run_id",
        total.alias("total_changes"),
        sig.alias("significant_changes"),
        (total - sig).alias("suppressed_changes"),
        F.coalesce("_reg", F.lit(False)).alias("has_regression"),
    )
