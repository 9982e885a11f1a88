"""Comparison of the two sides of every pair: template deltas, divergences,
new and vanished templates, and the same for template sequences.

Both sides are attached to the pair by two equi-joins on run id and then
combined by one aggregate keyed by (pair, item): a full outer join written as a
union, so each side is shuffled once.  Profiles are aggregated before they meet
the pairs, so a baseline shared by many runs costs one small row set per pair,
never a rescan of its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import pack_id, unpack_id


def paired(resolved: DataFrame) -> DataFrame:
    """Pairs that have a baseline.  ``run_id`` keys the pair and is also its current
    side (``current_run_id``); ``baseline_run_id`` is the previous side."""
    return resolved.where(F.col("baseline_run_id").isNotNull()).select(
        "run_id", F.col("run_id").alias("current_run_id"), "baseline_run_id"
    )


def user_pairs(pairs: DataFrame) -> DataFrame:
    """User-chosen pairs (pair_id, baseline_run_id, run_id) in the shape the pair
    operators take: the pair key in ``run_id`` and the current side in ``current_run_id``."""
    return pairs.select(
        F.col("pair_id").alias("run_id"), F.col("run_id").alias("current_run_id"), "baseline_run_id"
    )


def pair_sizes(pairs: DataFrame, stats: DataFrame) -> DataFrame:
    """Lines on each side of each pair (0 for an empty log)."""
    cur = stats.select(F.col("run_id").alias("current_run_id"), F.col("lines_observed").alias("current_lines"))
    prev = stats.select(F.col("run_id").alias("baseline_run_id"), F.col("lines_observed").alias("previous_lines"))
    return (
        pairs.join(cur, "current_run_id", "left")
        .join(prev, "baseline_run_id", "left")
        .select(
            "run_id",
            "current_run_id",
            "baseline_run_id",
            F.coalesce("previous_lines", F.lit(0)).cast("long").alias("previous_lines"),
            F.coalesce("current_lines", F.lit(0)).cast("long").alias("current_lines"),
        )
    )


def _two_sides(sized_pairs: DataFrame, items: DataFrame, item_keys: list[str], measures: list[str]) -> DataFrame:
    """Union of the current-side and previous-side rows of ``items`` for every pair, with packed ``item_keys``."""
    items = items.withColumns({key: pack_id(key) for key in item_keys})
    cur_items = items.withColumnRenamed("run_id", "current_run_id")
    cur = sized_pairs.join(cur_items, "current_run_id", "inner").select(
        "run_id", "current_run_id", "baseline_run_id", "previous_lines", "current_lines", *item_keys,
        *[F.col(m).alias(f"cur_{m}") for m in measures], *[F.lit(None).cast(items.schema[m].dataType).alias(f"prev_{m}") for m in measures],
    )
    prev_items = items.withColumnRenamed("run_id", "baseline_run_id")
    prev = sized_pairs.join(prev_items, "baseline_run_id", "inner").select(
        "run_id", "current_run_id", "baseline_run_id", "previous_lines", "current_lines", *item_keys,
        *[F.lit(None).cast(items.schema[m].dataType).alias(f"cur_{m}") for m in measures], *[F.col(m).alias(f"prev_{m}") for m in measures],
    )
    return cur.unionByName(prev)


def template_deltas(sized_pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per pair and template on either side.

    previous/current counts (0 when absent), delta, and frequencies (null when
    that side's count is 0), plus error flag and side sizes. Template text rides along
    if ``profiles`` has it.
    """
    text = [c for c in ("template",) if c in profiles.columns]
    items = profiles.select("run_id", "template_id", "n", "is_error", *text)
    both = _two_sides(sized_pairs, items, ["template_id"], ["n", "is_error", *text])
    agg = both.groupBy("run_id", "template_id").agg(
        F.first("baseline_run_id").alias("baseline_run_id"),
        F.first("current_run_id").alias("current_run_id"),
        F.coalesce(F.sum("prev_n"), F.lit(0)).cast("long").alias("previous_count"),
        F.coalesce(F.sum("cur_n"), F.lit(0)).cast("long").alias("current_count"),
        F.first("previous_lines").alias("previous_lines"),
        F.first("current_lines").alias("current_lines"),
        *[F.coalesce(F.max(f"cur_{c}"), F.max(f"prev_{c}")).alias(c) for c in ("is_error", *text)],
    )
    prev_f = F.when(F.col("previous_count") > 0, F.col("previous_count") / F.col("previous_lines"))
    cur_f = F.when(F.col("current_count") > 0, F.col("current_count") / F.col("current_lines"))
    return agg.select(
        "run_id",
        unpack_id("template_id").alias("template_id"),
        "previous_count",
        "current_count",
        (F.col("current_count") - F.col("previous_count")).alias("delta"),
        prev_f.alias("previous_frequency"),
        cur_f.alias("current_frequency"),
        "baseline_run_id",
        "current_run_id",
        "previous_lines",
        "current_lines",
        "is_error",
        *text,
    )


TEMPLATE_DELTA_COLUMNS = (
    "run_id", "template_id", "previous_count", "current_count", "delta", "previous_frequency", "current_frequency",
)


def divergences(sized_pairs: DataFrame, deltas: DataFrame, smoothing: float) -> DataFrame:
    """Smoothed KL(current || baseline), Jensen-Shannon divergence and stability per pair.

    With V templates in the union and N lines on a side, each side is smoothed
    as (count + a) / (N + a V).  Two empty sides give 0 (stability 1).
    """
    a = F.lit(float(smoothing))
    # V per pair is an aggregate joined back rather than a window, so a pair with
    # very many templates is a skewed join key that adaptive execution splits.
    sizes = deltas.groupBy("run_id").agg(F.count(F.lit(1)).alias("_v"))
    d = deltas.join(sizes, "run_id", "inner")
    p = (F.col("previous_count") + a) / (F.col("previous_lines") + a * F.col("_v"))
    q = (F.col("current_count") + a) / (F.col("current_lines") + a * F.col("_v"))
    d = d.withColumn("_p", p).withColumn("_q", q).withColumn("_m", (F.col("_p") + F.col("_q")) / 2)
    per_pair = d.groupBy("run_id").agg(
        F.sum(F.col("_q") * F.log2(F.col("_q") / F.col("_p"))).alias("kl_divergence"),
        (
            F.sum(F.col("_p") * F.log2(F.col("_p") / F.col("_m"))) / 2
            + F.sum(F.col("_q") * F.log2(F.col("_q") / F.col("_m"))) / 2
        ).alias("js_divergence"),
    )
    out = sized_pairs.select("run_id").join(per_pair, "run_id", "left")
    js = F.coalesce("js_divergence", F.lit(0.0))
    return out.select(
        "run_id",
        F.coalesce("kl_divergence", F.lit(0.0)).alias("kl_divergence"),
        js.alias("js_divergence"),
        (F.lit(1.0) - js).alias("stability_score"),
    )


def new_templates(deltas: DataFrame) -> DataFrame:
    return deltas.where(F.col("previous_count") == 0).select("run_id", "template_id", "current_count")


def vanished_templates(deltas: DataFrame) -> DataFrame:
    return deltas.where(F.col("current_count") == 0).select("run_id", "template_id", "previous_count")


def bigram_deltas(sized_pairs: DataFrame, transitions: DataFrame) -> DataFrame:
    """One row per pair and bigram on either side: counts and leaving totals per side (null when absent)."""
    items = transitions.select("run_id", "src", "dst", "n", "n_out")
    both = _two_sides(sized_pairs, items, ["src", "dst"], ["n", "n_out"])
    counts = both.groupBy("run_id", "src", "dst").agg(
        F.max("prev_n").alias("previous_n"),
        F.max("prev_n_out").alias("previous_n_out"),
        F.max("cur_n").alias("current_n"),
        F.max("cur_n_out").alias("current_n_out"),
    )
    return counts.select(
        "run_id", unpack_id("src").alias("src"), unpack_id("dst").alias("dst"),
        "previous_n", "previous_n_out", (F.col("previous_n") / F.col("previous_n_out")).alias("previous_probability"),
        "current_n", "current_n_out", (F.col("current_n") / F.col("current_n_out")).alias("current_probability"),
    )


def ngram_rate_changes(bigrams: DataFrame) -> DataFrame:
    """Bigrams on both sides whose conditional probability differs, compared exactly
    by cross-multiplying integer counts."""
    both = F.col("previous_n").isNotNull() & F.col("current_n").isNotNull()
    differ = F.col("previous_n") * F.col("current_n_out") != F.col("current_n") * F.col("previous_n_out")
    return bigrams.where(both & differ).select(
        "run_id",
        "src",
        "dst",
        "previous_probability",
        "current_probability",
        (F.col("current_probability") - F.col("previous_probability")).alias("delta"),
    )


def new_ngrams(bigrams: DataFrame) -> DataFrame:
    return bigrams.where(F.col("previous_n").isNull()).select(
        "run_id", "src", "dst", F.col("current_n").alias("current_count")
    )


def vanished_ngrams(bigrams: DataFrame) -> DataFrame:
    return bigrams.where(F.col("current_n").isNull()).select(
        "run_id", "src", "dst", F.col("previous_n").alias("previous_count")
    )


def entropy_changes(bigrams: DataFrame) -> DataFrame:
    """Bigrams that add different amounts to the entropies of the two sides.

    The others leave the difference of both entropies as it is. They are most of all: what follows a template is usually the same on
    both sides, and a template that only ever has one successor has no entropy.
    """
    previous, current = (F.coalesce(F.col(p) * F.log2(p), F.lit(0.0)) for p in ("previous_probability", "current_probability"))
    return bigrams.where(previous != current)


def branching_deltas(bigrams: DataFrame) -> DataFrame:
    """Per pair and source template with successors on either side: entropy on each
    side (0 when absent) and delta_bits = current - previous.

    ``bigrams`` has the probabilities of both sides, so neither is joined again.
    """
    def entropy(p: str) -> Column:
        return F.coalesce(F.lit(0.0) - F.sum(F.col(p) * F.log2(p)), F.lit(0.0))

    per_source = bigrams.withColumn("template_id", pack_id("src")).groupBy("run_id", "template_id")
    agg = per_source.agg(
        entropy("previous_probability").alias("previous_entropy_bits"), entropy("current_probability").alias("current_entropy_bits")
    )
    return agg.withColumn("template_id", unpack_id("template_id")).withColumn(
        "delta_bits", F.col("current_entropy_bits") - F.col("previous_entropy_bits")
    )
