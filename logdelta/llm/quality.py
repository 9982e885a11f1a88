"""Quality classifier: a sparse ensemble of rules over text statistics.

Trees are grown on a bounded sample of labelled documents, every path of a tree becomes a rule (all its
comparisons hold), and a lasso logistic regression gives weights to the few rules that
matter. The result is one Spark column expression, so scoring runs inside the scan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logdelta.llm.staging import stage

# Shares and averages over the whole text; each is a number for every text, empty ones too.
STATISTICS = (
    "log_chars", "log_words", "word_chars", "symbol_share", "upper_share", "digit_share", "distinct_share", "bar_share", "line_words",
)


def statistics(text: Column) -> Column:
    """Struct of ``STATISTICS`` of a text; a null text counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.filter(F.split(text, " "), lambda w: w != "")
    counted = F.struct(
        F.length(text).cast("double").alias("chars"),
        F.size(words).cast("double").alias("words"),
        F.size(F.array_distinct(words)).cast("double").alias("distinct"),
        F.regexp_count(text, F.lit(r"[!-/:-@\[-`{-~&&[^.,]]")).cast("double").alias("symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("double").alias("upper"),
        F.regexp_count(text, F.lit("[0-9]")).cast("double").alias("digits"),
        F.regexp_count(text, F.lit(r"\|")).cast("double").alias("bars"),
        F.regexp_count(text, F.lit("\n")).cast("double").alias("breaks"),
    )

    def shares(c: Column) -> Column:
        chars, words = F.greatest(c["chars"], F.lit(1.0)), F.greatest(c["words"], F.lit(1.0))
        found = (
            F.log1p(c["chars"]), F.log1p(c["words"]), c["chars"] / words, c["symbols"] / chars, c["upper"] / chars,
            c["digits"] / chars, c["distinct"] / words, c["bars"] / words, c["words"] / (c["breaks"] + 1),
        )
        return F.struct(*[value.alias(name) for name, value in zip(STATISTICS, found, strict=True)])

    # One element, so that the counts are taken once and not once for each share.
    return F.transform(F.array(counted), shares)[0]


@dataclass(frozen=True)
class Rule:
    """Holds where every statistic lies in its range (above ``low``, up to ``high``)."""

    ranges: tuple[tuple[str, float, float], ...]

    def column(self, stats: Column) -> Column:
        held = F.lit(True)
        for name, low, high in self.ranges:
            if low > -math.inf:
                held &= stats[name] > low
            if high < math.inf:
                held &= stats[name] <= high
        return held


@dataclass(frozen=True)
class RuleEnsemble:
    rules: tuple[Rule, ...]
    weights: tuple[float, ...]
    intercept: float

    def score(self, text: Column) -> Column:
        """Probability of good quality, 0 to 1, as one column expression."""

        def logistic(stats: Column) -> Column:
            total = F.lit(self.intercept)
            for rule, weight in zip(self.rules, self.weights, strict=True):
                total += F.when(rule.column(stats), weight).otherwise(0.0)
            return 1 / (1 + F.exp(-total))

        return F.transform(F.array(statistics(text)), logistic)[0]


def _paths(node, ranges: dict[str, tuple[float, float]]) -> list[Rule]:
    """A rule for every node below the root of a fitted tree."""
    found = [Rule(tuple((name, low, high) for name, (low, high) in sorted(ranges.items())))] if ranges else []
    if node.numDescendants() == 0:
        return found
    name, at = STATISTICS[node.split().featureIndex()], node.split().threshold()
    low, high = ranges.get(name, (-math.inf, math.inf))
    left = _paths(node.leftChild(), ranges | {name: (low, min(high, at))})
    return found + left + _paths(node.rightChild(), ranges | {name: (max(low, at), high)})


def train(
    spark: SparkSession, texts: DataFrame, sample: int = 20_000, trees: int = 8, depth: int = 4, lasso: float = 0.0005
) -> RuleEnsemble:
    """Fit the ensemble on ``texts`` (``text``, ``quality`` 0 or 1, ``pick`` a number that draws the sample).

    At most about ``sample`` rows are used. Rows with another or no quality are left out; if one class is
    missing, every text gets the share of the class that is there.
    """
    known = texts.where("quality in (0, 1)")
    total = known.count()
    drawn = known.where(F.pmod(F.xxhash64("pick"), F.lit(1 << 30)) * F.lit(float(total)) < F.lit(float(sample << 30)))
    stats = stage(
        spark, drawn.select(F.col("quality").cast("double").alias("label"), statistics(F.col("text")).alias("s")), "statistics"
    )
    good, n = stats.agg(F.sum("label"), F.count(F.lit(1))).first()
    if not n or good in (0, n):
        return RuleEnsemble((), (), 0.0 if not n else math.log((good + 1) / (n - good + 1)))

    # Both classes weigh the same while rules are grown, so that the rarer one is described as well.
    rows = stats.select(
        "label", "s", array_to_vector(F.array(*[F.col("s")[name] for name in STATISTICS])).alias("features"),
        F.when(F.col("label") == 1, n / (2 * good)).otherwise(n / (2 * (n - good))).alias("weight"),
    ).coalesce(4).cache()
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, minInstancesPerNode=5, featureSubsetStrategy="onethird", weightCol="weight", seed=1
    ).fit(rows)
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule in _paths(tree._java_obj.rootNode(), {})))
    held = rows.select(
        "label", array_to_vector(F.array(*[rule.column(F.col("s")).cast("double") for rule in rules])).alias("features")
    )
    fitted = LogisticRegression(regParam=lasso, elasticNetParam=1.0, standardization=False, maxIter=60).fit(held)
    rows.unpersist()
    kept = [(rule, float(w)) for rule, w in zip(rules, fitted.coefficients.toArray(), strict=True) if w]
    return RuleEnsemble(tuple(r for r, _ in kept), tuple(w for _, w in kept), float(fitted.intercept))
