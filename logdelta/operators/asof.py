"""As-of join: for every probe, the latest earlier candidate with the same key.

Spark has no as-of join, and writing one as an inequality join is quadratic
per key.  Here probes and candidates are unioned and a window carries the last
candidate forward.  Windows are per (key, time bucket); what a bucket inherits
from earlier buckets comes from a small per-bucket table.  So a hot key is
spread over its buckets instead of sorting on one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_before(
    probes: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    probe_id: str,
    value: str,
    out: str,
) -> DataFrame:
    """For each probe row: ``out`` = ``value`` of the candidate with equal ``keys`` and the
    greatest ``order`` strictly below the probe's own ``order``.

    ``bucket`` must be a monotone function of ``order`` (for example the date of a
    timestamp).  On equal ``order`` the probe sorts first, so a row never picks
    itself.  Probes with a null key get null.
    """
    keys = list(keys)
    order = list(order)
    p = probes.select(
        *keys, *order, bucket.alias("_bucket"), F.lit(0).alias("_side"), F.col(probe_id).alias("_probe"),
        F.lit(None).cast(candidates.schema[value].dataType).alias("_value"),
    )
    any_null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    c = candidates.where(~any_null_key).select(
        *keys, *order, bucket.alias("_bucket"), F.lit(1).alias("_side"),
        F.lit(None).cast(probes.schema[probe_id].dataType).alias("_probe"), F.col(value).alias("_value"),
    )
    both = p.unionByName(c)
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order, "_side").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = both.withColumn("_here", F.last("_value", ignorenulls=True).over(in_bucket))
    found = ranked.where(F.col("_side") == 0)

    per_bucket = both.groupBy(*keys, "_bucket").agg(
        F.max_by("_value", F.when(F.col("_side") == 1, F.struct(*order))).alias("_best")
    )
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, "_bucket", F.last("_best", ignorenulls=True).over(earlier).alias("_carry"))

    joined = found.join(carry, [*keys, "_bucket"], "left")
    return joined.select(
        F.col("_probe").alias(probe_id), F.coalesce("_here", "_carry").alias(out)
    )
