"""Joins whose hottest keys never fill one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot if it takes one in HOTTEST of the counted rows; so there are never more than HOTTEST hot keys.
HOTTEST = 100_000


def join_counted(rows: DataFrame, found: DataFrame, keys: list[str], count: str, hottest: int = HOTTEST) -> DataFrame:
    """Left join of ``rows`` with ``found``, which holds each value of ``keys`` once and in ``count`` how many of ``rows`` have it.

    Hot keys are broadcast, which their bound allows, and the rows that have them stay where they are. All others are
    shuffled, and none of them is large. Both inputs should be written tables, as each is read twice.
    """
    total = found.agg(F.sum(count)).first()[0] or 0
    is_hot = F.col(count).cast("double") * hottest >= total
    hot, rest = F.broadcast(found.where(is_hot)), found.where(~is_hot)
    return rows.join(hot, keys).unionByName(rows.join(hot, keys, "left_anti").join(rest, keys, "left"), allowMissingColumns=True)
