"""Order-dependent work inside one run without putting the run on one task.

A run's lines are cut into fixed ranges of ``line_no`` (blocks).  Windows run
per (run, block), and a small per-block table carries what crosses a block
boundary, so the work of one huge run spreads over as many tasks as it has
blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def block_of(line_no: str, block_size: int) -> Column:
    return F.floor(F.col(line_no) / F.lit(block_size)).cast("long")


def with_next(df: DataFrame, key: str, order: str, value: str, out: str, block_size: int, replayed: bool = False) -> DataFrame:
    """Add ``out`` = ``value`` of the next row of the same ``key`` in ``order``.

    Inside a block this is ``lead``.  The last row of a block takes the first row
    of the next non-empty block, found by a window over one row per block. With ``replayed``, rows that agree on ``key`` and ``order``
    are replays, and one of them is kept.
    """
    if replayed:
        within = with_next_in_block(df, key, order, value, out, block_size, replayed)
        # Blocks are sorted by now. With all columns in the first row, both uses of the blocks read the same shuffle.
        first = F.struct(order, value, *[c for c in df.columns if c not in (key, order, value)])
        heads = within.groupBy(key, "_block").agg(F.min(first).alias("_head"))
    else:
        b = df.withColumn("_block", block_of(order, block_size))
        within = b.withColumn(out, F.lead(value).over(Window.partitionBy(key, "_block").orderBy(order)))
        heads = b.groupBy(key, "_block").agg(F.min(F.struct(F.col(order), F.col(value))).alias("_head"))
    following = heads.select(
        key,
        "_block",
        F.lead(F.col("_head")[value]).over(Window.partitionBy(key).orderBy("_block")).alias("_next_head"),
    )
    return (
        within.join(following, [key, "_block"], "left")
        .withColumn(out, F.coalesce(F.col(out), F.col("_next_head")))
        .drop("_block", "_next_head")
    )


def with_next_in_block(df: DataFrame, key: str, order: str, value: str, out: str, block_size: int, replayed: bool = False) -> DataFrame:
    """Add ``_block`` and ``out`` = ``value`` of the next row of the same ``key`` and block; null for the last row of a block.

    With ``replayed``, rows that agree on ``key`` and ``order`` are replays, and one of them is kept. A block is gathered once for both.
    """
    b = df.withColumn("_block", block_of(order, block_size)).repartition(key, "_block")
    w = Window.partitionBy(key, "_block").orderBy(order)
    if not replayed:
        return b.withColumn(out, F.lead(value).over(w))
    # Replays are neighbours here. The last of them is kept, since the row after it has the next value.
    placed = b.withColumns({out: F.lead(value).over(w), "_replayed": F.lead(order).over(w).eqNullSafe(F.col(order)) & F.lead(F.lit(True)).over(w)})
    return placed.where(F.col("_replayed").isNull() | ~F.col("_replayed")).drop("_replayed")


def next_across_blocks(df: DataFrame, key: str, order: str, value: str, out: str) -> DataFrame:
    """The last row of each block but the last, with the first ``value`` of the next non-empty block as ``out``.

    ``df`` comes from ``with_next_in_block``. One row per block takes part.
    """
    edges = df.groupBy(key, "_block").agg(F.min(F.struct(order, value)).alias("_head"), F.max(F.struct(order, value)).alias("_tail"))
    following = F.lead(F.col("_head")[value]).over(Window.partitionBy(key).orderBy("_block"))
    return edges.select(key, F.col("_tail")[value].alias(value), following.alias(out)).where(F.col(out).isNotNull())


def with_position(df: DataFrame, key: str, order: str, out: str, block_size: int, replayed: bool = False) -> DataFrame:
    """Add ``out`` = 0-based position of the row within its ``key`` in ``order``.

    Positions are block offsets (a running sum over one row per block) plus the
    row number inside the block. With ``replayed``, rows that agree on ``key`` and ``order`` are replays, and one of them is kept.
    """
    b = df.withColumn("_block", block_of(order, block_size))
    if replayed:
        b = b.repartition(key, "_block").dropDuplicates([key, "_block", order])
    sizes = b.groupBy(key, "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(key, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inner = F.row_number().over(Window.partitionBy(key, "_block").orderBy(order)) - 1
    return (
        b.withColumn("_inner", inner)
        .join(offsets, [key, "_block"], "inner")
        .withColumn(out, (F.col("_offset") + F.col("_inner")).cast("long"))
        .drop("_block", "_inner", "_offset")
    )


def with_last(df: DataFrame, key: str, order: str, value: str, size: int, out: str, block_size: int) -> DataFrame:
    """Add ``out``, the ``value`` of the last ``size`` rows of the same ``key`` up to the row itself, oldest first; fewer at the start.

    Rows are numbered first, so that every block is full and what a block needs from before lies in the previous one: its last
    ``size - 1`` rows are copied over. ``_position`` is kept: the 0-based place of the row.
    """
    block_size = max(block_size, size)
    placed = with_position(df, key, order, "_position", block_size).withColumn("_block", block_of("_position", block_size))
    own = placed.withColumn("_copy", F.lit(False))
    ends = placed.where(F.col("_position") % block_size > block_size - size)
    copied = ends.withColumns({"_block": F.col("_block") + 1, "_copy": F.lit(True)})
    last = Window.partitionBy(key, "_block").orderBy("_position").rowsBetween(1 - size, Window.currentRow)
    return own.union(copied).withColumn(out, F.collect_list(value).over(last)).where(~F.col("_copy")).drop("_block", "_copy")


def running_sums(df: DataFrame, keys: list[str], order: list[str], sums: list[str], block_size: int) -> DataFrame:
    """Replace each of ``sums`` by its running total within ``keys``, in ``order`` and up to the row itself.

    Blocks are ranges of the first column of ``order``; each starts from the total of the blocks before it.
    """
    b = df.withColumn("_block", block_of(order[0], block_size))
    totals = b.groupBy(*keys, "_block").agg(*[F.sum(s).alias(s) for s in sums])
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*keys, "_block", *[F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"_{s}") for s in sums])
    so_far = Window.partitionBy(*keys, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = b.withColumns({s: F.sum(s).over(so_far) for s in sums})
    return (
        inner.join(carried, [*keys, "_block"], "inner")
        .withColumns({s: F.col(s) + F.col(f"_{s}") for s in sums})
        .drop("_block", *[f"_{s}" for s in sums])
    )
