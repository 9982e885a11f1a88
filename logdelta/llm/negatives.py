"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Vectors are scored exactly, as integers. Every anchor has to meet every row, so tiles of anchors are multiplied with tiles of candidates by
Strassen's recursion, which needs seven products of half-size tiles instead of eight. Of a tile's scores only the best of each anchor are
kept, in heaps that merge: first the positives, then the negatives in the score window that each positive opens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logdelta.llm.staging import stage

# Components are scaled by SCALE and rounded down.
SCALE = 256
# Tiles with a side of LEAF or less are multiplied directly.
LEAF = 32
# Anchors and candidates of one tile, and the components of all anchors that are sent to the tasks at a time.
ANCHORS, CANDIDATES, SLICE = 512, 2048, 4_000_000
# Candidates in one written file; few enough that the work of a slice spreads over all cores.
FILE_ROWS = 8192
# Scores of larger size would not leave room for exact arithmetic.
LARGEST = 1 << 62
_NONE = np.iinfo(np.int64).min


def _even(tile: np.ndarray) -> np.ndarray:
    """The tile with zeros added so that both sides are even."""
    rows, columns = tile.shape
    return np.pad(tile, ((0, rows % 2), (0, columns % 2))) if rows % 2 or columns % 2 else tile


def multiply(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """Product of two int64 matrices, exact if its entries fit: sums that overflow on the way come back, as they wrap around."""
    rows, columns = len(a), b.shape[1]
    if min(rows, a.shape[1], columns) <= leaf:
        bound = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
        # Doubles hold integers up to 2^53, and their product is many times faster.
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64) if bound < 1 << 53 else a @ b
    a, b = _even(a), _even(b)
    m, k, n = len(a) // 2, len(b) // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    p1 = multiply(a11 + a22, b11 + b22, leaf)
    p2 = multiply(a21 + a22, b11, leaf)
    p3 = multiply(a11, b12 - b22, leaf)
    p4 = multiply(a22, b21 - b11, leaf)
    p5 = multiply(a11 + a12, b22, leaf)
    p6 = multiply(a21 - a11, b11 + b12, leaf)
    p7 = multiply(a12 - a22, b21 + b22, leaf)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:rows, :columns]


class Heaps:
    """The ``size`` best (score, id) of each of ``slots`` slots: higher scores first, then smaller ids."""

    def __init__(self, slots: int, size: int):
        self.size = size
        self.score = np.full((slots, size), _NONE)
        self.id = np.full((slots, size), np.iinfo(np.int64).max)

    def merge(self, slots: slice, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Take in the ``allowed`` ones of a tile of ``scores``: a row for each slot of ``slots``, a column for each of ``ids``, which rise."""
        score, held = self.score[slots], self.id[slots]
        allowed = allowed & ((scores > score[:, -1:]) | ((scores == score[:, -1:]) & (ids < held[:, -1:])))
        if np.count_nonzero(allowed) > 4 * allowed.shape[0] * self.size and scores.shape[1] > self.size:
            floor = np.partition(np.where(allowed, scores, _NONE), -self.size, axis=1)[:, -self.size]
            allowed &= scores >= floor[:, None]
            if np.count_nonzero(allowed) > 4 * allowed.shape[0] * self.size:
                ties = allowed & (scores == floor[:, None])
                allowed &= ~ties | (np.cumsum(ties, axis=1) <= self.size)
        row, column = np.nonzero(allowed)
        if not len(row):
            return
        old = np.repeat(np.arange(len(score)), self.size)
        slot = np.concatenate([old, row])
        value = np.concatenate([score.ravel(), scores[row, column]])
        name = np.concatenate([held.ravel(), ids[column]])
        order = np.lexsort([name, ~value, slot])
        starts = np.searchsorted(slot[order], np.arange(len(score)))
        best = order[starts[:, None] + np.arange(self.size)]
        self.score[slots], self.id[slots] = value[best], name[best]

    def filled(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slot, id and score of everything held."""
        slot, place = np.nonzero(self.score != _NONE)
        return slot, self.id[slot, place], self.score[slot, place]


def _tile(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Integer vectors as the rows of a matrix, short ones filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    found = np.zeros((len(vectors), width), np.int64)
    found[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return found


def _usable(vectors: DataFrame, anchor: Column) -> DataFrame:
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = vectors.select(
        F.col("vec_id").cast("long"), F.col("label"), values.alias("embedding"), F.coalesce(anchor, F.lit(False)).alias("is_anchor")
    ).where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    first = F.min(F.struct("label", "embedding", "is_anchor"))
    scaled = F.transform("v.embedding", lambda x: F.floor(x * SCALE))
    return known.repartition(max(vectors.count() // FILE_ROWS, 1), "vec_id").groupBy("vec_id").agg(first.alias("v")).select("vec_id", "v.label", "v.is_anchor", scaled.alias("vector"))


def hard_negatives(
    spark: SparkSession, vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, lowest_percent: int = 80
) -> DataFrame:
    """The hardest negatives of every anchor, for each of its positives.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; the rows where ``anchor`` is true are the anchors. A row's score is the inner product with the
    anchor, of components x as floor(256 * x). An anchor's positives are its best other rows of equal label, its negatives rows of another label
    with a score of ``lowest_percent`` to 100 percent of the positive's. One row per anchor, positive and negative: ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score``, ``negative_score``. Equal scores are ordered by id.

    Rows with a null id, label, vector or component, or one that is not finite, take no part. Rows that repeat an id count once, with their smallest label and
    vector. A shorter vector counts as filled up with zeros. Scores must stay below 2^62; the job stops if they might not.

    Anchors are sent to the tasks in slices of at most ``SLICE`` components, and each slice meets the written candidates where they
    lie: vectors are shuffled once, to find repeated ids.
    """
    rows = stage(spark, _usable(vectors, anchor), "scaled-vectors")
    size = rows.agg(F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", lambda x: F.abs(x)))), F.count_if("is_anchor")).first()
    width, largest, n_anchors = max(size[0] or 0, 1), size[1] or 0, size[2]
    if width * largest * largest >= LARGEST:
        raise ValueError(f"components of up to {largest / SCALE:g} in {width} dimensions are too large for exact scores")
    slices = -(-n_anchors * width // SLICE)
    found = [_slice_negatives(spark, rows, width, at, slices, positives, negatives, lowest_percent) for at in range(max(slices, 1))]
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def _best(rows: DataFrame, keys: list[str], keep: int) -> DataFrame:
    """Merge the heaps of all tasks: the ``keep`` best of each of ``keys``, numbered."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def _slice_negatives(
    spark: SparkSession, rows: DataFrame, width: int, at: int, slices: int, positives: int, negatives: int, lowest_percent: int
) -> DataFrame:
    own = rows.where("is_anchor").where(F.pmod(F.xxhash64("vec_id"), F.lit(max(slices, 1))) == at)
    anchors = own.select("vec_id", "label", "vector").toArrow().combine_chunks()
    labels = anchors.column("label").to_pandas().to_numpy()
    ids, tiles = anchors.column("vec_id").to_numpy(), _tile(anchors.column("vector").combine_chunks(), width)
    sent = spark.sparkContext.broadcast((ids, labels, tiles))

    def search(equal: bool, keep: int, windows: tuple[np.ndarray, np.ndarray] | None):
        """A task's best rows for each anchor and window; ``windows`` holds the lowest and highest score of each, in percent."""
        n_windows = 1 if windows is None else windows[0].shape[1]
        limits = spark.sparkContext.broadcast(windows)

        def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, labels, tiles = sent.value
            heaps = [Heaps(len(ids), keep) for _ in range(n_windows)]
            for batch in found:
                for start in range(0, len(batch), CANDIDATES):
                    part = batch.slice(start, CANDIDATES).sort_by("vec_id")
                    names, kinds = part.column(0).to_numpy(), part.column(1).to_pandas().to_numpy()
                    columns = np.ascontiguousarray(_tile(part.column(2), width).T)
                    for first in range(0, len(ids), ANCHORS):
                        some = slice(first, first + ANCHORS)
                        scores = multiply(tiles[some], columns)
                        same = labels[some, None] == kinds
                        allowed = same & (ids[some, None] != names) if equal else ~same
                        for w, heap in enumerate(heaps):
                            inside = allowed
                            if limits.value is not None:
                                low, high = (limit[some, w, None] for limit in limits.value)
                                inside = allowed & (scores >= low) & (scores <= high)
                            heap.merge(some, scores, inside, names)
            for w, heap in enumerate(heaps):
                slot, name, score = heap.filled()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[slot]), pa.array(np.full(len(slot), w + 1, np.int32)), pa.array(name), pa.array(score)],
                    ["anchor_id", "window", "vec_id", "score"],
                )

        return rows.select("vec_id", "label", "vector").mapInArrow(batches, "anchor_id long, window int, vec_id long, score long")

    best = stage(spark, _best(search(True, positives, None), ["anchor_id"], positives).drop("window"), "positives")
    opened = best.toArrow()
    # The lowest score is the smallest whole number that is not below its share of the positive's; no window is open where low > high.
    low, high = np.full((len(ids), positives), 1), np.zeros((len(ids), positives), np.int64)
    order = np.argsort(ids)
    slot = order[np.searchsorted(ids, opened.column("anchor_id").to_numpy(), sorter=order)]
    place, score = opened.column("rank").to_numpy() - 1, opened.column("score").to_numpy()
    low[slot, place], high[slot, place] = -(-lowest_percent * score // 100), score
    near = _best(search(False, negatives, (low, high)), ["anchor_id", "window"], negatives)
    pairs = best.select("anchor_id", F.col("rank").alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return near.join(pairs, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
