"""Near-duplicate vectors: an exact range join in a metric space.

On unit vectors the cosine is a matter of distance, so pivots can partition them: each vector's home is
the cell of its nearest pivot. If a neighbour within radius r has its home in another cell, the
triangle inequality puts the vector within 2r of being nearest to that cell's pivot; there
the vector is a guest. Every cell then finds all neighbours of its own vectors alone.

Where vectors lie about equally far from all pivots, as in many dimensions, most are guests in most cells. So
the number of pivots is chosen by what it costs on a sample, down to a single cell for the whole label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logdelta.llm.graph import block_pairs, components, star_edges
from logdelta.llm.staging import stage

# Vectors for which one pivot is set, and the most pivots that are set in all.
CELL = 8192
MAX_PIVOTS = 2048
# Vectors of a label on which the number of its pivots is chosen.
PROBES = 128


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps squares of huge or tiny values finite.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _matrix(column: pa.ListArray) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def cells_of(unit: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Home of each vector, and for every vector and cell whether it is there, at home or as a guest."""
    away = np.sqrt(np.maximum(0, 2 - 2 * unit @ pivots.T))
    return away.argmin(axis=1), away <= away.min(axis=1, keepdims=True) + 2 * radius


def comparisons(home: np.ndarray, member: np.ndarray) -> int:
    """Pairs that the cells compare: two vectors at home in one cell once, a vector and a guest of its cell once."""
    met = int(member[:, home].sum()) - len(home)
    at_home = np.bincount(home)
    same = int((at_home * (at_home - 1)).sum())
    return met - same // 2


def fewest_comparisons(probes: np.ndarray, pivots: np.ndarray, radius: float) -> np.ndarray:
    """As many of ``pivots`` as let the cells of ``probes`` compare the fewest pairs; none if a single cell does."""
    best, least = 0, len(probes) * (len(probes) - 1) // 2
    size = 2
    while size // 2 < len(pivots):
        cost = comparisons(*cells_of(probes, pivots[:size], radius))
        if cost < least:
            best, least = size, cost
        size *= 2
    return pivots[:best]


def _pivots(distinct: DataFrame, radius: float) -> dict[tuple[int, int], np.ndarray]:
    """Pivots of each large (label, length) group that gains by them: at most ``MAX_PIVOTS`` and a few in all, drawn by hash."""
    sizes = distinct.groupBy("label", "dims").agg(F.count(F.lit(1)).alias("n"))
    total = sizes.agg(F.sum("n")).first()[0] or 0
    per_pivot = max(CELL, total // MAX_PIVOTS)
    large = sizes.where(F.col("n") > per_pivot).withColumn("pivots", F.lit(2) * F.ceil(F.col("n") / per_pivot))
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = distinct.join(large, ["label", "dims"]).where(share * F.col("n") < F.col("pivots") + PROBES)
    found: dict[tuple[int, int], list] = {}
    for row in drawn.select("label", "dims", "pivots", "embedding").orderBy(F.xxhash64("vec_id", F.lit(1))).collect():
        found.setdefault((row.label, row.dims), [row.pivots]).append(row.embedding)
    chosen = {}
    for key, (pivots, *drawn_vectors) in found.items():
        unit = _unit(np.array(drawn_vectors, np.float64))
        # Pivots are no probes, since each has itself for a pivot.
        pivots = min(pivots, len(unit) // 2)
        chosen[key] = fewest_comparisons(unit[pivots:], unit[:pivots], radius)
    return {key: pivots for key, pivots in chosen.items() if len(pivots)}


def near_vectors(spark: SparkSession, vectors: DataFrame, min_cosine: float = 0.93) -> DataFrame:
    """Link vectors of equal ``label`` whose cosine is at least ``min_cosine``, missing none.

    One row per row of ``vectors`` (``vec_id``, ``embedding``, ``label``): ``vec_id``; ``n_links``, the
    number of other vectors linked directly; ``component_id``, the smallest ``vec_id`` reachable by
    links; ``kept``, whether that is the vector itself. A vector links with nothing if its label, id or itself is
    null, if it is zero or empty, or if it has a null or non-finite component; vectors of different
    lengths do not link. Equal vectors are compared once and counted in full. Needs a positive
    ``min_cosine``.
    """
    values = F.col("embedding").cast("array<double>")
    usable = (
        F.col("label").isNotNull()
        & F.col("vec_id").isNotNull()
        & F.coalesce(F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
        & F.coalesce(F.exists(values, lambda x: x != 0), F.lit(False))
    )
    rows = vectors.select(F.col("vec_id").cast("long"), "label", values.alias("embedding"), usable.alias("usable"))
    distinct = stage(
        spark,
        rows.where("usable")
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("dims", F.size("embedding")),
        "vectors",
    )
    radius = float(np.sqrt(2 - 2 * min_cosine)) + 1e-9
    pivots = spark.sparkContext.broadcast(_pivots(distinct, radius))

    def cells(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            labels, dims = batch.column("label").to_pylist(), batch.column("dims").to_numpy()
            for key in set(zip(labels, dims.tolist(), strict=True)):
                at = np.flatnonzero([pair == key for pair in zip(labels, dims.tolist(), strict=True)])
                own = batch.take(pa.array(at))
                centres = pivots.value.get(key)
                if centres is None:
                    member, cell = np.arange(len(at)), np.zeros(len(at), np.int32)
                    home = np.ones(len(at), bool)
                else:
                    nearest, there = cells_of(_unit(_matrix(own.column("embedding"))), centres, radius)
                    member, cell = np.nonzero(there)
                    home = cell == nearest[member]
                placed = own.take(pa.array(member))
                yield pa.RecordBatch.from_arrays(
                    [*placed.columns, pa.array(cell.astype(np.int32)), pa.array(home)], [*placed.schema.names, "cell", "home"]
                )

    placed = distinct.mapInArrow(
        cells, distinct.schema.simpleString().removeprefix("struct<").removesuffix(">") + ",cell:int,home:boolean"
    )
    keys = ["label", "dims", "cell"]
    groups = (
        block_pairs(placed, keys, F.xxhash64("vec_id"))
        .groupBy(*keys, "low", "high")
        .agg(F.collect_list(F.struct("vec_id", "copies", "home", "block", "embedding")).alias("m"))
        .select("low", "high", "m.vec_id", "m.copies", "m.home", "m.block", "m.embedding")
    )

    def compare(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for row in range(len(batch)):
                low, high = batch.column("low")[row].as_py(), batch.column("high")[row].as_py()
                ids, copies, home, block = (
                    batch.column(c)[row].values.to_numpy(zero_copy_only=False) for c in ("vec_id", "copies", "home", "block")
                )
                unit = _unit(_matrix(batch.column("embedding")[row].values))
                a, b = np.flatnonzero(block == low), np.flatnonzero(block == high)
                linked = np.zeros((len(a), len(b)), bool)
                # Guests are compared with vectors at home only.
                a_home, b_home = np.flatnonzero(home[a]), np.flatnonzero(home[b])
                linked[a_home] = unit[a[a_home]] @ unit[b].T >= min_cosine
                if low == high:
                    linked[np.ix_(a_home, a_home)] &= ~np.eye(len(a_home), dtype=bool)
                    linked |= linked.T
                    counts = np.where(home, linked @ copies, 0)
                else:
                    guests = np.flatnonzero(~home[a])
                    linked[np.ix_(guests, b_home)] = unit[a[guests]] @ unit[b[b_home]].T >= min_cosine
                    counts = np.zeros(len(ids), np.int64)
                    counts[a], counts[b] = linked @ copies[b], copies[a] @ linked
                    counts[~home] = 0
                one, other = np.nonzero(linked)
                ends, place = np.unique(np.concatenate([a[one], b[other]]), return_inverse=True)
                joined = np.zeros((len(ends), len(ends)), bool)
                joined[place[: len(one)], place[len(one) :]] = True
                far, near = (ends[e] for e in star_edges(joined | joined.T))
                some = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([ids[some], ids[far]])),
                        pa.array(np.concatenate([ids[some], ids[near]])),
                        pa.array(np.concatenate([counts[some], np.zeros(len(far), np.int64)])),
                    ],
                    ["a", "b", "n"],
                )

    links = stage(spark, groups.mapInArrow(compare, "a long, b long, n long"), "vector-links")
    counts = links.where("a = b").groupBy(F.col("a").alias("rep")).agg(F.sum("n").alias("others"))
    groups_of = components(spark, links.select("a", "b")).select(F.col("node").alias("rep"), F.col("component"))
    classes = distinct.select("label", "embedding", F.col("vec_id").alias("rep"), "copies")
    per_class = (
        classes.join(counts, "rep", "left")
        .join(groups_of, "rep", "left")
        .select(
            F.struct("label", "embedding").alias("vector"),
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("component", "rep").alias("component"),
        )
    )
    own = rows.where("usable").select("vec_id", F.struct("label", "embedding").alias("vector"))
    linked = own.join(per_class, "vector").select("vec_id", "links", "component")
    alone = rows.where("not usable").select("vec_id", F.lit(0).alias("links"), F.col("vec_id").alias("component"))
    return linked.union(alone).select(
        "vec_id",
        F.col("links").cast("long").alias("n_links"),
        F.col("component").alias("component_id"),
        (F.col("vec_id") == F.col("component")).alias("kept"),
    )
