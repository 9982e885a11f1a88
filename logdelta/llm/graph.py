"""Linked groups: splitting large groups into blocks, and connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logdelta.llm.staging import stage

# Members of one block; a task compares at most two blocks at a time.
BLOCK = 1024


def block_pairs(members: DataFrame, keys: list[str], salt: Column, lonely: bool = False) -> DataFrame:
    """Deal the members of every group of ``keys`` into blocks and pair the blocks.

    Each pair of blocks becomes one small group (``keys``, ``low``, ``high``), so
    that every two members meet in exactly one group, however large theirs is:
    members of different blocks where ``low < high``, members of one block where
    ``low = high``. ``block`` is the member's own block. Groups of one member are
    left out unless ``lonely``.
    """
    sizes = members.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_size"))
    if not lonely:
        sizes = sizes.where("group_size > 1")
    blocks = F.ceil(F.col("group_size") / BLOCK).cast("int")
    return (
        members.join(sizes, keys)
        .withColumn("block", F.pmod(salt, blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("group_size", "other")
    )


def star_edges(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect what a symmetric link matrix connects: at most one per member,
    from each member to the first member of its component."""
    n = len(linked)
    label = np.arange(n)
    while True:
        near = np.minimum(label, np.where(linked, label[None, :], n).min(axis=1, initial=n))
        near = near[near]
        if (near == label).all():
            break
        label = near
    far = np.flatnonzero(label != np.arange(n))
    return far, label[far]


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (``a``, ``b``, longs): one row (``node``,
    ``component``) for each node that is not the smallest of its component.

    Each turn points every node and its neighbours at the smallest one among them, in both
    directions, until only stars are left; the number of turns grows with the logarithm of
    the longest chain. Minima are aggregated first and joined back, so a node
    with very many neighbours is never gathered in one task.
    """
    links = stage(
        spark,
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct(),
        "links",
    )
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return links
        before = state
        both = links.union(links.select("component", "node"))
        least = both.groupBy("node").agg(F.min("component").alias("smallest"))
        large = stage(
            spark,
            both.where("component > node")
            .join(least, "node")
            .select(F.col("component").alias("node"), F.least("node", "smallest").alias("component"))
            .distinct(),
            "links",
        )
        least = large.groupBy("node").agg(F.min("component").alias("smallest"))
        small = large.join(least, "node").where("component <> smallest").select(F.col("component"), F.col("smallest"))
        links = stage(spark, small.union(least).toDF("node", "component").distinct(), "links")
