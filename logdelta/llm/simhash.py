"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A document's fingerprint has 64 bits, each the majority vote of its word shingles'
hashes. Fingerprints that differ in few bits are found with a family of bit masks: every
bit position carries a small non-zero vector, and mask *v* keeps the positions whose
vector has an odd overlap with *v*. Any ``max_bits`` positions leave some *v* that has an
even overlap with all of them, so two fingerprints within ``max_bits`` agree on at least one
mask. No pair is missed, and only documents that agree on a mask are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logdelta.llm.graph import block_pairs, components, star_edges
from logdelta.llm.staging import small_text_batches, stage

SEED = 42
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_VOTES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, words: int) -> int:
    """SimHash of the ``words``-word shingles of ``text``, as a signed 64-bit number.

    A-Z are lower-cased and words are split at ASCII white space. A text of fewer words is
    one shingle; a null text or one without words has fingerprint 0.
    """
    parts = (text or b"").translate(_LOWER).split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(words, len(parts))
    total, votes, digest = len(parts) - size + 1, np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, total, _VOTES_AT_ONCE):
        until = min(at + _VOTES_AT_ONCE, total)
        spans = zip(starts[at:until].tolist(), ends[at + size - 1 : until + size - 1].tolist(), strict=True)
        hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), "<u8", until - at)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > total, bitorder="little").view("<i8")[0])


def fingerprints(spark: SparkSession, docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every document of ``docs``, over its whole text."""

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            texts = batch.column(1).cast(pa.binary())
            prints = pa.array((fingerprint(t.as_py(), words) for t in texts), pa.int64(), size=len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["doc_id", "fingerprint"])

    small_text_batches(spark)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(batches, "doc_id long, fingerprint long")


def covering_masks(max_bits: int) -> list[int]:
    """Masks of 64 bits, as signed numbers, such that any two values within ``max_bits`` agree on one."""
    kinds = (1 << (max_bits + 1)) - 1
    masks = []
    for v in range(1, kinds + 1):
        kept = sum(1 << bit for bit in range(64) if ((1 + bit % kinds) & v).bit_count() % 2)
        masks.append(kept - (1 << 64) if kept >> 63 else kept)
    return masks


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges (``a``, ``b``) that connect the distinct fingerprints of ``prints`` (``fingerprint``,
    ``first_doc``) as links of at most ``max_bits`` differing bits do, named by ``first_doc``."""
    masks = covering_masks(max_bits)
    keys = F.array(
        *[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("kept")) for i, m in enumerate(masks)]
    )
    buckets = prints.select("fingerprint", "first_doc", F.explode(keys).alias("k")).select(
        "k.mask", "k.kept", "fingerprint", "first_doc"
    )
    groups = (
        block_pairs(buckets, ["mask", "kept"], F.xxhash64("fingerprint"))
        .groupBy("mask", "kept", "low", "high")
        .agg(F.collect_list(F.struct("fingerprint", "first_doc")).alias("m"))
        .select("m.fingerprint", "m.first_doc")
    )

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            ends = batch.column(0).offsets.to_numpy()
            values = batch.column(0).values.to_numpy(zero_copy_only=False).view(np.uint64)
            names = batch.column(1).values.to_numpy(zero_copy_only=False)
            a, b = [], []
            for start, end in zip(ends[:-1], ends[1:], strict=True):
                v, d = values[start:end], names[start:end]
                far, near = star_edges(np.bitwise_count(v[:, None] ^ v[None, :]) <= max_bits)
                a.append(d[far])
                b.append(d[near])
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return groups.mapInArrow(batches, "a long, b long")


def near_duplicates(spark: SparkSession, docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """Groups of near-duplicate documents.

    One row per document: ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest
    ``doc_id`` that is reachable over links of at most ``max_bits`` differing bits. Copies share a
    fingerprint and are handled as one. Rows that repeat a ``doc_id`` are all returned; rows without
    one belong to the group of their fingerprint, which has a null ``component_id`` if no row of
    that fingerprint has an id.
    """
    prints = stage(spark, fingerprints(spark, docs, words), "fingerprints")
    classes = stage(spark, prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "classes")
    groups = components(spark, near_links(classes.where("first_doc is not null"), max_bits))
    found = classes.join(groups, classes.first_doc == groups.node, "left").select(
        "fingerprint", F.coalesce("component", "first_doc").alias("component_id")
    )
    return prints.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")
