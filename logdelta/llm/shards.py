"""Contiguous shards of equal size from global prefix sums, with equal texts in one shard.

Texts stand in a line in the order of their hash. The bytes of each range of hashes give the offsets of all ranges, a running sum
inside a range gives each text's place in the whole, and the line is cut at targets. The few texts whose
copies are large beside a shard would make the cuts uneven: they are dealt to shards first, and the targets make up for them.
"""

from __future__ import annotations

import heapq
import json
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logdelta.llm.staging import stage

# Equal-width ranges of the text hash, and of the id hash for the numbering of rows.
RANGES = 1024
# A text is large if its copies take one in LARGE bytes of a shard: at most LARGE texts a shard.
LARGE = 100
# A text whose copies take over half a shard is cut into so many parts.
PARTS = 64


def _deal(sizes: list[tuple[int, int, int]], shards: int) -> tuple[list[dict], list[int]]:
    """Give each (hash, part, bytes) to the shard with the fewest bytes so far, largest first; also the bytes of each shard."""
    loads = [(0, shard) for shard in range(shards)]
    dealt = []
    for text, part, size in sorted(sizes, key=lambda s: (-s[2], s[0], s[1])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        dealt.append({"hash": text, "part": part, "shard": shard})
    return dealt, [load for load, _ in sorted(loads, key=lambda x: x[1])]


def byte_shards(spark: SparkSession, docs: DataFrame, shards: int = 8) -> DataFrame:
    """Put every row of ``docs`` into one of ``shards`` shards of nearly equal bytes.

    ``doc_id``; ``size``, the UTF-8 bytes of the text (none if null) plus 1; ``text_crc32``; ``shard``
    from 0; ``slot``, the gapless position in the shard. Equal texts share a shard, unless their copies take over half of one: these
    are spread. Rows that repeat a ``doc_id``, or have none, are rows like all others. Fewer texts than shards leave shards empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = stage(
        spark,
        docs.select(
            F.col("doc_id").cast("long"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("hash"),
        ),
        "sizes",
    )
    total = keyed.agg(F.sum("size")).first()[0] or 0
    parts = F.when(F.col("bytes") * 2 * shards > total, PARTS).otherwise(1)
    large = keyed.groupBy("hash").agg(F.sum("size").alias("bytes")).where(F.col("bytes") * shards * LARGE >= total)
    large = stage(spark, large.select("hash", parts.alias("parts")), "large-texts")
    marked = keyed.join(F.broadcast(large), "hash", "left").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
    sizes = marked.where("parts is not null").groupBy("hash", "part").agg(F.sum("size").alias("bytes")).collect()
    dealt, loads = _deal([tuple(s) for s in sizes], shards)
    place = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(dealt)), "array<struct<hash: long, part: int, shard: int>>")))
    first = marked.where("parts is not null").join(F.broadcast(place), ["hash", "part"]).select("doc_id", "size", "text_crc32", "shard")

    line = marked.where("parts is null").withColumn("range", F.pmod("hash", F.lit(RANGES)).cast("int"))
    # At most RANGES rows, whatever the input.
    totals = line.groupBy("range").agg(F.sum("size").alias("bytes"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("long")
    offsets = totals.select("range", F.coalesce(F.sum("bytes").over(before), none).alias("offset"))
    running = Window.partitionBy("range").orderBy("hash").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    copies = Window.partitionBy("range", "hash")
    room = [max(total / shards - load, 0) for load in loads]
    ends = [end * (total - sum(loads)) / (sum(room) or 1) for end in accumulate(room)][:-1]
    middle = F.col("offset") + F.sum("size").over(running) - F.sum("size").over(copies) / 2
    cut = line.join(F.broadcast(offsets), "range").withColumn("middle", middle)
    shard = F.size(F.filter(F.array(*map(F.lit, ends)).cast("array<double>"), lambda end: end <= F.col("middle")))
    placed = stage(spark, first.union(cut.select("doc_id", "size", "text_crc32", shard.alias("shard"))), "placed")

    numbered = placed.withColumn("range", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(RANGES)).cast("int"))
    # At most RANGES rows a shard.
    counts = numbered.groupBy("shard", "range").agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "range", F.coalesce(F.sum("rows").over(earlier), none).alias("start"))
    inside = F.row_number().over(Window.partitionBy("shard", "range").orderBy("doc_id", "text_crc32", "size")) - 1
    return numbered.withColumn("inside", inside).join(F.broadcast(starts), ["shard", "range"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("inside")).alias("slot")
    )
