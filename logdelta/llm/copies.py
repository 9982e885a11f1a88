"""Exact duplicates by recipes of content-defined chunks.

A text is cut where its own characters say so, hence equal passages give equal chunks wherever they stand. Each chunk gets a short
identifier, which is verified: chunks share one only if their SHA-256 digests agree. A document becomes the ordered list
of its identifiers, its recipe, and documents are equal if their recipes are. Texts are read once and never moved; a recipe takes about a
twentieth of its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logdelta.llm.lookup import join_counted
from logdelta.llm.staging import stage

# A chunk ends after the first doubled character that follows SHORTEST others, in any script, or after LONGEST characters.
SHORTEST, LONGEST = 1024, 8192


def chunks(text: Column, shortest: int = SHORTEST, longest: int = LONGEST) -> Column:
    """The text cut at places that depend only on the characters near them; none for an empty text."""
    return F.regexp_extract_all(text, F.lit(rf"(?s).{{{shortest},{longest - 2}}}?(\S)\1|.{{1,{longest}}}"), F.lit(0))


def _identifier(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def recipes(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Recipe of every row of ``docs``: ``row``, a number for it; ``doc_id``; ``text_sha256``; ``ids``, the identifiers of its chunks in order;
    ``variants``, empty unless different chunks have one hash, then (position, number) of each chunk that is not the first such."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    marked = F.transform(chunks(text), lambda c: F.struct(_identifier(c).alias("id"), F.unhex(F.sha2(c.cast("binary"), 256)).alias("digest")))
    cut = stage(
        spark,
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col("doc_id").cast("long"),
            F.sha2(text.cast("binary"), 256).alias("text_sha256"),
            marked.alias("chunks"),
        ),
        "chunks",
    )
    same_hash = cut.select(F.explode("chunks").alias("c")).groupBy("c.id").agg(F.collect_set("c.digest").alias("digests")).where(F.size("digests") > 1)
    clashes = stage(spark, same_hash.select("id", F.posexplode(F.array_sort("digests")).alias("variant", "digest")).where("variant > 0"), "clashes")
    placed = cut.select("row", F.posexplode("chunks").alias("at", "c")).select("row", "at", "c.id", "c.digest").join(clashes, ["id", "digest"])
    variants = stage(spark, placed.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("at", "variant"))).alias("variants")), "variants")
    ids = cut.select("row", "doc_id", "text_sha256", F.col("chunks.id").alias("ids"))
    none = F.array().cast(variants.schema["variants"].dataType)
    return stage(spark, ids.join(variants, "row", "left").withColumn("variants", F.coalesce("variants", none)), "recipes")


def exact_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Groups of rows with equal texts, of which the one with the largest ``doc_id`` stays.

    One row per row of ``docs``: ``doc_id``; ``keep_id``, the ``doc_id`` of the row that stays; ``group_size``; ``kept``; ``text_sha256`` of the whole
    text in UTF-8. A null text counts as empty. Rows that repeat a ``doc_id`` are rows of their own, and of equal ones a single one
    stays; one without ``doc_id`` stays only if its whole group has none. Other columns of ``docs`` are ignored.
    """
    known = recipes(spark, docs)
    recipe = ["ids", "variants"]
    last = F.max(F.struct("doc_id", "row")).alias("last")
    groups = stage(spark, known.groupBy(*recipe).agg(last, F.count(F.lit(1)).alias("group_size")).where("group_size > 1"), "copies")
    alone = F.col("last").isNull()
    return join_counted(known, groups, recipe, "group_size").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("last.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("last.row") == F.col("row"))).alias("kept"),
        "text_sha256",
    )
