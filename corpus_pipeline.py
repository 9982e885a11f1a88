"""From raw documents to packed training sequences, one written stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logdelta.llm import decontaminate, lines, packing, queries, simhash
from logdelta.llm.staging import stage
from logdelta.tables import read_table

PASSAGE_CHARS = 20


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier takes for junk."""
    return docs.where(queries.quality_model(spark, root).score(F.col("text")) >= 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that an earlier document holds, and number the rows.

    ``row_key`` is fixed once the result is written. The next stages tell rows apart by it, since ids can repeat or be missing.
    """
    found = lines.drop_repeated_lines(spark, docs).withColumn("n_chars", F.length("text").cast("long"))
    return found.select(*docs.columns, F.monotonically_increasing_id().alias("row_key"))


def _by_row(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("row_key").alias("doc_id"), "text")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each near-duplicate group: one with the smallest id, or any if none has an id."""
    found = simhash.near_duplicates(spark, _by_row(docs), words=3, max_bits=3).select(F.col("doc_id").alias("row_key"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = found.join(docs.select("row_key", "doc_id"), "row_key").groupBy("component_id").agg(F.min(order).alias("first"))
    return docs.join(kept.select("first.row_key"), "row_key", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark passage.

    Items of fewer than ``PASSAGE_CHARS`` characters are answers such as "yes" or a name, which clean documents hold as well.
    """
    passages = read_table(spark, root, "benchmark").where(F.length("text") >= PASSAGE_CHARS)
    found = decontaminate.benchmark_matches(spark, _by_row(docs), passages)
    return docs.join(found.select(F.col("doc_id").alias("row_key")), "row_key", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize and pack what is left."""
    return packing.pack(spark, docs, queries.tokenizer_path())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each is written and read back before the next."""
    docs = read_table(spark, root, "documents")
    for name, step in STAGES:
        docs = stage(spark, step(spark, docs, root), f"pipeline/{name.lower().replace(' ', '-')}")
    return docs
