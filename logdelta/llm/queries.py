"""One job per operator, each over a whole table under a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logdelta.llm import alignment, archives, copies, decontaminate, language, lines, packing, quality, shards, simhash, vectors
from logdelta.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def held_out(doc_id: Column) -> Column:
    """Documents that no classifier learns from: a third, by the CRC-32 of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def tokenizer_path() -> str:
    """The default vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def quality_model(spark: SparkSession, root: str) -> quality.RuleEnsemble:
    """Learned from the labelled documents that are not held out."""
    texts = read_table(spark, root, "documents").where(~held_out(F.col("doc_id"))).select("doc_id", "text")
    labels = read_table(spark, root, "labels").select("doc_id", "quality")
    return quality.train(spark, texts.join(labels, "doc_id").withColumn("pick", F.col("doc_id")))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality, by rules over statistics of its whole text."""
    score = quality_model(spark, root).score(F.col("text"))
    scored = read_table(spark, root, "documents").select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document: three-word shingles, three differing bits."""
    found = simhash.near_duplicates(spark, read_table(spark, root, "documents"), words=3, max_bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Store every page in web archive packages, repeated payloads once, and list the records as read back."""
    packages = archives.write_packages(spark, read_table(spark, root, "pages"))
    return archives.read_packages(spark, packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links between vectors of one label with a cosine of 0.93 or more, and the groups that they form."""
    return vectors.near_vectors(spark, read_table(spark, root, "embeddings"), min_cosine=0.93)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, by byte statistics of the documents that are not held out."""
    docs = read_table(spark, root, "documents")
    known = docs.where(~held_out(F.col("doc_id"))).select("text", "lang", F.col("doc_id").alias("pick"))
    found = language.identify(spark, docs, language.train(spark, known))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight contiguous shards of equal bytes."""
    found = shards.byte_shards(spark, read_table(spark, root, "documents"), shards=8)
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines dropped from each document because an earlier document holds them, and a digest of what stays."""
    found = lines.drop_repeated_lines(spark, read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark passages, with the passage and its place."""
    return decontaminate.benchmark_matches(spark, read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 ids."""
    return packing.pack(spark, read_table(spark, root, "documents"), tokenizer_path())


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Documents with equal texts, and the one of each group that stays."""
    return copies.exact_duplicates(spark, read_table(spark, root, "documents"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of two tokenizers aligned in every document, and how usual their pairs are in the corpus."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], PIECES)
    aligned = alignment.align(spark, read_table(spark, root, "documents"), tokenizer_path(), pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    known = aligned.select("row", "doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"))
    sums = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum")]
    return known.join(alignment.link_strengths(spark, aligned), "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *sums, "groups_sha256"
    )
