"""Removal of lines that repeat across documents.

Equal lines are brought together by their hash and sorted by document and position, so the first document
that holds a line streams past before all others. Each document gets back a bitmap of the lines that it
keeps, and no text is moved for the comparison. A line that very many documents share would fill one
task; such lines are recognised on a share of the documents and compared slice by slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logdelta.llm.staging import stage

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BLANKS = " \t\n\x0b\f\r"
WORD = 64
# One document in SHARE is looked at for common lines; a line is common if one in COMMON of those holds it.
SHARE = 16
COMMON = 1000
SLICES = 64


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    plain = F.btrim(line, F.lit(_BLANKS))
    return F.when(F.octet_length(plain) == F.length(plain), F.lower(plain)).otherwise(F.translate(plain, _UPPER, _LOWER))


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n")


def keep_bitmaps(spark: SparkSession, docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Lines to keep of every document that loses some.

    A line whose key has at least ``min_chars`` characters stays only in the smallest ``doc_id`` that holds it, there with all
    its repeats. One row per such document: ``doc_id``, ``n_dropped`` and ``keep``, the bitmap in words of 64 lines (bit 0 is a
    word's first line). Words after the last dropped line are left out.
    Lines of rows without a ``doc_id`` are never compared.
    """
    held = (
        docs.where("doc_id is not null")
        .select(F.col("doc_id").cast("long"), F.posexplode(F.transform(text_lines(F.col("text")), line_key)).alias("line_no", "key"))
        .where(F.length("key") >= min_chars)
        .select("doc_id", "line_no", F.xxhash64("key").alias("hash"), F.hash("key").alias("check"))
    )
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(SHARE)) == 0
    n_drawn = docs.where(drawn).count()
    # A line is common in at least one of COMMON documents, so their number is at most COMMON times the lines of a mean document.
    common = (
        held.where(drawn)
        .groupBy("hash")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= max(8, n_drawn // COMMON))
        .select("hash", F.lit(True).alias("common"))
    )
    common = stage(spark, common, "common-lines")
    line = ["hash", "check"]
    dealt = held.join(F.broadcast(common), "hash", "left").withColumn(
        "slice", F.when(F.col("common"), F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).cast("int")).otherwise(F.lit(0))
    )
    first = F.first("doc_id").over(Window.partitionBy("hash", "check", "slice").orderBy("doc_id", "line_no"))
    seen = dealt.select(*line, "doc_id", "line_no", "common", first.alias("first_doc"))
    # What is left here is every repeat, and of common lines each slice's first document as well.
    repeats = stage(spark, seen.where("doc_id > first_doc or common"), "repeated-lines")
    of_all = repeats.where("common").groupBy(*line).agg(F.min("first_doc").alias("first_of_all"))
    dropped = (
        repeats.join(F.broadcast(of_all), line, "left").where(F.col("doc_id") > F.coalesce("first_of_all", "first_doc"))
    )
    words = dropped.groupBy("doc_id", F.expr(f"line_no div {WORD}").cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, line_no % {WORD})")).alias("bits"), F.count_distinct("line_no").alias("n")
    )
    found = words.groupBy("doc_id").agg(
        F.sum("n").alias("n_dropped"), F.array_sort(F.collect_list(F.struct("word", F.bitwise_not("bits").alias("bits")))).alias("words")
    )

    def with_gap(entry: Column, at: Column) -> Column:
        """The word after as many full words as lie between it and the one before."""
        before = F.when(at == 0, F.lit(-1)).otherwise(F.get("words", at - 1)["word"])
        return F.concat(F.array_repeat(F.lit(-1).cast("long"), entry["word"] - before - 1), F.array(entry["bits"]))

    return found.select("doc_id", "n_dropped", F.flatten(F.transform("words", with_gap)).alias("keep"))


def kept_text(text: Column, keep: Column) -> Column:
    """The text's lines that a bitmap of ``keep_bitmaps`` keeps, joined by line feeds; all of them if it is null."""

    def kept(_: Column, at: Column) -> Column:
        word = F.coalesce(F.get(keep, (at / WORD).cast("int")), F.lit(-1).cast("long"))
        return F.getbit(word, at % WORD) == 1

    return F.when(keep.isNull(), F.coalesce(text, F.lit(""))).otherwise(F.array_join(F.filter(text_lines(text), kept), "\n"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``docs`` with ``text`` reduced to its kept lines, and ``n_lines`` (before) and ``n_dropped`` added.

    A null or empty text is one empty line and becomes an empty text. Columns of ``docs`` that have the names of added ones
    are replaced.
    """
    marks = keep_bitmaps(spark, docs, min_chars).select(
        F.col("doc_id").alias("_marked"), F.col("n_dropped").alias("_dropped"), F.col("keep").alias("_keep")
    )
    return (
        docs.join(marks, F.col("doc_id") == F.col("_marked"), "left")
        .withColumn("n_lines", F.size(text_lines(F.col("text"))).cast("long"))
        .withColumn("n_dropped", F.coalesce("_dropped", F.lit(0)).cast("long"))
        .withColumn("text", kept_text(F.col("text"), F.col("_keep")))
        .drop("_marked", "_dropped", "_keep")
    )
