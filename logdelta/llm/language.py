"""Language identification by prediction by partial matching over bytes.

For every language a context tree of byte statistics is learned, up to three bytes deep. The
code length of a byte is that of its longest known context; where a context has never seen the byte,
an escape is paid and the next shorter context asked. The language whose statistics give a text the
shortest code wins. Statistics are frozen after training, so a byte's code length depends
on it and the three bytes before it alone, and whole texts are scored by table look-up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logdelta.llm.staging import small_text_batches

UNDETERMINED = "und"
DEPTH = 3
_BYTES = 256
_AT_ONCE = 1 << 20


def _folded(text: str) -> np.ndarray:
    """UTF-8 bytes of the lower-cased text between two spaces."""
    return np.frombuffer(b" " * DEPTH + text.lower().encode("utf-8", "replace") + b" ", np.uint8)


def _strings(data: np.ndarray) -> np.ndarray:
    """Every byte from ``DEPTH`` on with the three before it, as one number."""
    wide = data.astype(np.uint32)
    return (wide[:-3] << 24) | (wide[1:-2] << 16) | (wide[2:-1] << 8) | wide[3:]


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the sorted ``known`` of those ``wanted`` that it holds, and which these are."""
    place = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    held = known[place] == wanted
    return place[held], held


@dataclass
class LanguageModel:
    """Code lengths in bits, with a column for each language.

    ``strings`` are the four-byte strings seen in training and ``triples`` the three-byte ones, both sorted. ``fourth`` and ``third``
    are the code lengths of their last bytes, ``second`` those of a byte after any one byte. ``leave_triple`` and
    ``leave_pair`` are the escapes from a context of three bytes and of two.
    """

    languages: list[str]
    strings: np.ndarray
    fourth: np.ndarray
    triples: np.ndarray
    third: np.ndarray
    leave_triple: np.ndarray
    second: np.ndarray
    leave_pair: np.ndarray

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that each language's statistics need for the whole text."""
        total = np.zeros(len(self.languages))
        data = _folded(text)

        def pay(bits: np.ndarray, rows: np.ndarray) -> None:
            nonlocal total
            total += bits[rows].sum(axis=0, dtype=np.float64)

        for start in range(0, len(data) - DEPTH, _AT_ONCE):
            string = _strings(data[start : start + _AT_ONCE + DEPTH])
            place, held = _find(self.strings, string)
            pay(self.fourth, place)
            string = string[~held]
            pay(self.leave_triple, _find(self.triples, string >> 8)[0])
            place, held = _find(self.triples, string & 0xFFFFFF)
            pay(self.third, place)
            string = string[~held]
            pay(self.leave_pair, (string >> 8) & 0xFFFF)
            pay(self.second, string & 0xFFFF)
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of the total likelihood; undetermined with
        score 0 for a null text or one without letters."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        bits = self.code_lengths(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(bits.min() - bits, -1000)).sum())


def _level(seen: np.ndarray, context: np.ndarray, contexts: int, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code length of the last byte of every string of one length, and the escape from every context.

    A context with t bytes seen after it, d of them different, codes a byte seen c times with
    probability c / (t + d) and escapes with d / (t + d); then the ``shorter`` context codes the byte.
    """
    total, different = np.bincount(context, seen, contexts), np.bincount(context, seen > 0, contexts)
    whole = np.log2(np.maximum(total + different, 1))
    escape = np.where(total > 0, whole - np.log2(np.maximum(different, 1)), 0)
    return np.where(seen > 0, whole[context] - np.log2(np.maximum(seen, 1)), escape[context] + shorter), escape


def train(spark: SparkSession, texts: DataFrame, per_language: int = 3000) -> LanguageModel:
    """Learn from the non-null texts of ``texts`` (``text``, ``lang``).

    About ``per_language`` texts of every language are drawn by a hash of the text and its row's
    ``pick``, a number; all of them where there are fewer. Only counts of strings reach the driver, and
    their number is bounded by the sample.
    """
    known = texts.where("lang is not null and text is not null")
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    sample = known.join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("pick"), F.lit(1 << 30)) * F.col("n").cast("double") < F.lit(float(per_language << 30))
    )

    def count(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[str, list[np.ndarray]] = {}
        for batch in found:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                kept.setdefault(lang, []).append(_strings(_folded(text)).astype(np.int64))
        for lang, strings in kept.items():
            string, n = np.unique(np.concatenate(strings), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(string), pa.array(n)], ["lang", "string", "n"])

    small_text_batches(spark)
    counted = (
        sample.select("lang", "text")
        .mapInArrow(count, "lang string, string long, n long")
        .groupBy("lang", "string")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    names, string, n = counted["lang"].to_numpy(), counted["string"].to_numpy(), counted["n"].to_numpy()
    string = string.astype(np.uint32)
    languages, strings = sorted(set(names.tolist())), np.unique(string)
    triples = np.unique(np.concatenate([strings >> 8, strings & 0xFFFFFF]))
    before, after = np.searchsorted(triples, strings >> 8), np.searchsorted(triples, strings & 0xFFFFFF)
    byte, pair = np.arange(_BYTES), np.arange(_BYTES**2)
    tables: list[list[np.ndarray]] = []
    for lang in languages:
        own = names == lang
        times = np.bincount(np.searchsorted(strings, string[own]), n[own], len(strings))
        first, _ = _level(np.bincount(strings & 0xFF, times, _BYTES), np.zeros_like(byte), 1, np.log2(_BYTES))
        second, _ = _level(np.bincount(strings & 0xFFFF, times, _BYTES**2), pair >> 8, _BYTES, first[pair & 0xFF])
        third, leave_pair = _level(np.bincount(after, times, len(triples)), triples >> 8, _BYTES**2, second[triples & 0xFFFF])
        fourth, leave_triple = _level(times, before, len(triples), third[after])
        tables.append([fourth, third, leave_triple, second, leave_pair])
    fourth, third, leave_triple, second, leave_pair = (
        np.array(columns, np.float32).T.copy() for columns in (zip(*tables, strict=True) if tables else [[]] * 5)
    )
    return LanguageModel(languages, strings, fourth, triples, third, leave_triple, second, leave_pair)


def identify(spark: SparkSession, docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every document, from its whole text.

    Texts that are null or have no letter are ``und`` with score 0, as is every text if the model has
    learned no language.
    """
    shared = spark.sparkContext.broadcast(model)

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            guess = [shared.value.predict(t.as_py()) for t in batch.column(1)]
            langs, scores = pa.array([g[0] for g in guess], pa.string()), pa.array([g[1] for g in guess], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), langs, scores], ["doc_id", "lang_pred", "score"])

    small_text_batches(spark)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(batches, "doc_id long, lang_pred string, score double")
