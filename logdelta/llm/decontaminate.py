"""Benchmark passages in documents, found with the q-gram lemma.

A passage of m characters that occurs with at most k edits shares at least m + 1 - q - kq of
its character q-grams with the text, and all of them lie on neighbouring diagonals (place in the text minus
place in the passage). Shared q-grams are counted in overlapping bands of diagonals; only bands that reach the
bound are aligned, inside the band.

In a short passage a single edit can make another phrase, so short passages are found only as they stand, as whole words.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logdelta.llm.staging import small_text_batches

Q = 8  # characters of a gram, so that a gram of their low bytes is one 64-bit number
_TABLE_BITS = 20
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
# Bytes of benchmark text that are compared at a time.
BLOCK_BYTES = 8 << 20
_AT_ONCE = 1 << 20

_LETTERS = bytes(ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))
_OTHERS = re.compile(r"[\W_]+")


def normalized(text: str | None) -> str:
    """Lower-cased words of letters and digits of any script, with single spaces between them."""
    text = text or ""
    try:
        return b" ".join(text.encode("latin-1").translate(_LETTERS).split()).decode("latin-1")
    except UnicodeEncodeError:
        return _OTHERS.sub(" ", unicodedata.normalize("NFC", text.lower())).strip()


def code_points(text: str) -> np.ndarray:
    """The characters of ``text`` as numbers, of one byte each where that is enough."""
    try:
        return np.frombuffer(text.encode("latin-1"), np.uint8)
    except UnicodeEncodeError:
        return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _low_bytes(letters: np.ndarray) -> bytes:
    """One byte for each character. Equal grams stay equal; the few others that become so fail when whole characters are aligned."""
    return letters.astype(np.uint8).tobytes()


def _grams(data: bytes) -> np.ndarray:
    """The ``Q`` bytes at every place, as one number each."""
    count = max(len(data) - Q + 1, 0)
    found = np.empty(count, np.uint64)
    for shift in range(min(Q, count)):
        part = np.frombuffer(data, "<u8", (len(data) - shift) // Q, shift)
        found[shift::Q] = part[: len(found[shift::Q])]
    return found


def _slot(grams: np.ndarray) -> np.ndarray:
    return ((grams * _SPREAD) >> np.uint64(64 - _TABLE_BITS)).astype(np.int32)


def banded_distance(passage: np.ndarray, text: np.ndarray, low: int, high: int, budget: int) -> tuple[int, int]:
    """Fewest edits that turn ``passage`` into a part of ``text``, and where that part ends, over
    alignments whose diagonals lie from ``low`` to ``high``; any number above ``budget`` if that is not enough."""
    diagonals = np.arange(low, high + 1, dtype=np.int32)
    far = len(passage) + len(text)
    cost = np.where((diagonals >= 0) & (diagonals <= len(text)), 0, far).astype(np.int32)
    steps = np.arange(len(diagonals), dtype=np.int32)
    padded = np.full(len(passage) + len(diagonals), -1, np.int16 if text.itemsize == 1 else np.int32)
    start, end = max(low, 0), min(low + len(padded), len(text))
    padded[start - low : max(end - low, start - low)] = text[start:end]
    for row, letter in enumerate(passage.tolist()):
        step = cost + (padded[row : row + len(diagonals)] != letter)
        np.minimum(step[:-1], cost[1:] + 1, out=step[:-1])
        # Places before the text and after it are out of reach.
        step[: max(-low - row - 1, 0)] = far
        step[max(len(text) - low - row, 0) :] = far
        cost = np.minimum.accumulate(step - steps) + steps
        if row % 8 == 7 and cost.min() > budget:
            return budget + 1, 0
    best = int(cost.argmin())
    return int(cost[best]), int(diagonals[best]) + len(passage)


@dataclass
class PassageIndex:
    """Benchmark passages with their q-grams, edit budgets and least numbers of shared grams, and short ones word by word."""

    ids: list[int]
    passages: list[np.ndarray]

    def __init__(self, items: list[tuple[int, str]], max_edits: float, min_chars: int):
        plain = [(i, normalized(text)) for i, text in items]
        kept = [(i, code_points(text)) for i, text in plain if len(text) >= max(min_chars, Q)]
        same: dict[str, list[int]] = {}
        for i, text in plain:
            if 0 < len(text) < max(min_chars, Q):
                same.setdefault(text, []).append(i)
        self.short = ahocorasick.Automaton()
        for text, ids in same.items():
            self.short.add_word(f" {text} ", (text, ids))
        self.short.make_automaton()
        self.ids, self.passages = [i for i, _ in kept], [letters for _, letters in kept]
        size = np.array([len(letters) for _, letters in kept], np.int64)
        # The budget of a short passage is as large as the lemma can still tell from chance.
        self.edits = np.minimum((size * max_edits).astype(np.int64), np.maximum((size - Q) // Q, 0))
        self.needed = size + 1 - Q - self.edits * Q
        grams = [_grams(_low_bytes(letters)) for _, letters in kept]
        owner = np.repeat(np.arange(len(kept)), np.array([len(g) for g in grams], np.int64)).astype(np.int32)
        place = np.concatenate([np.arange(len(g)) for g in grams] or [np.empty(0)]).astype(np.int32)
        every = np.concatenate(grams or [np.empty(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.grams, self.first, self.times = np.unique(every[order], return_index=True, return_counts=True)
        self.owner, self.place = owner[order], place[order]
        # For each slot the place after its last gram in sorted order, and where another gram of the same slot may be.
        slots = _slot(self.grams)
        self.table = np.zeros(1 << _TABLE_BITS, np.int32)
        self.table[slots] = np.arange(1, len(slots) + 1)
        self.crowded = np.bincount(slots, minlength=1 << _TABLE_BITS) > 1
        self.width = self.edits + 1

    def _shared(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Passage and diagonal of every q-gram that the text shares with a passage."""
        owners, diagonals = [], []
        for start in range(0, max(len(data) - Q + 1, 0), _AT_ONCE):
            grams = _grams(data[start : start + _AT_ONCE + Q - 1])
            slots = _slot(grams)
            found = self.table[slots]
            at = np.flatnonzero(found)
            found, some = found[at] - 1, grams[at]
            crowded = np.flatnonzero(self.crowded[slots[at]])
            found[crowded] = np.minimum(np.searchsorted(self.grams, some[crowded]), len(self.grams) - 1)
            same = self.grams[found] == some
            at, found = at[same], found[same]
            times = self.times[found]
            entry = np.repeat(self.first[found] - np.cumsum(times) + times, times) + np.arange(times.sum())
            owners.append(self.owner[entry])
            diagonals.append(np.repeat(at + start, times) - self.place[entry])
        return np.concatenate(owners or [np.empty(0, np.int32)]), np.concatenate(diagonals or [np.empty(0, np.int64)])

    def matches(self, text: str | None) -> list[tuple[int, int, float, int, int]]:
        """Passages in the text: item, edits, similarity, first word and number of words of the best place of each."""
        plain = normalized(text)
        return [*self._short_matches(plain), *self._long_matches(plain)]

    def _short_matches(self, plain: str) -> list[tuple[int, int, float, int, int]]:
        if not plain or not len(self.short):
            return []
        ends: dict[str, tuple[int, list[int]]] = {}
        for end, (passage, ids) in self.short.iter(f" {plain} "):
            ends.setdefault(passage, (end, ids))
        found, words, at = [], 0, 0
        for passage, (end, ids) in ends.items():
            # Ends come in order, so the words of the text are counted once. The blank in front puts each end one place further.
            words, at = words + plain.count(" ", at, end - 1), end - 1
            n_words = passage.count(" ") + 1
            found += [(i, 0, 1.0, words + 1 - n_words, n_words) for i in ids]
        return found

    def _long_matches(self, plain: str) -> list[tuple[int, int, float, int, int]]:
        if len(plain) < Q or not self.ids:
            return []
        letters = code_points(plain)
        owner, diagonal = self._shared(_low_bytes(letters))
        if len(owner) < self.needed.min():
            return []
        # Any diagonals of one match lie in two neighbouring strips, so each two strips form a band; bands overlap by half.
        strip = diagonal // self.width[owner] + (1 << 40)
        keys, counts = np.unique((owner.astype(np.int64) << 42) | strip, return_counts=True)
        after = np.minimum(np.searchsorted(keys, keys + 1), len(keys) - 1)
        in_band = counts + np.where(keys[after] == keys + 1, counts[after], 0)
        best: dict[int, tuple[int, int]] = {}
        for key in keys[in_band >= self.needed[keys >> 42]].tolist():
            item, width = key >> 42, int(self.width[key >> 42])
            low = ((key & ((1 << 42) - 1)) - (1 << 40)) * width
            if item in best and best[item][0] == 0:
                continue
            edits, end = banded_distance(self.passages[item], letters, low - width, low + 3 * width, int(self.edits[item]))
            if edits <= self.edits[item] and (item not in best or edits < best[item][0]):
                best[item] = (edits, end)
        found = []
        for item, (edits, end) in sorted(best.items()):
            size = len(self.passages[item])
            start = max(end - size, 0)
            first = plain.count(" ", 0, start + 1)
            found.append((self.ids[item], edits, 1 - edits / size, first, plain.count(" ", start + 1, end) + 1))
        return found


def benchmark_matches(
    spark: SparkSession, docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.1, min_chars: int = 40
) -> DataFrame:
    """Where documents hold passages of ``benchmark`` (``item_id``, ``text``), apart from case, punctuation and white space.

    One row per document and item: ``doc_id``, ``item_id``, ``edits`` (characters changed), ``similarity`` (1 - edits by length),
    ``first_word`` and ``n_words``, the place of the best match in the document's words. ``max_edits`` is the share of an item's characters that may differ. Items
    of fewer than ``min_chars`` characters are found only without edits, as whole words. A benchmark that is larger than
    ``BLOCK_BYTES`` is searched in blocks. Null and empty texts match nothing, nor do items without letters and digits.
    """
    items = benchmark.where("text is not null and item_id is not null").select(F.col("item_id").cast("long"), "text")
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    small_text_batches(spark)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(PassageIndex(sorted(tuple(r) for r in part), max_edits, min_chars))

        def batches(texts: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in texts:
                hits = [(d, *m) for d, t in zip(batch.column(0).to_pylist(), batch.column(1), strict=True) for m in index.value.matches(t.as_py())]
                columns = list(zip(*hits, strict=True)) or [[]] * 6
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.float64(), pa.int32(), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                    ["doc_id", "item_id", "edits", "similarity", "first_word", "n_words"],
                )

        matched = rows.mapInArrow(batches, "doc_id long, item_id long, edits int, similarity double, first_word int, n_words int")
        found = matched if found is None else found.union(matched)
    return found
