"""Packing of tokenized documents into training sequences of several lengths.

Documents are routed by length to tiers of context sizes. Full windows are cut from long documents; each
remainder opens a window of its tier, whose gap is filled from the shorter tiers, with whole documents
while one fits and with a cut one at the end. So windows are full, and only what is left over
at the end of a task is spread over short sequences. Sequences are then dealt to step groups of equal tokens.
"""

from __future__ import annotations

import base64
import json
import re
import zlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logdelta.llm.staging import small_text_batches

# How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer runs of white space overflow the stack of the matcher of SPLIT, whose look-ahead backtracks.
LONG_RUN = 50_000
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_SPACES = re.compile(rf"(?<![{_SPACES}])[{_SPACES}]{{{LONG_RUN},}}")
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "tier int, sequence_tokens int, step_group long"
)


def byte_vocabulary(path: str) -> dict[bytes, int]:
    """Ids of a byte-level BPE vocabulary, from its tokenizers file (``.json``) or rank file (``.tiktoken``)."""
    with open(path, "rb") as file:
        if not path.endswith(".json"):
            return {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, file)}
        found = json.load(file)
    special = {token["id"] for token in found.get("added_tokens", ())}
    # Such files write the bytes that cannot be printed as characters from U+0100 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    letter = {chr(byte): byte for byte in shown} | {chr(256 + n): byte for n, byte in enumerate(hidden)}
    return {bytes(letter[c] for c in word): i for word, i in found["model"]["vocab"].items() if i not in special}


def byte_tokenizer(vocabulary: dict[bytes, int]) -> tiktoken.Encoding:
    """Ids of such vocabularies are in merge order, so the faster ``tiktoken`` gives the same ids as ``tokenizers``.
    Strings of special tokens are read as ordinary text."""
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})


def text_ids(tokenizer: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of ``text``, with white-space runs of any length."""
    ids, at = [], 0
    for run in _LONG_SPACES.finditer(text) if len(text) >= LONG_RUN else ():
        # SPLIT makes a run one part, without its last character if other text follows.
        end = run.end() - (run.end() < len(text))
        ids += tokenizer.encode_ordinary(text[at : run.start()])
        ids += tokenizer._encode_single_piece(text[run.start() : end])
        at = end
    return ids + tokenizer.encode_ordinary(text[at:])


@dataclass
class Piece:
    """Part of a document's ids, from ``start`` on."""

    doc_id: int | None
    ids: np.ndarray
    start: int
    doc_tokens: int

    def cut(self, size: int) -> tuple[Piece, Piece]:
        return (
            Piece(self.doc_id, self.ids[:size], self.start, self.doc_tokens),
            Piece(self.doc_id, self.ids[size:], self.start + size, self.doc_tokens),
        )


class Packer:
    """Packs pieces into sequences of at most ``tiers[-1]`` ids; ``tiers`` are powers of two in rising order."""

    def __init__(self, tiers: tuple[int, ...]):
        self.tiers = tiers
        self.waiting: list[deque[Piece]] = [deque() for _ in tiers]
        self.tokens = 0

    def add(self, piece: Piece) -> None:
        size = len(piece.ids)
        if size:
            self.waiting[next(i for i, tier in enumerate(self.tiers) if size <= tier)].append(piece)
            self.tokens += size

    def _take(self, room: int) -> Piece:
        """A waiting piece for a gap of ``room`` ids: from the longest tier whose next piece fits, else a cut one of the shortest tier."""
        queue = next((q for q in reversed(self.waiting) if q and len(q[0].ids) <= room), None)
        piece = (queue or next(q for q in self.waiting if q)).popleft()
        self.tokens -= len(piece.ids)
        if len(piece.ids) > room:
            piece, rest = piece.cut(room)
            self.add(rest)
        return piece

    def fill(self, size: int) -> list[Piece]:
        """One full sequence of ``size`` ids."""
        found, room = [], size
        while room:
            found.append(self._take(room))
            room -= len(found[-1].ids)
        return found

    def full(self) -> Iterator[list[Piece]]:
        """Sequences of the longest tier, as long as the waiting pieces fill them."""
        while self.tokens >= self.tiers[-1]:
            yield self.fill(self.tiers[-1])

    def rest(self) -> Iterator[list[Piece]]:
        """What is left, in full sequences of the shorter tiers and a last one that may need padding."""
        for tier in reversed(self.tiers):
            while self.tokens >= tier:
                yield self.fill(tier)
        if self.tokens:
            yield self.fill(self.tokens)


def pack(
    spark: SparkSession,
    docs: DataFrame,
    tokenizer_path: str,
    tiers: tuple[int, ...] = (64, 128, 256, 512, 1024),
    separator: int = 0,
    group_tokens: int = 65_536,
) -> DataFrame:
    """Pack the ids of every document of ``docs``, each followed by ``separator``, into sequences.

    One row per piece of a document: ``doc_id``; ``start`` and ``length``, its place in the document's ids; ``ids_crc32`` of its ids as
    little-endian unsigned 32-bit numbers; ``doc_tokens``; ``sequence_id`` and ``offset``, where it lies; ``tier``, the length that the sequence is padded to,
    and ``sequence_tokens``, its ids; ``step_group``, a training step of about
    ``group_tokens`` ids. Null and empty texts are a single ``separator``. Only the last sequence of a task may
    need padding. Each task packs the documents of its own input partition, so nothing is shuffled and a
    task that runs again gives the same rows.
    """
    longest = tiers[-1]
    vocabulary = spark.sparkContext.broadcast(byte_vocabulary(tokenizer_path))

    def batches(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer, sequence, tokens, task = byte_tokenizer(vocabulary.value), Packer(tiers), 0, 0, None

        def rows(sequences: Iterator[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence, tokens
            out = []
            for pieces in sequences:
                offset, total = 0, sum(len(p.ids) for p in pieces)
                tier, name, group = (total if total in tiers else longest), task + sequence, task + tokens // group_tokens
                for p in pieces:
                    out.append((p.doc_id, p.start, len(p.ids), zlib.crc32(p.ids.tobytes()), p.doc_tokens, name, offset, tier, total, group))
                    offset += len(p.ids)
                sequence, tokens = sequence + 1, tokens + total
            kinds = [pa.int64()] * 7 + [pa.int32()] * 2 + [pa.int64()]
            columns = zip(*out, strict=True) if out else [[]] * len(kinds)
            names = [field.split()[0] for field in PIECES.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch in found:
            if task is None and len(batch):
                task = batch.column(2)[0].as_py() << 33
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.array([*text_ids(tokenizer, text.as_py() or ""), separator], "<u4")
                piece = Piece(doc_id, ids, 0, len(ids))
                while len(piece.ids) > longest:
                    window, piece = piece.cut(longest)
                    packer.add(window)
                packer.add(piece)
            yield rows(packer.full())
        yield rows(packer.rest())

    small_text_batches(spark)
    known = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.spark_partition_id().cast("long"))
    return known.mapInArrow(batches, PIECES)
