"""Alignment of the tokens of two tokenizers, and how strongly their tokens go together in a corpus.

Wherever a token of both ends, the text is cut into groups, which hold the same bytes in both vocabularies. Long documents are aligned range
by range: a range of bytes gives a fragment, which has closed groups and, at both ends, tokens of groups that are still open. Two neighbouring
fragments join to one, in any order of joining, so fragments are merged in a tree over many tasks.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logdelta.llm.lookup import join_counted
from logdelta.llm.packing import LONG_RUN, byte_tokenizer, byte_vocabulary, text_ids
from logdelta.llm.staging import small_text_batches, stage

# Characters of a range, and how far from its ends a place is sought where no token can go on.
RANGE, MARGIN = 32_768, 2_048
# Fragments that one task joins at a time.
FAN = 8
# Texts that a task tokenizes and returns together, which bounds its memory.
AT_ONCE = 32
# Id pairs whose counts are broadcast at most.
HOT_PAIRS = 1_000_000
# Neither tokenizer has tokens with a blank behind another character.
_SAFE = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")
_OPEN = "array<struct<id:int,start:long,stop:long>>"
_OPEN_TYPE = pa.list_(pa.struct({"id": pa.int32(), "start": pa.int64(), "stop": pa.int64()}))
_SCHEMA = pa.schema(
    {
        "row": pa.int64(), "doc_id": pa.int64(), "part": pa.int32(), "whole": pa.bool_(), "n_a": pa.int64(), "n_b": pa.int64(),
        "n_groups": pa.int64(), "groups": pa.string(), "link_a": pa.list_(pa.int32()), "link_b": pa.list_(pa.int32()),
        "link_n": pa.list_(pa.int32()), "met": pa.bool_(), "head_a": _OPEN_TYPE, "head_b": _OPEN_TYPE, "tail_a": _OPEN_TYPE, "tail_b": _OPEN_TYPE,
    }
)
_PART_SCHEMA = pa.schema(
    [("row", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int32()), *((c, pa.int64()) for c in ("low", "high", "at")), ("text", pa.string())]
)
PART = "row long, doc_id long, part int, low long, high long, at long, text string"
FRAGMENT = (
    "row long, doc_id long, part int, whole boolean, n_a long, n_b long, n_groups long, groups string, link_a array<int>, link_b array<int>, "
    f"link_n array<int>, met boolean, head_a {_OPEN}, head_b {_OPEN}, tail_a {_OPEN}, tail_b {_OPEN}"
)


class Vocabulary:
    """Ids of a vocabulary as bytes, and as text with either separator behind."""

    def __init__(self, words: list[bytes], last: str):
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(words), np.uint8)
        self.names = np.array([[f"{i},", f"{i}{last}"] for i in range(len(words))], object)

    def tokens(self, ids: np.ndarray, at: int, data: bytes) -> np.ndarray | None:
        """Rows of id, first byte and end of each token, for ``data`` that starts at byte ``at``; None if their bytes are not those of ``data``."""
        lengths = self.lengths[ids]
        stop = np.cumsum(lengths)
        if stop[-1] != len(data):
            return None
        place = np.arange(len(data)) + np.repeat(self.starts[ids] - stop + lengths, lengths)
        if (self.letters[place] != np.frombuffer(data, np.uint8)).any():
            return None
        return np.stack([ids, at + stop - lengths, at + stop]).T  # each column in one piece


class Tokenizers:
    """Byte-level tokens of a space and a text (A), and pieces of the text (B), which add that space themselves."""

    def __init__(self, vocabulary: dict[bytes, int], model: bytes):
        words = [b""] * (max(vocabulary.values()) + 1)
        for word, i in vocabulary.items():
            words[i] = word
        self.bytes, self.pieces = byte_tokenizer(vocabulary), sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.vocab_size())]
        pieces = [
            bytes([int(p[3:-1], 16)]) if self.pieces.is_byte(i) else b"" if self.pieces.is_control(i) or self.pieces.is_unknown(i)
            else p.replace("▁", " ").encode()
            for i, p in enumerate(names)
        ]
        self.a, self.b = Vocabulary(words, "|"), Vocabulary(pieces, ";")

    def tokens(self, texts: list[tuple[int, str]]) -> list[tuple[np.ndarray, np.ndarray] | None]:
        """Tokens of both for each text, which starts with a space at the given byte. One tokenizer after the other: each keeps its tables in the processor's cache."""
        first = [np.asarray(self.bytes.encode_ordinary(t) if len(t) < LONG_RUN else text_ids(self.bytes, t), np.int64) for _, t in texts]
        second = [np.asarray(self.pieces.encode(t[1:]), np.int64) for _, t in texts]
        found = []
        for (at, text), *ids in zip(texts, first, second, strict=True):
            data = text.encode()
            both = tuple(vocabulary.tokens(i, at, data) for vocabulary, i in zip((self.a, self.b), ids, strict=True))
            found.append(None if both[0] is None or both[1] is None else both)
        return found


_NO_TOKENS = np.empty((0, 3), np.int64)
_NO_LINKS = np.empty((2, 0), np.int64)


@dataclass
class Fragment:
    """Alignment of a range of bytes.

    ``groups`` are the closed ones, ``links`` their overlapping id pairs and how often each occurs. If a token of both ends in the range
    (``met``), ``head`` holds the tokens up to the first such place and ``tail`` those after the last one; else ``head`` holds all.
    """

    met: bool = False
    n_groups: int = 0
    groups: str = ""
    links: np.ndarray = field(default_factory=lambda: _NO_LINKS)
    head: tuple[np.ndarray, np.ndarray] = (_NO_TOKENS, _NO_TOKENS)
    tail: tuple[np.ndarray, np.ndarray] = (_NO_TOKENS, _NO_TOKENS)


def _links(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    found, at = np.unique(keys, return_inverse=True)
    return np.stack([found, np.bincount(at, counts, len(found)).astype(np.int64)])


class Aligner:
    def __init__(self, tokenizers: Tokenizers):
        self.a, self.b = tokenizers.a, tokenizers.b

    def closed(self, a: np.ndarray, b: np.ndarray) -> Fragment:
        """Groups of tokens that cover the same bytes."""
        if not len(a):
            return Fragment(met=True)
        within = np.searchsorted(b[:, 2], a[:, 2])  # the B token with the last byte of each A token
        last_a, last_b = b[within, 2] == a[:, 2], np.zeros(len(b), bool)
        last_b[within[last_a]] = True
        shown = np.empty(len(a) + len(b), object)
        # A group's A tokens follow the B tokens of the groups before; its B tokens follow its own A tokens.
        b_before, a_until = np.append(0, np.flatnonzero(last_b) + 1), np.flatnonzero(last_a) + 1
        shown[np.arange(len(a)) + b_before[np.cumsum(last_a) - last_a]] = self.a.names[a[:, 0], last_a.astype(int)]
        shown[np.arange(len(b)) + a_until[np.cumsum(last_b) - last_b]] = self.b.names[b[:, 0], last_b.astype(int)]
        first = np.append(0, (within + last_a)[:-1])
        n = within + 1 - first
        other = np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)
        keys = np.repeat(a[:, 0] << 32, n) | b[other, 0]
        return Fragment(True, len(a_until), "".join(shown.tolist())[:-1], np.stack(np.unique(keys, return_counts=True)))

    def fragment(self, a: np.ndarray, b: np.ndarray, first: bool) -> Fragment:
        """Fragment of the tokens that end in a range; the first range of a document has no open group before it."""
        if first and len(a) and len(b) and a[-1, 2] == b[-1, 2]:
            return self.closed(a, b)
        ends = np.intersect1d(a[:, 2], b[:, 2], assume_unique=True)
        if not first and not len(ends):
            return Fragment(head=(a, b))
        low, high = (0 if first else ends[0]), (ends[-1] if len(ends) else 0)
        head, inner, tail = (
            tuple(t[(t[:, 2] > after) & (t[:, 2] <= until)] for t in (a, b)) for after, until in ((-1, low), (low, high), (high, np.inf))
        )
        found = self.closed(*inner)
        found.head, found.tail = head, tail
        return found

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """Fragment of two neighbouring ranges. Joining is associative."""
        between = tuple(np.concatenate(t) for t in zip(left.tail if left.met else left.head, right.head, strict=True))
        if not right.met:
            return Fragment(left.met, left.n_groups, left.groups, left.links, *((left.head, between) if left.met else (between,)))
        if not left.met:
            return Fragment(True, right.n_groups, right.groups, right.links, between, right.tail)
        parts = [left, self.closed(*between), right]
        keys, counts = np.concatenate([p.links for p in parts], axis=1)
        groups = ";".join(p.groups for p in parts if p.groups)
        return Fragment(True, sum(p.n_groups for p in parts), groups, _links(keys, counts), left.head, right.tail)


@functools.lru_cache(maxsize=1)
def _loaded(sent: Broadcast) -> tuple[Tokenizers, Aligner]:
    """Both tokenizers, loaded once for all groups of a task."""
    tokenizers = Tokenizers(*sent.value)
    return tokenizers, Aligner(tokenizers)


def ranges(text: str, size: int = RANGE, margin: int = MARGIN) -> Iterator[tuple[int, int, int, str]]:
    """Ranges of a space and ``text``: first byte, end, and what has to be tokenized to get all tokens that end there, with its first byte.

    Ranges end after ``size`` characters, wherever that is, and their text begins and goes on to where no token crosses. Where there is no such place nearby, a range goes on.
    """
    text = " " + text
    cuts = [(0, 0, 0)]
    for at in range(size, len(text), size):
        before = [m.start() for m in _SAFE.finditer(text, max(at - margin, 0), at + 1)]
        after = _SAFE.search(text, at, at + margin)
        if before and after and before[-1] > cuts[-1][1]:
            cuts.append((before[-1], at, after.start()))
    cuts.append((len(text),) * 3)
    byte = dict.fromkeys(sorted({place for cut in cuts for place in cut}), 0)
    last = total = 0
    for place in byte:
        total += len(text[last:place].encode())
        byte[place], last = total, place
    for (start, low, _), (_, high, stop) in zip(cuts, cuts[1:], strict=False):
        yield byte[low], byte[high], byte[start], text[start:stop]


def _record(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, _SCHEMA)


def _row(row: int, doc_id: int | None, part: int, whole: bool, n_a: int, n_b: int, f: Fragment) -> dict:
    opened = {
        f"{side}_{kind}": [dict(zip(("id", "start", "stop"), t, strict=True)) for t in tokens.tolist()]
        for side, both in (("head", f.head), ("tail", f.tail))
        for kind, tokens in zip("ab", both, strict=True)
    }
    return {
        "row": row, "doc_id": doc_id, "part": part, "whole": whole, "n_a": n_a, "n_b": n_b, "n_groups": f.n_groups, "groups": f.groups,
        "link_a": f.links[0] >> 32, "link_b": f.links[0] & 0xFFFFFFFF, "link_n": f.links[1], "met": f.met, **opened,
    }


def _fragment(row: dict) -> Fragment:
    a, b, n = (np.array(row[c], np.int64) for c in ("link_a", "link_b", "link_n"))

    def tokens(side: str) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.array([list(t.values()) for t in row[f"{side}_{kind}"]], np.int64).reshape(-1, 3) for kind in "ab")

    return Fragment(row["met"], row["n_groups"], row["groups"], np.stack([a << 32 | b, n]), tokens("head"), tokens("tail"))


def align(spark: SparkSession, docs: DataFrame, byte_tokenizer_path: str, piece_model_path: str) -> DataFrame:
    """Tokens of both tokenizers for every row of ``docs``, in groups that cover the same bytes.

    A is a byte-level vocabulary and encodes a space and the text; B is a piece model with byte fallback that adds this space itself. Strings of special
    tokens are read as plain text. One row per row of ``docs``: ``row``, a number for it; ``doc_id``; ``n_a``, ``n_b``, ``n_groups``; ``groups``, as in ``a1,a2|b1;a3|b2,b3``;
    ``link_a``, ``link_b``, ``link_n``: the id pairs of overlapping tokens and how often each occurs. Texts that are null or empty, or that a tokenizer does
    not give back unchanged, have no tokens: zeros, an empty string and empty arrays. Other columns of ``docs`` are ignored.
    """
    with open(piece_model_path, "rb") as file:
        sent = spark.sparkContext.broadcast((byte_vocabulary(byte_tokenizer_path), file.read()))

    def cut(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for row, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                parts = [(row, doc_id, i, *part) for i, part in enumerate(ranges(text))]
                yield pa.RecordBatch.from_pylist([dict(zip(_PART_SCHEMA.names, part, strict=True)) for part in parts], _PART_SCHEMA)

    def fragments(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, aligner = _loaded(sent)
        for batch in found:
            for start in range(0, len(batch), AT_ONCE):
                rows = []
                parts = list(zip(*(c.to_pylist() for c in batch.slice(start, AT_ONCE).columns), strict=True))
                known = iter(tokenizers.tokens([(at, text) for *_, at, text in parts if len(text) > 1]))
                for row, doc_id, part, low, high, _, text in parts:
                    tokens = next(known) if len(text) > 1 else None
                    if tokens is None:
                        rows.append(_row(row, doc_id, part, False, 0, 0, Fragment()))
                        continue
                    a, b = (t[slice(*np.searchsorted(t[:, 2], (low, high), "right"))] for t in tokens)
                    rows.append(_row(row, doc_id, part, True, len(a), len(b), aligner.fragment(a, b, low == 0)))
                yield _record(rows)

    def merge(group: pa.Table) -> pa.Table:
        aligner = _loaded(sent)[1]
        rows = sorted(group.to_pylist(), key=lambda r: r["part"])
        whole = all(r["whole"] for r in rows)
        joined = _fragment(rows[0])
        for row in rows[1:] if whole else ():
            joined = aligner.join(joined, _fragment(row))
        first, n = rows[0], (sum(r["n_a"] for r in rows), sum(r["n_b"] for r in rows))
        return pa.Table.from_batches([_record([_row(first["row"], first["doc_id"], first["part"] // FAN, whole, *n, joined)])])

    small_text_batches(spark)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    number = F.monotonically_increasing_id() * 2
    is_long = F.length(text) >= RANGE
    nothing, size = F.lit(0).cast("long"), (F.octet_length(text) + 1).cast("long")
    doc_id = F.col("doc_id").cast("long")
    short = docs.where(~is_long).select(
        number.alias("row"), doc_id.alias("doc_id"), F.lit(0).alias("part"), nothing.alias("low"), size.alias("high"), nothing.alias("at"),
        F.concat(F.lit(" "), text).alias("text"),
    )
    long = docs.where(is_long).select((number + 1).alias("row"), doc_id.alias("doc_id"), text.alias("text")).mapInArrow(cut, PART)
    found = stage(spark, short.mapInArrow(fragments, FRAGMENT), "alignments")
    open_ones = stage(spark, long.repartition("row", "part").mapInArrow(fragments, FRAGMENT), "fragments")
    last = open_ones.agg(F.max("part")).first()[0] or 0
    while last:
        open_ones = stage(spark, open_ones.groupBy("row", F.expr(f"part div {FAN}")).applyInArrow(merge, FRAGMENT), "fragments")
        last //= FAN
    whole = F.col("whole")
    none, empty = F.lit(0).cast("long"), F.array().cast("array<int>")
    return found.union(open_ones).select(
        "row", "doc_id", *[F.when(whole, F.col(c)).otherwise(none).alias(c) for c in ("n_a", "n_b", "n_groups")],
        F.when(whole, F.col("groups")).otherwise("").alias("groups"),
        *[F.when(whole, F.col(c)).otherwise(empty).alias(c) for c in ("link_a", "link_b", "link_n")],
    )


def link_strengths(spark: SparkSession, aligned: DataFrame) -> DataFrame:
    """How common the links of each document are in the whole corpus.

    ``aligned`` comes from ``align``. A pair's count is the number of rows that hold it linked. One row per row with links: ``row``; ``n_links``; ``n_best``, the
    links whose count no other pair of their A id exceeds; ``count_sum`` over all links.
    """
    links = aligned.select("row", F.explode(F.arrays_zip("link_a", "link_b", "link_n")).alias("l")).select(
        "row", F.col("l.link_a").alias("a"), F.col("l.link_b").alias("b"), F.col("l.link_n").alias("n")
    )
    counts = stage(spark, links.groupBy("a", "b").agg(F.count(F.lit(1)).alias("docs")), "pair-counts")
    best = counts.groupBy("a").agg(F.max("docs").alias("highest"))
    counts = stage(spark, counts.join(best, "a").select("a", "b", "docs", (F.col("docs") == F.col("highest")).alias("is_best")), "pair-counts")
    scored = join_counted(links, counts, ["a", "b"], "docs", HOT_PAIRS)
    n = F.col("n").cast("long")
    return scored.groupBy("row").agg(
        F.sum(n).alias("n_links"), F.sum(F.when(F.col("is_best"), n).otherwise(0)).alias("n_best"), F.sum(n * F.col("docs")).alias("count_sum")
    )
