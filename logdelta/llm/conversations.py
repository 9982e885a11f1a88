"""Conversations formatted with a chat template, and read back from the formatted text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logdelta.llm.chat import compile_template, unescape
from logdelta.llm.staging import small_text_batches

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TURNS_TEMPLATE = (
    "{% for turn in turns %}" + TURN + "{{ turn.role | escape }}" + TEXT + "{% if turn.role == 'assistant' %}"
    "{% generation %}{{ turn.text | escape }}{% endgeneration %}{% else %}{{ turn.text | escape }}{% endif %}" + END + "{% endfor %}"
)
_ROWS = 2000


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, _ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), schema, strict=True)], schema=schema)


def format_conversations(spark: SparkSession, turns: DataFrame, template: str = TURNS_TEMPLATE) -> DataFrame:
    """Render every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with ``template``.

    One row per part of the output: ``conv_id``; ``part``, its position from 0; ``text``; ``learned``, whether a model is
    trained on it. The parts of a conversation make up its text; they leave the template one by one, so a worker
    never holds a long conversation. Turns come in the order of ``turn`` (nulls first), then
    role and text; repeated rows stay; null roles and texts are empty; rows without ``conv_id`` make one conversation.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()), ("learned", pa.bool_())])

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shown = compile_template(template)

        def parts() -> Iterator[tuple]:
            for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
                told = ({"role": role or "", "text": text or ""} for _, role, text in rows)
                for part, (text, learned) in enumerate(shown({"turns": told})):
                    yield conv_id, part, text, learned

        return _batches(parts(), schema)

    small_text_batches(spark)
    order = ["conv_id", "turn", "role", "text"]
    sorted_turns = turns.select(*order).repartition("conv_id").sortWithinPartitions(*order)
    return sorted_turns.select(F.col("conv_id").cast("long"), "role", "text").mapInArrow(
        render, "conv_id long, part long, text string, learned boolean"
    )


def read_back(spark: SparkSession, parts: DataFrame) -> DataFrame:
    """What can be read from conversations in the format of ``TURNS_TEMPLATE``, as ``format_conversations`` returns them.

    One row per conversation: ``conv_id``; ``n_turns``; ``turns_sha256`` over each turn's role, line feed, text and line
    feed; ``loss_chars`` and ``loss_sha256`` of all text that is to be learned, in order; ``formatted_chars``.
    """
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = pa.schema(list(zip(names, kinds, strict=True)))

    def digest(conv_id: int | None, rows: Iterator[tuple]) -> tuple:
        turns, loss, n_turns, loss_chars, formatted_chars, waiting = hashlib.sha256(), hashlib.sha256(), 0, 0, 0, ""
        for _, text, learned in rows:
            formatted_chars += len(text)
            if learned:
                plain = unescape(text)
                loss.update(plain.encode("utf-8", "replace"))
                loss_chars += len(plain)
            waiting += text
            while END in waiting:
                turn, _, waiting = waiting.partition(END)
                role, _, said = turn.removeprefix(TURN).partition(TEXT)
                turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode("utf-8", "replace"))
                n_turns += 1
        return conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted_chars

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((digest(c, rows) for c, rows in groupby(_rows(batches), key=lambda row: row[0])), schema)

    # The rows are still in order here: neither step moves them.
    return parts.select("conv_id", "text", "learned").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
