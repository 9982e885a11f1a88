"""Web pages in packages: ZIP files that hold WARC records and an index of them, all stored uncompressed by the ZIP.

A reader needs no extraction: the ZIP's directory says where a member lies, the index where each
record lies in it, and records are read by their byte ranges.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logdelta.llm.staging import small_text_batches, stage
from logdelta.session import run_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
# Bytes of records that are read at a time.
RANGE = 8 << 20
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_FIELDS = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
)


# Writing


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, captured_at: str) -> bytes:
    name = f"urn:page:{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid4()}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{name}>",
        f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~') if url else name}",
        f"WARC-Date: {captured_at}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_REVISIT}"]
    return ("\r\n".join(lines) + "\r\n\r\n").encode() + body + b"\r\n\r\n"


def write_packages(
    spark: SparkSession, pages: DataFrame, min_revisit_bytes: int = 1000, captured_at: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as packages in the session's shared folder.

    One package for each input partition; returns ``path`` and ``records`` of each. The payload is the html in UTF-8,
    empty if it is null. Of pages with equal payloads of at least ``min_revisit_bytes``, only that with the
    largest ``page_id`` is stored in full and the others refer to it; rows that repeat this id are all stored in full. Pages
    without an id are stored in full.
    """
    folder = run_dir(spark, "llm/packages")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.when(F.length("payload") >= min_revisit_bytes, F.sha1("payload")))
    repeated = (
        rows.where("digest is not null and page_id is not null")
        .groupBy("digest")
        .agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "stored")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/{uuid.uuid4().hex}.wacz"  # a task that runs again writes a file of its own
        store, inner = fs.FileSystem.from_uri(path)
        store.create_dir(inner.rpartition("/")[0])
        index, at = [], 0
        with store.open_output_stream(inner) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as member:
                for batch in batches:
                    for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                        record = zlib.compress(_record(page_id, url, payload, refers_to, captured_at), 1, 31)
                        member.write(record)
                        place = {"offset": str(at), "length": str(len(record)), "filename": RECORDS.rpartition("/")[2]}
                        index.append(f"{quote(url or '-')} {captured_at} {json.dumps(place)}\n")
                        at += len(record)
            package.writestr(INDEX, "".join(index))
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([len(index)])], ["path", "records"])

    small_text_batches(spark)
    linked = rows.join(repeated, "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("page_id") < F.col("stored"), F.col("stored")).alias("refers_to")
    )
    return stage(spark, linked.mapInArrow(write, "path string, records long"), "package-list")


# Reading


class Member(NamedTuple):
    """A file in a ZIP: whether it is stored as it is, where its own header lies, and its size."""

    stored: bool
    header: int
    size: int


def zip_directory(file: io.IOBase, size: int) -> dict[str, Member]:
    """Members of the ZIP ``file`` of ``size`` bytes by name, from its central directory, in the ZIP64 form if it has one."""
    tail_size = min(size, 22 + 65535 + 20)
    file.seek(size - tail_size)
    tail = file.read(tail_size)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end of a central directory")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\6\7":
        (at,) = struct.unpack_from("<Q", tail, end - 12)
        file.seek(at)
        length, start = struct.unpack_from("<QQ", file.read(56), 40)
    file.seek(start)
    directory, at, members = file.read(length), 0, {}
    while directory[at : at + 4] == b"PK\1\2":
        method, packed, size_in_file = (*struct.unpack_from("<H", directory, at + 10), *struct.unpack_from("<II", directory, at + 20))
        name_size, extra_size, comment_size = struct.unpack_from("<HHH", directory, at + 28)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_size].decode("utf-8", "replace")
        extra, place = directory[at + 46 + name_size : at + 46 + name_size + extra_size], 0
        while place + 4 <= len(extra):
            kind, field_size = struct.unpack_from("<HH", extra, place)
            if kind == 1:  # 64-bit values of those fields that are full, in this order
                wide = iter(struct.unpack_from(f"<{field_size // 8}Q", extra, place + 4))
                size_in_file = next(wide) if size_in_file == 0xFFFFFFFF else size_in_file
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            place += 4 + field_size
        members[name] = Member(method == 0, header, packed)
        at += 46 + name_size + extra_size + comment_size
    return members


def _start(file: io.IOBase, member: Member) -> int:
    file.seek(member.header)
    name_size, extra_size = struct.unpack_from("<HH", file.read(30), 26)
    return member.header + 30 + name_size + extra_size


def record_ranges(path: str) -> Iterator[tuple[int, list[int]]]:
    """Runs of neighbouring records of about ``RANGE`` bytes in the package at ``path``: where each starts, and its records' lengths."""
    store, inner = fs.FileSystem.from_uri(path)
    with store.open_input_file(inner) as file:
        members = zip_directory(file, file.size())
        places = []
        for name in (n for n in members if n.startswith("indexes/") and members[n].stored):
            file.seek(_start(file, members[name]))
            lines = file.read(members[name].size).decode().splitlines()
            found = (json.loads(line.split(" ", 2)[2]) for line in lines)
            places += [(p["filename"], int(p["offset"]), int(p["length"])) for p in found]
        for archive, records in groupby(sorted(places), key=lambda p: p[0]):
            member = members[f"archive/{archive}"]
            if not member.stored:
                raise ValueError(f"{path}: {archive} is compressed in the ZIP, so its records have no byte ranges")
            first, start, end, lengths = _start(file, member), 0, 0, []
            for _, offset, length in records:
                if lengths and (offset != end or end - start >= RANGE):
                    yield first + start, lengths
                    lengths = []
                start = start if lengths else offset
                lengths.append(length)
                end = offset + length
            if lengths:
                yield first + start, lengths


def _page(name: str | None) -> int | None:
    return int(name[10:-1]) if name and name.startswith("<urn:page:") else None


def _parsed(record: bytes) -> tuple:
    head, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    http, _, payload = body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    whole = fields["WARC-Type"] != "revisit"
    if whole and (len(payload) != size or hashlib.sha1(payload).digest() != digest):
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload is damaged")
    return (
        _page(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"], _page(fields.get("WARC-Refers-To")), digest.hex(), size,
        payload if whole else None,
    )


def _as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def read_packages(spark: SparkSession, packages: DataFrame) -> DataFrame:
    """Records of the packages at ``path``.

    One row per record: ``page_id``, ``url``, ``record_type`` (``response`` or ``revisit``), ``refers_to`` (the page whose payload
    a revisit repeats), ``payload_digest`` (SHA-1 in hex) and ``payload_bytes`` of the full payload, and ``payload``, null for a revisit. Large packages are
    read by several tasks. A damaged package or record stops the job with its name.
    """
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
    ])

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                starts, lengths = list(zip(*record_ranges(path), strict=True)) or ([], [])
                columns = [pa.array([path] * len(starts), pa.string()), pa.array(starts, pa.int64()), pa.array(lengths, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["path", "start", "lengths"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, lengths in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, inner = fs.FileSystem.from_uri(path)
                with store.open_input_file(inner) as file:
                    file.seek(start)
                    data = io.BytesIO(file.read(sum(lengths)))
                rows, held = [], 0
                for length in lengths:
                    rows.append(_parsed(zlib.decompress(data.read(length), 31)))
                    held += rows[-1][5]
                    if held >= RANGE:
                        yield _as_batch(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield _as_batch(rows, schema)

    small_text_batches(spark)
    ranges = packages.select("path").mapInArrow(locate, "path string, start long, lengths array<long>")
    return ranges.repartition(spark.sparkContext.defaultParallelism * 4, "path", "start").mapInArrow(read, _RECORD_FIELDS)
