"""Web pages as WARC archives, written and read record by record in bounded pieces.

Archives are gzip files with one member per record, as the format recommends.
Reading yields a table of chunks: a record of any size is a run of rows
``(record, chunk number)``, each with the digest of the payload up to there, so
neither side ever holds a whole record's copy.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodflow.llm.files import new_file, one_task_each, open_file
from prodflow.llm.storage import written

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LEAST_REVISIT = 100  # bytes; smaller payloads are stored every time
CHUNK = 1 << 20
ARCHIVE_BYTES = 256 << 20

CHUNKS = pa.schema([
    ("page_id", pa.int64()), ("chunk", pa.int64()), ("last", pa.bool_()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("content", pa.binary())])


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row of ``pages (page_id, url, html, ...)``; returns the manifest ``(path, records)``.

    Of pages with equal payloads (the UTF-8 text of ``html``) of at least
    ``LEAST_REVISIT`` bytes, the one with the smallest ``page_id`` is stored as a
    response and the others as revisits of it.  A null ``html`` is an empty payload,
    a null ``url`` is left out.  Rows without an id are stored as responses.  Other
    columns are ignored.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    repeated = (rows.where(F.octet_length("html") >= LEAST_REVISIT).groupBy("digest")
                .agg(F.min("page_id").alias("first"), F.count("*").alias("times")).where("times > 1").drop("times"))
    rows = rows.join(repeated, "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = ((row, batch.column(2)[k].as_buffer()) for batch in batches
                   for k, row in enumerate(zip(*(batch.column(c).to_pylist() for c in (0, 1, 3, 4)))))
        record = next(records, None)
        while record:
            with new_file(folder, ".warc.gz") as (path, stream):
                count = 0
                while record and stream.tell() < ARCHIVE_BYTES:
                    (page_id, url, digest, first), payload = record
                    write_record(stream, page_id, url, payload, digest, first, date)
                    count, record = count + 1, next(records, None)
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([count], pa.int64())], ["path", "records"])

    return written(rows.mapInArrow(write, "path string, records long"), "archives")


def write_record(stream: io.IOBase, page_id: int | None, url: str | None, payload: pa.Buffer, digest: str, first: int | None, date: str) -> None:
    """Write one record as a gzip member; ``first`` makes it a revisit of that page's record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload.size}\r\n\r\n".encode()
    revisit = first is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _name(page_id), "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Profile": revisit and PROFILE, "WARC-Refers-To": revisit and _name(first), "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(http) + (0 if revisit else payload.size))}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value) + "\r\n"
    member = zlib.compressobj(1, zlib.DEFLATED, 31)
    stream.write(member.compress(head.encode() + http))
    if not revisit:
        view = memoryview(payload)
        for at in range(0, payload.size, CHUNK):
            stream.write(member.compress(view[at:at + CHUNK]))
    stream.write(member.compress(b"\r\n\r\n") + member.flush())


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _number(name: str | None) -> int | None:
    return int(name[10:-1]) if name and name[10:-1] else None


def read_archives(manifest: DataFrame, content: bool = True, chunk_bytes: int = CHUNK) -> DataFrame:
    """The chunk table of the archives of a manifest.

    One row per chunk: ``page_id``, ``chunk`` (from 0), ``last``, ``record_type``,
    ``refers_to``, ``payload_bytes`` and ``payload_digest`` (SHA-256) up to and with
    this chunk, and ``content`` (null if not asked for).  A record without payload
    has one empty chunk.  A revisit has one chunk with the size and digest of the
    payload that it stands for.  A payload that does not match the digest of its
    record fails the job.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with open_file(path) as raw, io.BufferedReader(gzip.GzipFile(fileobj=raw, mode="rb"), 1 << 16) as stream:
                    held, size = [], 0
                    for row in read_chunks(stream, chunk_bytes):
                        held.append(row if content else row[:-1] + (None,))
                        size += 200 + len(held[-1][-1] or b"")
                        if size > 4 * CHUNK:
                            yield _chunk_batch(held)
                            held, size = [], 0
                    yield _chunk_batch(held)

    types = "page_id long, chunk long, last boolean, record_type string, refers_to long, payload_bytes long, payload_digest string, content binary"
    return one_task_each(manifest.select("path")).mapInArrow(read, types)


def _chunk_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in CHUNKS]
    return pa.RecordBatch.from_arrays([pa.array(list(c), field.type) for c, field in zip(columns, CHUNKS)], schema=CHUNKS)


def _fields(stream: io.BufferedIOBase) -> tuple[dict[str, str], int]:
    """Header fields up to the empty line, and the bytes that they take."""
    fields, size = {}, 0
    while line := stream.readline():
        size += len(line)
        if line == b"\r\n":
            break
        name, _, value = line.decode().partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields, size


def read_chunks(stream: io.BufferedIOBase, chunk_bytes: int = CHUNK) -> Iterator[tuple]:
    """The chunk rows of an uncompressed archive stream."""
    while stream.readline():  # the version line of the next record
        record, _ = _fields(stream)
        stream.readline()     # the status line of the response
        http, _ = _fields(stream)
        page_id, kind, refers_to = _number(record["warc-record-id"]), record["warc-type"], _number(record.get("warc-refers-to"))
        total, expected = int(http["content-length"]), record["warc-payload-digest"].removeprefix("sha256:")
        if kind == "revisit":
            yield page_id, 0, True, kind, refers_to, total, expected, b""
        else:
            digest, seen, number = hashlib.sha256(), 0, 0
            while True:
                piece = stream.read(min(chunk_bytes, total - seen))
                if not piece and seen < total:
                    raise EOFError(f"the record of page {page_id} ends early")
                digest.update(piece)
                seen += len(piece)
                if seen == total and digest.hexdigest() != expected:
                    raise ValueError(f"the payload of page {page_id} does not match its digest")
                yield page_id, number, seen == total, kind, refers_to, seen, digest.hexdigest(), piece
                number += 1
                if seen == total:
                    break
        stream.read(4)
