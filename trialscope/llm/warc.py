"""Web archives (WARC): one compressed record per page, written and read in parallel.

Each task writes archives of its own to the shared folder under new names, and
only archives in the returned table count, so a repeated task leaves no doubles.
A payload that an earlier page has too is not stored again: its record is a
`revisit` that names the first page.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.llm.shared import checkpointed, open_folder
from trialscope.llm.words import rows
from trialscope.operators.lookup import bounded_broadcast
from trialscope.session import scratch_path

ARCHIVE_BYTES = 128_000_000
READ_BYTES = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(data: bytes) -> str:
    """SHA-1 in base32, as web archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _head(first: str, fields: dict[str, object]) -> bytes:
    return "\r\n".join([first, *(f"{name}: {value}" for name, value in fields.items() if value is not None), "", ""]).encode()


def _page_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(page_id: int | None, url: str | None, payload: bytes, date: str, refers_to: int | None = None) -> bytes:
    """One archive record as a gzip member; a revisit, without the payload, if it refers to another page."""
    http = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _page_name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "WARC-Refers-To": None if refers_to is None else _page_name(refers_to),
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(_head("WARC/1.1", fields) + block + b"\r\n\r\n") + pack.flush()


def members(stream: BinaryIO) -> Iterator[bytes]:
    """The content of each gzip member of a stream, one at a time."""
    data = stream.read(READ_BYTES)
    while data:
        unpack, parts = zlib.decompressobj(31), []
        while not unpack.eof:
            if not data:
                raise ValueError("the archive ends inside a record")
            parts.append(unpack.decompress(data))
            data = unpack.unused_data or (b"" if unpack.eof else stream.read(READ_BYTES))
        yield b"".join(parts)
        data = data or stream.read(READ_BYTES)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse(member: bytes) -> dict:
    """The page, payload and digest of one record; raises ValueError if lengths or digests do not agree."""
    head, _, rest = member.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[: int(fields["Content-Length"])]
    if rest[len(block) :] != b"\r\n\r\n" or fields["WARC-Block-Digest"] != f"sha1:{digest(block)}":
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    http, _, payload = block.partition(b"\r\n\r\n")
    size, known = int(_fields(http)["Content-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or known != digest(payload)):
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    return {
        "page_id": _page_of(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": _page_of(fields.get("WARC-Refers-To")),
        "payload_bytes": size,
        "payload_digest": known,
        "payload": None if revisit else payload,
    }


def write_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for each row of `pages` (page_id, url, html); return the archives' paths and record counts.

    `date` is the capture date of the records.  Of pages with equal payloads of
    at least `min_revisit_bytes`, the one with the smallest id gets the response;
    rows that repeat this id get a response each.  A missing html is empty.
    """
    folder = scratch_path(pages.sparkSession, "archives")
    source = pages.select(
        F.col("page_id").cast("long"), "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("html")
    ).withColumn("digest", F.sha2("html", 256))
    large = source.where(F.octet_length("html") >= min_revisit_bytes)
    shared = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    linked = source.join(bounded_broadcast(checkpointed(shared)), "digest", "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        files.create_dir(root)
        left = rows(batches)
        row = next(left, None)
        while row:
            path, size, count = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
            with files.open_output_stream(f"{root}/{path}", compression=None) as out:
                while row and size < ARCHIVE_BYTES:
                    page_id, url, html, first = row
                    data = record(page_id, url, html, date, first)
                    out.write(data)
                    size, count, row = size + len(data), count + 1, next(left, None)
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path}"], "records": pa.array([count], pa.int64())})

    return checkpointed(linked.select("page_id", "url", "html", refers_to).mapInArrow(write, "path string, records long"))


RECORD = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives whose `path` is listed, each archive read from start to end by one task."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (path,) in rows(batches):
            files, place = open_folder(path)
            found, size = [], 0
            with files.open_input_stream(place, compression=None) as stream:
                for member in members(stream):
                    found.append(parse(member))
                    size += len(member)
                    if size > 8 * READ_BYTES:
                        yield pa.RecordBatch.from_pylist(found, RECORD)
                        found, size = [], 0
            yield pa.RecordBatch.from_pylist(found, RECORD)

    spread = archives.select("path").repartition(max(1, archives.count()))
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    return spread.mapInArrow(read, schema)
