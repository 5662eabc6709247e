"""Web archives (WARC 1.1): written and read by Spark tasks, one archive after another.

Every record is a gzip member of its own, so a reader can start at any record and needs
memory for one payload only. Pages with equal payloads are stored once: the page with the
smallest id is a ``response``, the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root, fresh_dir

#: Compressed size at which a task starts its next archive.
ARCHIVE_BYTES = 1 << 30

#: Bytes that the reader takes from an archive, or inflates, at a time.
CHUNK = 1 << 20

IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_COLUMNS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                  "payload_digest string, verified boolean, payload binary")


def file_system(uri: str) -> tuple[FileSystem, str]:
    """The shared store behind a folder or file name, and the path within it."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "/", uri)))


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record; a revisit keeps the HTTP header and leaves out the payload."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    name = "" if page_id is None else page_id
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": IDENTICAL_PAYLOAD}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
                   least_bytes: int = 0) -> DataFrame:
    """Write ``page_id``, ``url``, ``html`` as archives below ``folder``; return their names.

    The result (``path``, ``records``) is checkpointed and lists each page's record exactly
    once: a task that runs again writes files of new names, and only those of its last run
    are listed. Payloads under ``least_bytes`` are always stored in full. A NULL html is an
    empty payload; a NULL url is empty. Rows that repeat the smallest id of their payload are
    responses too; a row without an id revisits the page that has one.
    """
    checkpoint_root(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = (pages.select("page_id", "url", payload.alias("payload"))
            .withColumn("digest", F.when(F.length("payload") >= least_bytes, F.sha1("payload"))))
    firsts = (rows.filter(F.col("digest").isNotNull()).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies"))
              .filter("copies > 1").drop("copies"))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    planned = rows.join(firsts, "digest", "left").select("page_id", "url", "payload", refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = file_system(folder)
        store.create_dir(base, recursive=True)
        out, path, count = None, "", 0

        def closed() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    path, count = f"{folder}/{name}", 0
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                out.write(record(*row, date))
                count += 1
                if out.tell() >= ARCHIVE_BYTES:
                    yield closed()
                    out = None
        if out is not None:
            yield closed()

    return planned.mapInArrow(write, "path string, records long").checkpoint(eager=True)


def inflate_members(stream: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The gzip members of a stream, each as an iterator over its inflated chunks.

    A member must be used up before the next one is asked for.
    """
    rest = stream.read(CHUNK)

    def chunks() -> Iterator[bytes]:
        nonlocal rest
        member = zlib.decompressobj(wbits=31)
        while not member.eof:
            if not rest and not (rest := stream.read(CHUNK)):
                raise ValueError("the archive ends within a record")
            yield member.decompress(rest, CHUNK)
            rest = member.unused_data if member.eof else member.unconsumed_tail
        rest = rest or stream.read(CHUNK)

    while rest:
        yield chunks()


def parse_record(chunks: Iterator[bytes]) -> tuple[dict[str, str], bytes, bool]:
    """Header fields in lower case, the block, and whether its length and digest are right."""
    head = b""
    for chunk in chunks:
        head += chunk
        if b"\r\n\r\n" in head:
            break
    head, _, first = head.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError(f"not a WARC record: {lines[0][:40]!r}")
    fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
    length = int(fields["content-length"])
    block, sha1, trailer = bytearray(), hashlib.sha1(), b""
    for chunk in chain([first], chunks):
        part = chunk[:length - len(block)]
        block += part
        sha1.update(part)
        trailer += chunk[len(part):]
    stated = fields.get("warc-block-digest", "").removeprefix("sha1:")
    right = len(block) == length and trailer == b"\r\n\r\n" and (
        not stated or stated == base64.b32encode(sha1.digest()).decode())
    return fields, bytes(block), right


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the archives named in ``path``, each archive read once from its start.

    ``payload_bytes`` and ``payload_digest`` are of the full payload, for revisits as stated
    in their headers. ``verified`` is false where length, block digest or payload digest
    do not match. ``payload`` is NULL for revisits, or if ``payloads`` is false. An archive
    that is cut off or holds something else fails the job.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            store, name = file_system(path)
            with store.open_input_stream(name, compression=None) as stream:
                rows, size = [], 0
                for chunks in inflate_members(stream):
                    fields, block, right = parse_record(chunks)
                    http, _, payload = block.partition(b"\r\n\r\n")
                    stated = fields["warc-payload-digest"].removeprefix("sha1:")
                    kind = fields["warc-type"]
                    full = int(re.search(rb"(?i)\ncontent-length: *(\d+)", http)[1])
                    if kind == "response":
                        right = right and full == len(payload) and stated == digest(payload)
                    rows.append((_page(fields["warc-record-id"]), fields["warc-target-uri"], kind,
                                 _page(fields.get("warc-refers-to", "")), full, stated, right,
                                 payload if payloads and kind == "response" else None))
                    size += len(payload)
                    if size >= 16 * CHUNK or len(rows) >= 10_000:
                        yield _batch(rows)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows)

    return archives.select("path").mapInArrow(read, RECORD_COLUMNS)


def _page(urn: str) -> int | None:
    found = re.search(r"-?\d+", urn)
    return int(found[0]) if found else None


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary()}
    names, types = zip(*(column.split() for column in RECORD_COLUMNS.split(", ")))
    return pa.RecordBatch.from_arrays([pa.array(column, kinds[kind]) for column, kind in zip(zip(*rows), types)],
                                      names=list(names))


def archive_and_read(pages: DataFrame) -> DataFrame:
    """Write all pages to a fresh shared folder and report the records read back."""
    archives = write_archives(pages, fresh_dir(pages.sparkSession, "archives"))
    return read_archives(archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "verified")
