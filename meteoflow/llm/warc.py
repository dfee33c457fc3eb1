"""Web archives: write pages as WARC records, one gzip member each, and read them back one after the other.

Pages with equal payloads are stored once: the page with the smallest id is the ``response``, the others are
``revisit`` records that name it. The reader inflates a file piece by piece, frames each record by its content
length and checks its digests, so it holds one record at a time.

Odd input: a null payload counts as empty; repeated ids are written and read like any other row; an empty table
writes no file. Columns other than the three named ones are not read. A damaged record raises an error.
"""

from __future__ import annotations

import base64
import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.components import settle
from meteoflow.session import checkpoint_dir

#: Payloads of at least this many bytes are stored once.
REVISIT_FROM_BYTES = 0
#: An archive file is closed after the record that takes it past this size.
ARCHIVE_BYTES = 256 << 20
_READ_BYTES = 1 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(page_id: int, url: str | None, payload: bytes, first_id: int | None) -> bytes:
    """One compressed record; with ``first_id`` a revisit, whose block is the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first_id is not None else http + payload
    target = "".join(c for c in url or f"urn:page:{page_id}" if c.isprintable() and c != " ")
    head = ["WARC/1.1", f"WARC-Type: {'response' if first_id is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {target}", "Content-Type: application/http; msgtype=response",
            f"WARC-Payload-Digest: sha1:{_digest(payload)}", f"WARC-Block-Digest: sha1:{_digest(block)}"]
    if first_id is not None:
        head += [f"WARC-Refers-To: <urn:page:{first_id}>", f"WARC-Profile: {_PROFILE}"]
    whole = "\r\n".join([*head, f"Content-Length: {len(block)}"]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    return member.compress(whole) + member.flush()


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)


def write_archives(pages: DataFrame, folder: str, revisit_from: int = REVISIT_FROM_BYTES) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as archives in a shared folder; returns ``path`` and ``records``.

    Every attempt at a task writes files of its own, and only those of the attempts that finished are returned.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha1("payload"))
    copied = (rows.where(F.length("payload") >= revisit_from).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n"))
    marked = rows.join(copied, "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("first_id") != F.col("page_id"), F.col("first_id")).alias("first_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, done, size = None, "", 0, 0
        finished = []
        for batch in batches:
            for page, url, payload, first in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "first_id"))):
                if out is None:
                    system, place = _open(folder)
                    system.create_dir(place, recursive=True)
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out, path, done, size = system.open_output_stream(posixpath.join(place, name), compression=None), posixpath.join(folder, name), 0, 0
                member = _record(page.as_py(), url.as_py(), payload.as_py(), first.as_py())
                out.write(member)
                done, size = done + 1, size + len(member)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    finished.append((path, done))
                    out = None
        if out is not None:
            out.close()
            finished.append((path, done))
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in finished], pa.string()), pa.array([n for _, n in finished], pa.int64())], names=["path", "records"])

    return settle(marked.mapInArrow(run, "path string, records long"))


class _Member:
    """Bytes of one gzip member after the other, inflated as they are asked for."""

    def __init__(self, source: BinaryIO):
        self.source, self.rest = source, b""

    def begin(self) -> bool:
        """Step to the next member; false at the end of the file."""
        self.rest = self.rest or self.source.read(_READ_BYTES)
        self.inflate, self.ready = zlib.decompressobj(31), bytearray()
        return bool(self.rest)

    def _more(self) -> bool:
        if self.inflate.eof:
            return False
        data = self.rest or self.source.read(_READ_BYTES)
        if not data:
            raise ValueError("the archive ends inside a record")
        self.ready += self.inflate.decompress(data, _READ_BYTES)
        self.rest = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
        return True

    def until(self, mark: bytes) -> bytes:
        while (at := self.ready.find(mark)) < 0:
            if not self._more():
                raise ValueError("a record has no end of header")
        return self._take(at + len(mark))

    def exactly(self, n: int) -> bytes:
        while len(self.ready) < n:
            if not self._more():
                raise ValueError("a record is shorter than its content length")
        return self._take(n)

    def _take(self, n: int) -> bytes:
        data = bytes(self.ready[:n])
        del self.ready[:n]
        return data

    def finish(self) -> None:
        while self._more():
            pass
        if self.ready != b"\r\n\r\n":
            raise ValueError("a record does not end where its content length says")


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines if x)}


def read_records(source: BinaryIO) -> Iterator[dict]:
    """Records of one archive in order, each verified against its digests."""
    member = _Member(source)
    while member.begin():
        head = _fields(member.until(b"\r\n\r\n"))
        block = member.exactly(int(head["content-length"]))
        member.finish()
        http, _, payload = block.partition(b"\r\n\r\n")
        revisit = head["warc-type"] == "revisit"
        stated = head["warc-payload-digest"].removeprefix("sha1:")
        if _digest(block) != head["warc-block-digest"].removeprefix("sha1:") or not revisit and _digest(payload) != stated:
            raise ValueError(f"digest mismatch in {head['warc-record-id']}")
        number = lambda name: int(head[name].strip("<>").rpartition(":")[2]) if name in head else None
        yield {"page_id": number("warc-record-id"), "url": head["warc-target-uri"], "record_type": head["warc-type"],
               "payload": None if revisit else payload, "payload_bytes": int(_fields(http)["content-length"]),
               "payload_digest": stated, "refers_to": number("warc-refers-to")}


_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives that the column ``path`` names. A revisit has no payload of its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p.as_py() for batch in batches for p in batch.column("path")):
            system, place = _open(path)
            with system.open_input_stream(place, compression=None) as source:
                held, size = [], 0
                for record in read_records(source):
                    held.append(record)
                    size += len(record["payload"] or b"")
                    if size > 8 << 20 or len(held) >= 5000:
                        yield pa.RecordBatch.from_pylist(held, _RECORD)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, _RECORD)

    # The explicit number keeps adaptive execution from putting all the short paths, and so all files, into one task.
    return archives.select("path").repartition(max(archives.count(), 1), "path").mapInArrow(
        run, "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long")


def archive_folder(pages: DataFrame) -> str:
    """A new folder for archives under the shared checkpoint folder."""
    return posixpath.join(checkpoint_dir(pages.sparkSession), f"warc-{uuid.uuid4().hex}")
