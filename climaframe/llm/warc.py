"""WARC archives of web pages: one gzip member a record, repeated payloads stored once."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climaframe.llm.common import join_groups, stage
from climaframe.session import scratch_path
from climaframe.sources.panels import read_input

GZIP = 31  # zlib's window bits for gzip members
CHUNK = 1 << 16
ARCHIVE_BYTES = 32 << 20
END = b"\r\n\r\n"
EMPTY_MEMBER = zlib.compressobj(wbits=GZIP).flush()
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, payload_bytes bigint, "
                 "payload_digest string, refers_to string, fault string")


# ---------------------------------------------------------------------------
# Writing
# ---------------------------------------------------------------------------


def _base32_sha1(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _record_id(key: object) -> str:
    return f"<urn:record:{'' if key is None else key}>"


def format_record(key: object, url: str | None, payload: bytes | None, size: int, sha1: bytes, refers_to: object,
                  date: str) -> bytes:
    """One WARC record. A revisit has the HTTP header of its page but no payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block += payload or b""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(key),
        "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{_base32_sha1(sha1)}",
        "WARC-Block-Digest": f"sha1:{_base32_sha1(hashlib.sha1(block).digest())}",
        "WARC-Refers-To": None if refers_to is None else _record_id(refers_to),
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + END


def _member(record: bytes) -> bytes:
    """A gzip member without its last byte, which is zero and which Spark's text writer puts back.

    That byte belongs to the record's size. From 16 MiB on it is not zero; an empty member
    then follows, which ends in one.
    """
    packer = zlib.compressobj(wbits=GZIP)
    data = packer.compress(record) + packer.flush()
    return (data + EMPTY_MEMBER if data[-1] else data)[:-1]


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   revisit_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES, date: str | None = None) -> None:
    """Write one record for each page into gzipped WARC archives under ``folder``.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one with the smallest
    key is a response and the others are revisits that refer to it. A null payload is an
    empty one; a page without a key is always a response; of repeated keys, each row gets
    its record. Control characters and spaces in urls are percent-encoded.

    Payloads are grouped by their digest; only digests, sizes and keys are shuffled, unless
    the list of repeated digests outgrows Spark's broadcast threshold. Archives hold some ``archive_bytes``
    compressed bytes each. Spark's own writer stores them, so any file system will do and a
    task that runs again leaves no second copy.
    """
    content = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), content.alias("payload"),
                        F.octet_length(content).cast("long").alias("size"), F.sha1(content).alias("digest"))
    groups = stage(rows.where(F.col("size") >= revisit_bytes).groupBy("digest")
                   .agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1"), "warc-payloads")
    linked = join_groups(rows, groups, "digest", "n", "key")
    refers_to = F.when(F.col("key") != F.col("first"), F.col("first"))
    stored_at = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, archive, filled = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            names, members = [], []
            for row in zip(*batch.columns):
                number, target, body, size, sha1, first = (value.as_py() for value in row)
                members.append(_member(format_record(number, target, body, size, bytes.fromhex(sha1), first, stored_at)))
                names.append(f"{task:06d}-{archive:04d}")
                filled += len(members[-1])
                if filled >= archive_bytes:
                    archive, filled = archive + 1, 0
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary()), pa.array(names, pa.string())],
                                             ["member", "archive"])

    parts = (linked.select("key", "url", F.when(refers_to.isNull(), F.col("payload")).alias("payload"), "size", "digest",
                           refers_to.alias("refers_to"))
             .mapInArrow(pack, "member binary, archive string"))
    (parts.select(F.col("member").cast("string"), "archive")
     .write.partitionBy("archive").option("lineSep", "\0").text(folder))


# ---------------------------------------------------------------------------
# Reading
# ---------------------------------------------------------------------------


class Member:
    """Reads one gzip member of ``data`` from ``at`` on, inflating no more than it is asked for."""

    def __init__(self, data: memoryview, at: int):
        self.data, self.at, self.inflate, self.ready = data, at, zlib.decompressobj(GZIP), b""

    def _more(self) -> bool:
        """Inflate the next chunk; false at the member's end."""
        while not self.inflate.eof:
            fresh = self.inflate.unconsumed_tail
            if not fresh:
                fresh = self.data[self.at:self.at + CHUNK]
                self.at += len(fresh)
            out = self.inflate.decompress(fresh, CHUNK)
            if self.inflate.eof:
                self.at -= len(self.inflate.unused_data)
            if out:
                self.ready += out
                return True
            if not len(fresh):
                raise zlib.error("the archive ends within a record")
        return False

    def until(self, mark: bytes) -> bytes:
        """Everything up to and with ``mark``, or all that is left if it does not come."""
        while mark not in self.ready and self._more():
            pass
        end = self.ready.find(mark)
        end = len(self.ready) if end < 0 else end + len(mark)
        taken, self.ready = self.ready[:end], self.ready[end:]
        return taken

    def take(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes in chunks; fewer if the member ends."""
        while size > 0 and (self.ready or self._more()):
            taken, self.ready = self.ready[:size], self.ready[size:]
            size -= len(taken)
            yield taken


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines if line)}


def _read_record(member: Member, head: bytes) -> tuple:
    """Read a record's block by its declared length and check it against its digests."""
    fields = _fields(head)
    left = length = int(fields.get("content-length", 0))
    whole, payload, size, http = hashlib.sha1(), hashlib.sha1(), 0, {}
    if fields.get("content-type", "").startswith("application/http"):
        header = member.until(END)[:length]
        http, left = _fields(header), length - len(header)
        whole.update(header)
    for chunk in member.take(left):
        whole.update(chunk)
        payload.update(chunk)
        size += len(chunk)
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    revisit = fields.get("warc-type") == "revisit"
    digest = stated if revisit else _base32_sha1(payload.digest())
    fault = None
    if size != left or member.until(END) != END or member.until(END):
        fault = "length"
    elif stated and digest != stated:
        fault = "payload digest"
    elif fields.get("warc-block-digest", "") not in ("", f"sha1:{_base32_sha1(whole.digest())}"):
        fault = "block digest"
    return (fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"),
            int(http.get("content-length", size)) if revisit else size, digest, fields.get("warc-refers-to"), fault)


def read_archive(data: bytes | memoryview) -> Iterator[tuple]:
    """Every record of one archive in order, as in ``RECORD_SCHEMA``.

    ``fault`` names what does not fit: length, payload digest or block digest. Where the
    compression itself is broken, one row with the fault ``gzip`` ends the archive.
    """
    data, at = memoryview(data), 0
    while at < len(data):
        member = Member(data, at)
        try:
            if head := member.until(END):
                yield _read_record(member, head)
            while member.until(END):
                pass
        except zlib.error:
            yield (None,) * 6 + ("gzip",)
            return
        at = member.at


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives under ``folder``; see ``RECORD_SCHEMA`` and ``read_archive``.

    Sizes and digests of responses are those of the payloads read; a revisit states those of
    the page that it repeats. Each archive is read in order by one task, in small chunks.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(schema.names, record)) for record in read_archive(content.as_buffer())], schema)

    schema = pa.schema([(name, pa.int64() if kind == "bigint" else pa.string())
                        for name, kind in (field.split() for field in RECORD_SCHEMA.split(", "))])
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(read, RECORD_SCHEMA)


def record_key(record_id: str) -> Column:
    """The key that ``write_archives`` put in a record id, as text; null if it had none."""
    return F.nullif(F.regexp_extract(record_id, "^<urn:record:(.*)>$", 1), F.lit(""))


def page_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all stored pages, then read every record back from the archives."""
    folder = scratch_path(spark, "archives")
    write_archives(read_input(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder).select(
        record_key("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        record_key("refers_to").cast("long").alias("refers_to"), "target_uri", "fault")
