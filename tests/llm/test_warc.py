"""WARC archives: round trips, revisits and damaged archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
from pathlib import Path

import pytest

from climaframe.llm.warc import format_record, read_archive, read_archives, record_key, write_archives

SCHEMA = "page_id long, url string, html string, payload string"


def digest(text: str | None) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def archive_files(folder: str) -> list[Path]:
    return sorted(p for p in Path(folder).rglob("part-*"))


@pytest.fixture
def pages() -> list[tuple]:
    long = "ß<p>" * 3_000_000  # a record of over 16 MiB
    return [(5, "http://a.example/", "<p>same</p>", "extra"), (3, "http://b.example/x y\n", "<p>same</p>", None),
            (9, None, "<p>same</p>", None), (1, "http://c.example/", None, None), (2, "http://d.example/", "", None),
            (4, "http://e.example/", "HTTP/1.1 404\r\n\r\nodd\r\n\r\n", None), (6, "http://f.example/", long, None),
            (None, "http://g.example/", "<p>same</p>", None)]


@pytest.mark.parametrize("revisit_bytes", [0, 5])
def test_round_trip(spark, scratch, pages, revisit_bytes):
    write_archives(spark.createDataFrame(pages, SCHEMA), f"{scratch}/w", revisit_bytes=revisit_bytes, archive_bytes=500)
    got = read_archives(spark, f"{scratch}/w").withColumn("key", record_key("record_id").cast("long")).collect()
    first = {digest("<p>same</p>"): 3} | ({digest(""): 1} if not revisit_bytes else {})
    expected = {key: (len((html or "").encode()), digest(html),
                      None if key is None or first.get(digest(html), key) == key else first[digest(html)])
                for key, _, html, _ in pages}
    assert len(got) == len(pages) and not any(r.fault for r in got)
    assert {r.key: (r.payload_bytes, r.payload_digest, r.refers_to and int(r.refers_to[12:-1])) for r in got} == expected
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in got)
    assert {r.key: r.target_uri for r in got}[3] == "http://b.example/x%20y%0A"


def test_archives_are_plain_gzip_with_a_member_for_each_record(spark, scratch, pages):
    write_archives(spark.createDataFrame(pages[:6], SCHEMA).coalesce(1), f"{scratch}/w")
    file, = archive_files(f"{scratch}/w")
    assert gzip.decompress(file.read_bytes()).count(b"WARC/1.1\r\n") == 6
    assert file.read_bytes().count(b"\x1f\x8b\x08") == 6


def test_faults_are_named():
    sha1 = hashlib.sha1(b"page").digest()
    good = format_record(1, "http://a.example/", b"page", 4, sha1, None, "2024-01-01T00:00:00Z")
    records = [good, good.replace(b"page", b"pale"), good.replace(b"200 OK", b"404 NO"), good[:-6] + b"\r\n\r\n", good]
    data = b"".join(map(gzip.compress, records))
    assert [r[-1] for r in read_archive(data)] == [None, "payload digest", "block digest", "length", None]
    assert [r[-1] for r in read_archive(data[:-30])] == [None, "payload digest", "block digest", "length", "gzip"]


def test_no_pages(spark, scratch):
    write_archives(spark.createDataFrame([], SCHEMA), f"{scratch}/w")
    assert read_archives(spark, f"{scratch}/w").collect() == []
