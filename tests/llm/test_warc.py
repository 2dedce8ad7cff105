"""Archives written and read back, and what a scan leaves out."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from pathlib import Path

import pytest

from logflow.llm import warc

LONG = "ü" * 700
PAGES = [(1, "http://a/\r\n x", LONG), (2, None, LONG), (3, "http://c", "short"), (4, "u", "short"),
         (5, "u", None), (6, "http://" + "y" * 9000, "\r\n\r\n" * 400), (-9, "u", LONG)]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("archives"))
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc.write_archives(warc.archive_records(pages, "page_id", "url", "html"), path)
    return path


def test_round_trip_stores_copies_once(spark, archives):
    numbered = warc.read_archives(spark, archives).withColumns(
        {name: warc.page_number(name) for name in ("record_id", "refers_to")})
    got = {row.record_id: row for row in numbered.collect()}
    assert len(got) == len(PAGES)
    for id_, _, html in PAGES:
        payload, row = (html or "").encode(), got[id_]
        copy = html == LONG and id_ != 2
        assert (row.record_type, row.refers_to) == (("revisit", 2) if copy else ("response", None))
        assert row.payload_digest == hashlib.sha1(payload).hexdigest()
        assert row.payload_length == len(payload)
        assert row.payload == (None if copy else payload)


def test_filters_on_headers_reach_the_reader(spark, archives):
    revisits = warc.read_archives(spark, archives, payloads=False).where("record_type = 'revisit'")
    assert sorted(row.record_id for row in revisits.collect()) == ["urn:x-page:-9", "urn:x-page:1"]
    tests = warc._Reader(archives, True)
    kept = list(tests.pushFilters([warc.EqualTo(("record_type",), "revisit"),
                                   warc.EqualTo(("payload_length",), 5)]))
    assert [test.attribute for test in kept] == [("payload_length",)]


def test_files_are_plain_gzip_with_warc_records(archives):
    text = b"".join(gzip.decompress(path.read_bytes()) for path in Path(archives).glob("*.gz"))
    assert text.count(b"WARC/1.1\r\nWARC-Type: ") == len(PAGES)


def _foreign(kind: str, block: bytes, content: str, **fields: str) -> bytes:
    """A record as other programs write it."""
    named = "".join(f"{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items())
    return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{uuid.uuid4()}>\r\n{named}"
            f"Content-Type: {content}\r\nContent-Length: {len(block)}\r\n\r\n").encode() \
        + block + b"\r\n\r\n"


# Made-up records: a description, a request without a body, two pages, and a note.
PAGE = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + b"<p>\r\n\r\n" * 9000
RECORDS = [
    _foreign("warcinfo", b"software: x\r\n", "application/warc-fields"),
    _foreign("request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", "application/http; msgtype=request"),
    _foreign("response", PAGE, "application/http; msgtype=response", WARC_Target_URI="http://a/",
             warc_payload_digest="sha1:" + base64.b32encode(hashlib.sha1(b"x").digest()).decode()),
    _foreign("response", b"HTTP/1.1 204 No Content", "application/http", WARC_Target_URI="http://b/"),
    _foreign("metadata", b"note", "text/plain")]


@pytest.mark.parametrize("name, pack", [
    ("a.warc", b"".join), ("b.warc.gz", lambda records: b"".join(map(gzip.compress, records))),
    ("c.warc.gz", lambda records: gzip.compress(b"".join(records)))])
def test_archives_of_other_programs_are_read(spark, tmp_path, name, pack):
    (tmp_path / name).write_bytes(pack(RECORDS))
    rows = warc.read_archives(spark, str(tmp_path)).collect()
    assert [row.record_type for row in rows] == ["warcinfo", "request", "response", "response", "metadata"]
    assert all(row.record_id.startswith("urn:uuid:") for row in rows)
    assert [bytes(row.payload) for row in rows] == [
        b"software: x\r\n", b"", PAGE.split(b"\r\n\r\n", 1)[1], b"", b"note"]
    assert [row.payload_length for row in rows] == [len(row.payload) for row in rows]
    assert rows[2].payload_digest == hashlib.sha1(b"x").hexdigest()
    pages = warc.read_archives(spark, str(tmp_path), payloads=False).where("record_type = 'response'")
    assert [row.target_uri for row in pages.collect()] == ["http://a/", "http://b/"]


@pytest.mark.parametrize("name, pack", [("a.warc", bytes), ("b.warc.gz", gzip.compress)])
def test_damaged_archives_raise_an_error(tmp_path, name, pack):
    whole = pack(b"".join(RECORDS))
    for damaged in (whole[:-40], whole[:60], whole[:len(whole) // 2] + whole[len(whole) // 2 + 9:]):
        with pytest.raises((warc.DamagedArchive, zlib.error)):
            list(warc.read_records(io.BytesIO(damaged), name, lambda row: True, True))
