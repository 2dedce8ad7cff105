"""WARC archives as a Spark data source, with repeated payloads stored once.

Reads ``.warc`` and ``.warc.gz`` files of any origin, each file in one task. A scan parses a record's
headers first, tests the pushed-down predicates on them and skips payloads that nobody wants.

Tasks write ``.warc.gz`` files, one gzip member per record. A member's header carries its own length
(a gzip extra field that other readers ignore), so that a scan seeks past payloads without
inflating them.
"""

from __future__ import annotations

import base64
import json
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

SCHEMA = ("record_id string, record_type string, target_uri string, payload_digest string, "
          "payload_length long, refers_to string, payload binary")
MIN_REVISIT_BYTES = 1000
PAGE_ID = "urn:x-page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "_archives-"
_OWN_FILE = re.compile(r"[0-9a-f]{32}\.warc\.gz")
_READ_BYTES = 16 << 10
_HEADER_COLUMNS = ("record_id", "record_type", "target_uri", "payload_digest", "refers_to")
_FIXED = struct.Struct("<4sIBBHccHI")  # gzip header with one extra field of four bytes


def _member(record: bytes) -> bytes:
    """A gzip member that names its own length."""
    deflate = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = deflate.compress(record) + deflate.flush()
    length = _FIXED.size + len(body) + 8
    return (_FIXED.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 8, b"W", b"L", 4, length) + body
            + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF))


def _record(row: dict, date: str) -> bytes:
    """A response record, or a revisit record that keeps the HTTP headers alone."""
    revisit = row["record_type"] == "revisit"
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row['payload_length']}\r\n\r\n").encode()
    payload = b"" if revisit else row["payload"]
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    lines = ["WARC/1.1", f"WARC-Type: {row['record_type']}",
             f"WARC-Record-ID: <{row['record_id']}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(http) + len(payload)}"]
    if row["target_uri"] is not None:
        uri = quote(row["target_uri"], safe="!#$&'()*+,/:;=?@[]%~")
        lines.append(f"WARC-Target-URI: {uri}")
    if revisit:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}",
                  f"WARC-Refers-To: <{row['refers_to']}>"]
    return "\r\n".join([*lines, "", ""]).encode() + http + payload + b"\r\n\r\n"


class DamagedArchive(ValueError):
    """A file that ends within a record or breaks the format."""


class _Bytes:
    """The bytes of an archive in order, inflated where it is gzip."""

    def __init__(self, source, name: str):
        self._source, self._packed = source, name.endswith(".gz")
        self._ready, self._raw, self._inflate = b"", b"", None

    def _more(self) -> bool:
        """Make more bytes ready; false at the end of the file."""
        while True:
            self._raw = self._raw or self._source.read(_READ_BYTES)
            if not self._raw:
                if self._inflate:
                    raise DamagedArchive("the file ends within a gzip member")
                return False
            if not self._packed:
                self._ready, self._raw = self._ready + self._raw, b""
                return True
            self._inflate = self._inflate or zlib.decompressobj(31)
            self._ready += self._inflate.decompress(self._raw, _READ_BYTES)
            if self._inflate.eof:
                self._raw, self._inflate = self._inflate.unused_data, None
            else:
                self._raw = self._inflate.unconsumed_tail
            if self._ready:
                return True

    def member_end(self) -> int | None:
        """Where the next record's gzip member ends, if it says so."""
        if self._ready or self._inflate or not self._packed:
            return None
        at = self._source.tell() - len(self._raw)
        self._raw += self._source.read(max(0, _FIXED.size - len(self._raw)))
        if len(self._raw) < _FIXED.size:
            return None
        _, *_, first, second, size, length = fields = _FIXED.unpack_from(self._raw)
        own = fields[0] == b"\x1f\x8b\x08\x04" and (first, second, size) == (b"W", b"L", 4)
        return at + length if own else None

    def jump(self, end: int) -> None:
        self._source.seek(end)
        self._ready, self._raw, self._inflate = b"", b"", None

    def head(self, most: int | None = None) -> bytes:
        """Bytes up to a blank line, included; all ``most`` bytes if they hold none."""
        start = 0
        while (end := self._ready.find(b"\r\n\r\n", start)) < 0 and (
                most is None or len(self._ready) < most):
            start = max(0, len(self._ready) - 3)
            if not self._more():
                if self._ready.strip():
                    raise DamagedArchive("the file ends within a record's headers")
                return b""
        size = end + 4 if end >= 0 else len(self._ready)
        return b"".join(self.parts(size if most is None else min(size, most)))

    def parts(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes, in parts."""
        while size:
            if not self._ready and not self._more():
                raise DamagedArchive("the file ends within a record")
            part, self._ready = self._ready[:size], self._ready[size:]
            size -= len(part)
            yield part


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    lines = head.decode("utf-8", "replace").split("\r\n")
    named = (line.partition(":") for line in lines[1:])
    return {name.strip().lower(): value.strip() for name, _, value in named}


def _sha1(digest: str) -> str | None:
    """A SHA-1 payload digest as hexadecimal digits, from those or from base 32."""
    kind, _, value = digest.partition(":")
    if kind.lower() != "sha1":
        return None
    return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()


def read_records(source, name: str, wanted: Callable[[dict], bool],
                 payloads: bool) -> Iterator[tuple]:
    """The records of an open archive as rows of ``SCHEMA``. Payloads are what follows the HTTP
    headers, or the whole block of other records; revisit records have none."""
    data = _Bytes(source, name)
    while True:
        end = data.member_end()
        head = data.head().lstrip()
        if not head:
            return
        named = _fields(head)
        if not head.startswith(b"WARC/") or not named.get("content-length", "").isdigit():
            raise DamagedArchive(f"no record where one should start in {name}")
        left, length = int(named["content-length"]), None
        if named.get("content-type", "").startswith("application/http"):
            http = data.head(left)
            length, left = _fields(http).get("content-length", ""), left - len(http)
        revisit = named.get("warc-type") == "revisit"
        row = {"record_id": named.get("warc-record-id", "").strip("<>"),
               "record_type": named.get("warc-type"), "target_uri": named.get("warc-target-uri"),
               "payload_digest": _sha1(named.get("warc-payload-digest", "")),
               "payload_length": (int(length) if length and length.isdigit() else None)
               if revisit else left,
               "refers_to": named["warc-refers-to"].strip("<>") if "warc-refers-to" in named else None}
        keep = wanted(row)
        payload = b"".join(data.parts(left)) if keep and payloads and not revisit else None
        if payload is None and end is not None:
            data.jump(end)
        else:
            for _ in data.parts(left if payload is None else 0):
                pass
            if b"".join(data.parts(4)) != b"\r\n\r\n":
                raise DamagedArchive(f"a record of {name} is longer than it says")
        if keep:
            yield (*row.values(), payload)


@dataclass
class _Written(WriterCommitMessage):
    file: str


class _Writer(DataSourceArrowWriter):
    def __init__(self, path: str):
        self._path, self._date = path, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _Written:
        store, folder = FileSystem.from_uri(self._path)
        store.create_dir(folder)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in iterator:
                for start in range(0, batch.num_rows, 64):
                    for row in batch.slice(start, 64).to_pylist():
                        out.write(_member(_record(row, self._date)))
        return _Written(name)

    def commit(self, messages: list[_Written | None]) -> None:
        """List the finished files; those of failed or repeated tasks stay unlisted."""
        store, folder = FileSystem.from_uri(self._path)
        store.create_dir(folder)
        with store.open_output_stream(f"{folder}/{_MANIFEST}{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps([message.file for message in messages if message]).encode())


class _Reader(DataSourceReader):
    def __init__(self, path: str, payloads: bool):
        self._path, self._payloads = path, payloads
        self._tests: list[tuple[str, tuple]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take equality and IN tests on header columns; Spark applies the others."""
        for test in filters:
            if isinstance(test, (EqualTo, In)) and test.attribute[0] in _HEADER_COLUMNS:
                values = (test.value,) if isinstance(test, EqualTo) else tuple(test.value)
                self._tests.append((test.attribute[0], values))
            else:
                yield test

    def partitions(self) -> list[InputPartition]:
        """One for each archive. Of files written here, only those of finished jobs count."""
        store, folder = FileSystem.from_uri(self._path)
        files, finished = [], []
        for found in store.get_file_info(FileSelector(folder)):
            if found.base_name.startswith(_MANIFEST):
                with store.open_input_stream(found.path) as source:
                    finished += json.loads(source.read())
            elif found.base_name.endswith((".warc", ".warc.gz")):
                files.append(found.base_name)
        return [InputPartition(name) for name in files
                if name in finished or not _OWN_FILE.fullmatch(name)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        store, folder = FileSystem.from_uri(self._path)
        with store.open_input_file(f"{folder}/{partition.value}") as source:
            yield from read_records(source, partition.value, lambda row: all(
                row[column] in values for column, values in self._tests), self._payloads)


class WarcSource(DataSource):
    """Format ``warc``; options ``path`` and, for reads, ``payloads`` (true)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> _Reader:
        return _Reader(self.options["path"], self.options.get("payloads", "true") == "true")

    def writer(self, schema: StructType, overwrite: bool) -> _Writer:
        return _Writer(self.options["path"])


def archive_records(pages: DataFrame, id_column: str, url_column: str,
                    html_column: str) -> DataFrame:
    """The records of ``SCHEMA`` for pages, one each. Their ids are ``PAGE_ID`` and the page's.

    Of records with equal payloads of at least ``MIN_REVISIT_BYTES`` bytes, the one with the
    largest id is the response and the others revisit it. Null html is an empty payload; a
    null address is left out of the record. Rows that repeat the largest id are all
    responses. Ids are numbers and not null. An empty table gives no records.
    """
    pages = pages.select(pages[id_column].cast("long").alias("record_id"),
                         pages[url_column].cast("string").alias("target_uri"),
                         F.encode(F.coalesce(pages[html_column].cast("string"), F.lit("")),
                                  "UTF-8").alias("payload"))
    pages = pages.withColumns({"payload_digest": F.sha1("payload"),
                               "payload_length": F.length("payload").cast("long")})
    kept = (pages.where(F.col("payload_length") >= MIN_REVISIT_BYTES).groupBy("payload_digest")
            .agg(F.max("record_id").alias("kept"), F.count("*").alias("copies"))
            .where("copies > 1").drop("copies"))
    revisits = F.col("record_id") < F.col("kept")  # null, so false, where there is no copy
    return pages.join(kept, "payload_digest", "left").select(
        F.concat(F.lit(PAGE_ID), "record_id").alias("record_id"), F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        "target_uri", "payload_digest", "payload_length",
        F.when(revisits, F.concat(F.lit(PAGE_ID), "kept")).alias("refers_to"),
        F.when(revisits, None).otherwise(F.col("payload")).alias("payload"))


def write_archives(records: DataFrame, path: str) -> None:
    """Write records of ``SCHEMA`` below ``path``, a folder address that all executors reach.
    Archives already there stay, and are read along with the new ones."""
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").option("path", path).save()


def page_number(record_id: str) -> Column:
    """The page's id within a record's id; null for records of other origin."""
    return F.when(F.col(record_id).startswith(PAGE_ID),
                  F.substring(record_id, len(PAGE_ID) + 1, 20).try_cast("long"))


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records below ``path``. Filters on header columns are applied while headers are read;
    without ``payloads`` no payload is inflated. Switches on Spark's filter pushdown for
    Python data sources in this session, which the reader needs."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payloads", str(payloads).lower()).load(path)
