"""WARC archives as a Spark data source: ``spark.read.format("warc")`` and ``df.write.format("warc")``.

Each record is its own gzip member, as in other ``.warc.gz`` files, and names its compressed
length in the member's extra field. A reader parses a record's headers first. If a filter
on the headers, or the option ``payload=false``, makes the rest unwanted, it jumps to the
next record without decompressing the payload.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, EqualNullSafe, EqualTo, Filter, In,
                                    InputPartition, IsNotNull, IsNull, WriterCommitMessage)

from salesledger.llm.storage import in_small_batches

SCHEMA = ("record_type string, record_id string, target_uri string, date string, payload_digest string, "
          "payload_length long, refers_to string, payload binary")
# Where each column but the payload and its length comes from.
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri", "date": "warc-date",
           "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
COLUMNS = ("record_type", "record_id", "target_uri", "date", "payload_digest", "payload_length", "refers_to")
_HEAD = 4096  # bytes read first; they nearly always hold all headers


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _member(data: bytes) -> bytes:
    """A gzip member with its compressed and plain length in the extra field ``sl``."""
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    total = 10 + 2 + 12 + len(body) + 8
    extra = b"sl" + struct.pack("<HII", 8, total & 0xFFFFFFFF, len(data) & 0xFFFFFFFF)
    return (b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", len(extra)) + extra + body
            + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF))


def record_bytes(row) -> bytes:
    """One record. A revisit keeps the HTTP headers, with the payload's full length, and no payload."""
    payload = bytes(row["payload"] or b"")
    length = len(payload) if row["payload_length"] is None else row["payload_length"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = http + (payload if row["record_type"] == "response" else b"")
    named = {"WARC-Type": row["record_type"], "WARC-Record-ID": row["record_id"], "WARC-Target-URI": row["target_uri"],
             "WARC-Date": row["date"], "WARC-Payload-Digest": row["payload_digest"] and f"sha1:{row['payload_digest']}",
             "WARC-Refers-To": row["refers_to"]}
    if row["record_type"] == "revisit":
        named["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    clean = lambda v: "".join(" " if c in "\r\n" else c for c in str(v))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {clean(v)}\r\n" for k, v in named.items() if v is not None)
    head += f"Content-Type: application/http; msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


@dataclass
class _Files(InputPartition):
    """Archives that one task reads."""

    paths: tuple[str, ...]


@dataclass
class _Written(WriterCommitMessage):
    path: str


def _place(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path on it; a plain path is local."""
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def _parsed(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:] if x)}


def _whole(stream, start: int, size: int) -> tuple[bytes, int]:
    """A member's content and compressed length; ``size`` is 0 where the member does not tell."""
    stream.seek(start)
    if size:
        return zlib.decompress(stream.read(size), 31), size
    unpack, parts, used = zlib.decompressobj(31), [], 0
    while not unpack.eof and (raw := stream.read(1 << 16)):
        parts.append(unpack.decompress(raw))
        used += len(raw)
    return b"".join(parts), used - len(unpack.unused_data)


def _records(stream, wanted, with_payload: bool) -> Iterator[tuple]:
    """Rows of one archive; ``wanted`` judges a row by its headers alone."""
    start = 0
    while True:
        stream.seek(start)
        raw = stream.read(_HEAD)
        if not raw:
            return
        size = struct.unpack("<I", raw[16:20])[0] if raw[3] & 4 and raw[12:14] == b"sl" else 0
        data, whole = zlib.decompressobj(31).decompress(raw, _HEAD), False
        while True:
            block_at = data.find(b"\r\n\r\n") + 4
            head = _parsed(data[: block_at - 4]) if block_at > 3 else {}
            http = "application/http" in head.get("content-type", "")
            body_at = data.find(b"\r\n\r\n", block_at) + 4 if http else block_at
            if whole or block_at > 3 and body_at > 3:
                break
            (data, size), whole = _whole(stream, start, size), True
        stored = int(head.get("content-length", 0)) - (body_at - block_at)
        row = {c: head.get(h) for c, h in HEADERS.items()}
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].rpartition(":")[2]
        row["payload_length"] = int(_parsed(data[block_at:body_at]).get("content-length", stored)) if http else stored
        keep = wanted(row)
        if not whole and (keep and with_payload or not size):
            data, size = _whole(stream, start, size)
        if keep:
            yield (*(row[c] for c in COLUMNS), data[body_at : body_at + stored] if with_payload else None)
        start += size


def _judge(filters: list[Filter]):
    def wanted(row: dict) -> bool:
        for f in filters:
            value = row[f.attribute[0]]
            if isinstance(f, IsNull) and value is not None or isinstance(f, IsNotNull) and value is None:
                return False
            if isinstance(f, (EqualTo, EqualNullSafe)) and value != f.value or isinstance(f, In) and value not in f.value:
                return False
        return True

    return wanted


class _Reader(DataSourceReader):
    def __init__(self, options: dict):
        self.path, self.with_payload = options["path"], options.get("payload", "true").lower() == "true"
        self.bytes_a_task = int(options.get("maxpartitionbytes", 128 << 20))
        self.filters: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Takes equality, membership and null tests of header columns; Spark applies the rest."""
        for f in filters:
            known = isinstance(f, (EqualTo, EqualNullSafe, In, IsNull, IsNotNull)) and f.attribute[0] in {*HEADERS, "payload_length"}
            if known:
                self.filters.append(f)
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        store, path = _place(self.path)
        found = store.get_file_info(path)
        files = [found] if found.is_file else store.get_file_info(fs.FileSelector(path, recursive=True))
        files = sorted((f for f in files if f.is_file and f.base_name[0] not in "._"), key=lambda f: f.path)
        groups, room = [], 0
        for f in files:
            if room < f.size or not groups:
                groups.append([])
                room = self.bytes_a_task
            groups[-1].append(f.path)
            room -= f.size
        return [_Files(tuple(g)) for g in groups] or [_Files(())]

    def read(self, partition: _Files) -> Iterator[tuple]:
        store, _ = _place(self.path)
        for path in partition.paths:
            with store.open_input_file(path) as stream:
                yield from _records(stream, _judge(self.filters), self.with_payload)


class _Writer(DataSourceWriter):
    def __init__(self, path: str):
        self.path = path

    def write(self, rows) -> _Written:
        store, path = _place(self.path)
        store.create_dir(path, recursive=True)
        name = f"{path}/.{uuid.uuid4().hex}.warc.gz"  # hidden until the whole write succeeds
        with store.open_output_stream(name, compression=None) as out:
            for row in rows:
                out.write(_member(record_bytes(row)))
        return _Written(name)

    def commit(self, messages: list[_Written | None]) -> None:
        store, _ = _place(self.path)
        for m in messages:
            if m:
                folder, _, name = m.path.rpartition("/")
                store.move(m.path, f"{folder}/{name[1:]}")

    def abort(self, messages: list[_Written | None]) -> None:
        store, _ = _place(self.path)
        for m in messages:
            if m:
                store.delete_file(m.path)


class WarcSource(DataSource):
    """Options: ``path``, ``payload`` (false: headers only), ``maxpartitionbytes`` (archive bytes a task)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> _Reader:
        return _Reader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> _Writer:
        return _Writer(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to the session, with filters handed to the reader."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def record_id(page_id: Column) -> Column:
    """A record's URI, from which the page's number can be read back."""
    digits = F.lpad(F.lower(F.hex(page_id)), 32, "0")
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def page_number(uri: Column) -> Column:
    return F.conv(F.regexp_replace(F.substring(uri, 11, 36), "-", ""), 16, -10).cast("long")


def page_records(pages: DataFrame, least_bytes: int = 0, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """A record for each row of ``pages`` (page_id, url, html; null html is empty).

    Of pages with equal payloads of at least ``least_bytes`` bytes the one with the largest
    ``page_id`` is the response and the others revisit it. Rows without a ``page_id`` get
    responses without an id. ``date`` is the capture time written on every record.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url"), F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    first = rows.where(F.octet_length("payload") >= least_bytes).groupBy("sha1").agg(F.max("page_id").alias("first")).withColumnRenamed("sha1", "_sha1")
    both = rows.join(first, F.col("sha1") == F.col("_sha1"), "left")
    again = F.coalesce(F.col("first") != F.col("page_id"), F.lit(False))
    return both.select(
        F.when(again, "revisit").otherwise("response").alias("record_type"), record_id(F.col("page_id")).alias("record_id"),
        F.col("url").alias("target_uri"), F.lit(date).alias("date"), _base32(F.col("sha1")).alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_length"),
        F.when(again, record_id(F.col("first"))).alias("refers_to"), F.when(~again, F.col("payload")).alias("payload"))


def _base32(hexadecimal: Column) -> Column:
    """Base32 of 20 bytes given as 40 hex digits: each ten digits make eight letters of five bits."""
    def letter(i: Column) -> Column:
        group = F.conv(F.substring(hexadecimal, F.floor(i / 8).cast("int") * 10 + 1, F.lit(10)), 16, 10).cast("long")
        value = F.floor(group / F.pow(F.lit(2.0), 35 - 5 * (i % 8))) % 32
        return F.substring(F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"), value.cast("int") + 1, F.lit(1))

    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(31)), letter), "")


def archive_report(pages: DataFrame, path: str, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to archives under ``path`` and list the records read back from there.

    A response's length and digest are those of the payload in the archive. A revisit has no
    payload, so its headers tell them.
    """
    spark = pages.sparkSession
    register(spark)
    page_records(pages, least_bytes).write.format("warc").mode("append").save(path)
    responses = in_small_batches(spark.read.format("warc").load(path)).where("record_type = 'response'").withColumns(
        {"payload_length": F.octet_length("payload").cast("long"), "payload_digest": _base32(F.sha1("payload"))})
    revisits = spark.read.format("warc").option("payload", "false").load(path).where("record_type = 'revisit'")
    return responses.unionByName(revisits).select(
        page_number(F.col("record_id")).alias("page_id"), F.col("payload_length").alias("payload_bytes"), "payload_digest",
        "record_type", page_number(F.col("refers_to")).alias("refers_to"))
