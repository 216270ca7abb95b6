"""Crawls delivered as compressed web archive (WARC) files, read as stored fetches.

Each record of such a file is compressed on its own, so a file can be read
from any record on: it is cut into ranges of bytes, and a task reads the
records that begin in its range.
"""

from __future__ import annotations

import datetime
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.session import ship_package

RECORD = b"WARC/"
MEMBER = b"\x1f\x8b\x08"  # how a compressed record begins
CHUNK = 1 << 16
BATCH_ROWS, BATCH_CHARS = 256, 1 << 24
FIELDS = [("page_id", pa.int64()), ("url", pa.string()), ("at", pa.int64()), ("http_status", pa.int32()), ("content_type", pa.string()), ("html", pa.string())]


def first_member(file, start: int, end: int) -> int | None:
    """Where the first compressed record from ``start`` on begins, if it does before ``end``."""
    at = start
    while at < end:
        file.seek(at)
        data = file.read(CHUNK)
        found = data.find(MEMBER)
        if found < 0:
            if len(data) < CHUNK:
                return None
            at += CHUNK - len(MEMBER) + 1
            continue
        at += found
        file.seek(at)
        try:
            if at < end and zlib.decompressobj(31).decompress(file.read(CHUNK), len(RECORD)) == RECORD:
                return at
        except zlib.error:
            pass  # these bytes only look like a beginning
        at += 1
    return None


def members(file, start: int, end: int) -> Iterator[bytes]:
    """The records that begin from ``start`` to before ``end``; damaged ones are left out."""
    at = first_member(file, start, end)
    while at is not None and at < end:
        file.seek(at)
        data = b""
        try:
            while at < end and (data := data or file.read(CHUNK)):
                unpack, parts, size = zlib.decompressobj(31), [], 0
                while not unpack.eof and (data := data or file.read(CHUNK)):
                    size += len(data)
                    parts.append(unpack.decompress(data))
                    data = unpack.unused_data
                if not unpack.eof:
                    return  # the file ends inside a record
                yield b"".join(parts)
                at += size - len(data)
            return
        except zlib.error:
            at = first_member(file, at + 1, end)


def headers(lines: list[bytes]) -> dict[str, str]:
    """Header lines by lower-case name; of a repeated one the first counts."""
    pairs = [line.partition(b":") for line in reversed(lines)]
    return {name.strip().lower().decode("utf-8", "replace"): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def micros(text: str) -> int | None:
    """An ISO 8601 moment as microseconds since 1970; None if it is none."""
    try:
        moment = datetime.datetime.fromisoformat(text)
    except ValueError:
        return None
    moment = moment if moment.tzinfo else moment.replace(tzinfo=datetime.timezone.utc)
    return (moment - datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)) // datetime.timedelta(microseconds=1)


def responses(data: bytes) -> Iterator[tuple]:
    """The fetch of every HTTP response among the records in ``data``, in the order of ``FIELDS``."""
    at = 0
    while data.startswith(RECORD, at):
        head_end = data.find(b"\r\n\r\n", at)
        if head_end < 0:
            return
        head = headers(data[at:head_end].split(b"\r\n")[1:])
        length = head.get("content-length", "")
        if not length.isdecimal() or len(length) > 18:
            return
        block = data[head_end + 4 : head_end + 4 + int(length)]
        at = head_end + 4 + int(length) + 4
        status = re.match(rb"HTTP/[0-9.]+ ([0-9]{3})\b", block)
        if head.get("warc-type") != "response" or not status:
            continue
        http_head, _, body = block.partition(b"\r\n\r\n")
        number = re.search(r"([0-9]{1,18})>?$", head.get("warc-record-id", ""))
        kind = headers(http_head.split(b"\r\n")[1:]).get("content-type")
        url = head.get("warc-target-uri", "").removeprefix("<").removesuffix(">")
        yield int(number[1]) if number else None, url, micros(head.get("warc-date", "")), int(status[1]), kind or None, body.decode("utf-8", "replace")


def read_web_archives(spark: SparkSession, path: str, range_bytes: int = 64 << 20) -> DataFrame:
    """Every HTTP response in the WARC files at ``path`` (a file, folder or pattern) as a stored fetch.

    ``page_id`` is the number that the record's id ends with, NULL if it has
    none.  Other records, such as requests, give no row; bodies are read as
    UTF-8.  Every task reads at most ``range_bytes`` of a file.
    """
    ship_package(spark)
    schema = pa.schema(FIELDS)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path).select("path", "length").where("length > 0")
    ranges = files.select("path", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))).alias("start"))

    def run(batches):
        rows, chars = [], 0
        for batch in batches:
            for name, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                system, inner = pa.fs.FileSystem.from_uri(name)
                with system.open_input_file(inner) as file:
                    for record in members(file, start, start + range_bytes):
                        for row in responses(record):
                            rows.append(row)
                            chars += len(row[-1])
                            if len(rows) >= BATCH_ROWS or chars >= BATCH_CHARS:
                                yield columns(rows)
                                rows, chars = [], 0
        if rows:
            yield columns(rows)

    def columns(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    spread = ranges.repartition(max(1, ranges.count()), "path", "start")
    found = spread.mapInArrow(run, "page_id long, url string, at long, http_status int, content_type string, html string")
    return found.select("page_id", "url", F.timestamp_micros("at").alias("fetched_at"), "http_status", "content_type", "html")
