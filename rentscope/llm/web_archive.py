"""Web pages in WARC archives: a writer, and a reader that splits files at any byte.

Each record is a gzip member of its own. A task reads a range of bytes, looks
for the first bytes of a gzip member, and takes a find for a record only if
what it unpacks to begins like one. A record belongs to the range in which it
starts, and is read to its end wherever that lies.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.shared_files import new_folder, open_file, write_new
from rentscope.session import shared_dir
from rentscope.sources.tables import read_table

LEAST_REVISITED_BYTES = 100
RANGE_BYTES = 8 << 20
READ_BYTES = 1 << 14
GZIP = b"\x1f\x8b\x08"
VERSION = b"WARC/1.1\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "urn:page:"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def record(page: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    """A gzip member with the record of one page; ``first`` is the page that a revisit refers to."""
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<{RECORD}{'' if page is None else page}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "X-Payload-Length": len(payload),
    }
    if first is not None:
        fields |= {"WARC-Refers-To": f"<{RECORD}{first}>", "WARC-Profile": SAME_PAYLOAD}
    block = HTTP_HEAD + (payload if first is None else b"")
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": len(block)}).items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(VERSION + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def parsed(data: bytes) -> tuple[dict[str, str], bytes]:
    """The fields, in lower case, and the block of an unpacked record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    fields = {k.strip().lower(): v.strip() for k, _, v in pairs}
    return fields, rest[: int(fields["content-length"])]


def records_in_range(file, start: int, end: int) -> Iterator[bytes]:
    """Every unpacked record that starts at ``start`` or later and before ``end``."""
    at, data, base = start, b"", start
    while at < end:
        if at - base + len(GZIP) > len(data):
            base, data = at, file.read_at(max(READ_BYTES, min(RANGE_BYTES, end - at + READ_BYTES)), at)
        found = data.find(GZIP, at - base)
        if found < 0:
            if len(data) < len(GZIP) or base + len(data) - 2 <= at:
                return
            at = base + len(data) - 2
            continue
        at = base + found
        if at >= end:
            return
        whole, after = unpacked(file, data[found : found + READ_BYTES], at)
        if whole is None:
            at += 1
        else:
            yield whole
            at = after


def unpacked(file, data: bytes, at: int) -> tuple[bytes | None, int]:
    """The record whose member starts at ``at`` and where it ends; None if no record starts there."""
    member = zlib.decompressobj(31)
    try:
        begin = member.decompress(data, len(VERSION))
        if len(begin) == len(VERSION) and not begin.startswith(b"WARC/"):
            return None, at
        parts, read = [begin, member.decompress(member.unconsumed_tail)], at + len(data)
        while not member.eof:
            more = file.read_at(READ_BYTES, read)
            if not more:
                return None, at
            read += len(more)
            parts.append(member.decompress(more))
        whole = b"".join(parts)
        return (whole if whole.startswith(b"WARC/") else None), read - len(member.unused_data)
    except zlib.error:
        return None, at


def write_archives(pages: DataFrame) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``; a row per file: ``path``, ``bytes``.

    Of rows with equal payloads of at least 100 bytes, the one with the
    smallest ``page_id`` keeps the payload and the others refer to it. A null
    page is empty; rows without a ``page_id`` always keep their payload.
    """
    folder = new_folder(pages.sparkSession, "archive")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", html.alias("payload"), F.sha2(html, 256).alias("digest"))
    repeated = (
        pages.select("page_id", F.sha2(html, 256).alias("_digest"), F.length(html).alias("_bytes"))
        .where(F.col("_bytes") >= LEAST_REVISITED_BYTES)
        .groupBy("_digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("_n"))
        .where("_n > 1")
        .select("_digest", "first")
    )
    judged = rows.join(repeated, F.col("digest") == F.col("_digest"), "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("first")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (record(*row, date) for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        path, size = write_new(folder, ".warc.gz", members)
        yield pa.RecordBatch.from_pylist([{"path": path, "bytes": size}])

    return judged.mapInArrow(write, "path string, bytes long").checkpoint()


def read_archives(files: DataFrame) -> DataFrame:
    """The records of archive files given as ``path`` and ``bytes``: their fields and blocks."""
    ranges = files.where("bytes > 0").select(
        "path", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(RANGE_BYTES).cast("long"))).alias("start")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, start in zip(*(c.to_pylist() for c in batch.columns)):
                with open_file(path) as file:
                    for data in records_in_range(file, start, min(size, start + RANGE_BYTES)):
                        fields, block = parsed(data)
                        yield pa.RecordBatch.from_pylist([{"fields": list(fields.items()), "block": block}], ROWS)

    count = ranges.count()
    return ranges.repartition(max(1, count), "path", "start").mapInArrow(read, "fields map<string,string>, block binary")


ROWS = pa.schema([("fields", pa.map_(pa.string(), pa.string())), ("block", pa.binary())])


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all web pages to archives and report what the archives hold.

    A response's length and digest are those of the payload as read; a revisit
    carries those of the payload that it stands for.
    """
    shared_dir(spark)
    files = write_archives(read_table(spark, tables_dir, "pages"))
    fields = F.col("fields")
    whole = fields["warc-type"] == "response"
    payload = F.expr(f"substring(block, {len(HTTP_HEAD) + 1})")

    def page(name: str) -> Column:
        return F.nullif(F.regexp_extract(fields[name], f"{RECORD}(-?[0-9]+)", 1), F.lit("")).cast("long")

    return read_archives(files).select(
        page("warc-record-id").alias("page_id"),
        F.when(whole, F.length(payload)).otherwise(fields["x-payload-length"]).cast("long").alias("payload_bytes"),
        F.when(whole, F.sha2(payload, 256)).otherwise(F.substring_index(fields["warc-payload-digest"], ":", -1)).alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        page("warc-refers-to").alias("refers_to"),
    )
