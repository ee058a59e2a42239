"""Web archives (WARC) in which repeated payloads are stored once.

Of pages with equal payloads the one with the smallest id keeps its response record; the others
become revisit records that refer to it. Only headers are shuffled by payload digest.

Each record is a gzip member of its own, so a reader can start at any record. Archives are written by
Spark's text source, so they reach any store that Spark writes to and survive lost executors.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagemart.llm import word_arrays as wa
from voyagemart.session import reliable_checkpoint, scratch_path

RECORD_END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A gzip member ends with the length of its content in four bytes, lowest first. The last of them is
#: zero below this length, so the text source can write it as the separator after each row.
MEMBER_BYTES = 2**24
RECORDS = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32. Each five hexadecimal digits are four digits to base 32, which conv()
    writes with 0-9 and A-V."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _payloads(pages: DataFrame) -> DataFrame:
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    return pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload")).select("*", payload_digest(F.col("payload")).alias("digest"))


def revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Pages (page_id, digest) whose payload the page ``original`` holds. Payloads of fewer than
    ``min_bytes`` bytes are always stored, as a reference would not be shorter."""
    headers = reliable_checkpoint(_payloads(pages).where(F.length("payload") >= min_bytes).select("page_id", "digest"))
    originals = reliable_checkpoint(headers.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1"))
    return headers.join(originals, "digest").where("page_id <> original").select("page_id", "digest", "original").distinct()


def gzip_member(record: bytes) -> bytes:
    """The record as a gzip member without its last byte, a zero. A record of ``MEMBER_BYTES`` or more
    takes a second member for its last byte."""
    if len(record) < MEMBER_BYTES:
        return gzip.compress(record, 6, mtime=0)[:-1]
    return gzip.compress(record[:-1], 6, mtime=0) + gzip_member(record[-1:])


def _members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in wa.slices(batches, "record"):
        yield pa.record_batch([pa.array([gzip_member(x.as_py()) for x in batch.column("record")], pa.binary())], ["member"])


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, written_at: datetime | None = None) -> None:
    """Write one record for each page to new archive files under ``path``."""
    at = (written_at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    again = revisits(pages, min_bytes).select(F.col("page_id").alias("again_id"), F.col("digest").alias("again_digest"), "original")
    rows = _payloads(pages)
    rows = rows.join(again, (F.col("page_id") == F.col("again_id")) & (F.col("digest") == F.col("again_digest")), "left")
    first = F.col("original").isNull()
    size = F.length("payload")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit(RECORD_END))
    # A line break in an address would end its header.
    url = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\r\n]+", "%0A")
    # Record ids must be unique, also those of pages without an id.
    name = F.concat(F.lit("<urn:"), F.coalesce(F.concat(F.lit("page:"), "page_id"), F.concat(F.lit("uuid:"), F.uuid())), F.lit(">"))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(first, "response").otherwise("revisit"),
        F.lit("\r\nWARC-Record-ID: "), name, F.lit(f"\r\nWARC-Date: {at}\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(first, "").otherwise(F.concat(F.lit(f"\r\nWARC-Profile: {PROFILE}\r\nWARC-Refers-To: <urn:page:"), "original", F.lit(">"))),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(http) + F.when(first, size).otherwise(0), F.lit(RECORD_END),
    )
    body = F.when(first, F.col("payload")).otherwise(F.lit(b""))
    records = rows.select(F.concat(head.cast("binary"), http.cast("binary"), body, F.lit(RECORD_END.encode())).alias("record"))
    wa.map_batches(records, _members, "member binary").select(F.col("member").cast("string")).write.text(path, lineSep="\0")


def parse_records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and payload of each record; lengths decide where a record ends,
    so payloads may hold anything."""

    def headers(lines: io.BufferedIOBase) -> dict[str, str]:
        out = {}
        while (line := lines.readline().rstrip(b"\r\n")):
            key, _, value = line.decode().partition(": ")
            out[key] = value
        return out

    while archive.readline():
        record = headers(archive)
        block = io.BytesIO(archive.read(int(record["Content-Length"])))
        archive.read(len(RECORD_END))
        yield record, headers(block), block.read()


def _page(name: str | None) -> int | None:
    kind, _, number = (name or "").removeprefix("<urn:").removesuffix(">").partition(":")
    return int(number) if kind == "page" else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record. Sizes and digests of responses come from the payloads read, those of
    revisits from their headers."""

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for record, http, payload in parse_records(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content.as_py())))):
                    kind = record["WARC-Type"]
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode() if kind == "response" else record["WARC-Payload-Digest"].removeprefix("sha1:")
                    rows.append((_page(record["WARC-Record-ID"]), len(payload) if kind == "response" else int(http["Content-Length"]), digest, kind, _page(record.get("WARC-Refers-To"))))
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                columns = zip(*rows, strict=True) if rows else [[]] * 5
                yield pa.record_batch([pa.array(x, k) for x, k in zip(columns, kinds, strict=True)], [x.split()[0] for x in RECORDS.split(", ")])

    files = spark.read.format("binaryFile").load(path).select("content")
    return wa.map_batches(files, parse, RECORDS)


def archived_pages(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Write the pages to new archives in the shared folder and return their records as read back:
    page_id, payload_bytes, payload_digest, record_type and refers_to.

    A null html is an empty payload. Rows that repeat the smallest id of a payload are responses
    too. A page without an id is never referred to and is a response itself.
    """
    path = scratch_path(pages.sparkSession, "archives")
    write_archives(pages, path, min_bytes)
    return read_archives(pages.sparkSession, path)
