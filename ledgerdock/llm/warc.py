"""Build WARC records (ISO 28500) from pages, parse their headers, and read and write .warc files.

A record is a row with three columns. `head` holds the raw bytes before the payload: the WARC
header and any HTTP header. `payload` holds the rest of the content block. `origin` is any value
that identifies the record and serves as its sort key.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerdock.llm.rows import evaluate_once, store
from ledgerdock.operators.skew import join_lookup

# Terminates each header and each record.
BLANK_LINE = "\r\n\r\n"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_RECORD_SCHEMA = (
    "origin struct<file: string, place: bigint>, head binary, payload binary"
)
_BATCH_BYTES = 8 * 2**20


def build_page_records(
    pages: DataFrame,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Build one record per page, with its UTF-8 HTML as the payload and its id as the origin.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest
    id becomes a response record, and the others become revisit records with no payload. The ids
    are written to the WARC-Page-ID and WARC-Refers-To-Page-ID headers.

    Null HTML becomes an empty payload, and a null URL becomes about:blank. Control characters and
    spaces in URLs are percent-encoded. Null ids sort last. Duplicate rows with the same id produce
    identical records. Other columns are ignored, and empty input returns no records.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    pages = pages.select(
        F.col(id_col).alias("id"),
        _escape_url(F.coalesce(F.col(url_col), F.lit("about:blank"))).alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
    )
    first_page = F.min(F.struct(F.isnull("id").alias("is_last"), "id", "url")).alias(
        "first"
    )
    duplicate_payloads = (
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_page, F.count("*").alias("pages"))
        .where("pages > 1")
    )
    pages = join_lookup(
        pages, store(duplicate_payloads.drop("pages"), "revisited"), ["digest"], "left"
    )

    is_revisit = F.expr("first IS NOT NULL AND NOT id <=> first.id")
    payload_size = F.length("payload")
    http_header = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        payload_size,
    )
    revisit_fields = {
        "WARC-Profile": F.lit(_REVISIT_PROFILE),
        "WARC-Refers-To": _record_id("first.id", "first.url"),
        "WARC-Refers-To-Target-URI": F.col("first.url"),
        "WARC-Refers-To-Date": F.lit(captured_at),
        "WARC-Refers-To-Page-ID": F.col("first.id"),
    }
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("id", "url"),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": F.col("url"),
        "WARC-Page-ID": F.col("id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32_sha1(F.col("payload"))),
        **{name: F.when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header)
        + F.when(is_revisit, 0).otherwise(payload_size),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    head = F.concat(
        F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(BLANK_LINE), http_header
    )
    return pages.select(
        F.col("id").alias("origin"),
        head.cast("binary").alias("head"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )


def header_field(head: Column, name: str) -> Column:
    """Return the value of a WARC header field, or null if missing. HTTP headers are ignored."""
    header = F.substring_index(head.cast("string"), BLANK_LINE, 1)
    value = F.regexp_extract(header, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r]*)", 1)
    return F.nullif(value, F.lit(""))


def base32_sha1(content: Column) -> Column:
    """Return the Base32-encoded (RFC 4648) SHA-1 digest used in WARC headers."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = [
            F.conv(hex_digest.substr(start, 10), 16, 32) for start in range(1, 41, 10)
        ]
        return F.concat(*(F.lpad(group, 8, "0") for group in groups))

    return F.translate(
        evaluate_once(F.sha1(content), hex_to_base32), _BASE32_DIGITS, _BASE32_ALPHABET
    )


def write_warc_files(records: DataFrame, path: str, files: int) -> None:
    """Write the records to a new directory as up to `files` WARC files, sorted by origin."""
    sorted_records = records.repartitionByRange(files, "origin").sortWithinPartitions(
        "origin"
    )
    # Both the cast and the text writer preserve raw bytes, regardless of encoding.
    content = F.concat("head", "payload").cast("string")
    sorted_records.select(content).write.text(path, lineSep=BLANK_LINE)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files; origin holds each record's file path and index in the file.

    Each file is read by a single task and must be smaller than 2 GB. A corrupt file fails the job.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_split_files, _RECORD_SCHEMA)


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for file in (file for batch in batches for file in batch.to_pylist()):
        stream = io.BytesIO(file["content"])
        if file["content"].startswith(b"\x1f\x8b"):
            stream = gzip.GzipFile(fileobj=stream)
        for record_index, (head, payload) in enumerate(
            _split_records(stream, file["path"])
        ):
            origin = {"file": file["path"], "place": record_index}
            rows.append({"origin": origin, "head": head, "payload": payload})
            buffered_bytes += len(head) + len(payload)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _split_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes]]:
    blank_line = BLANK_LINE.encode()
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise ValueError(
                f"{path} has no WARC record at byte {stream.tell() - len(header)}"
            )
        while not header.endswith(blank_line) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(blank_line)) != blank_line:
            raise ValueError(
                f"{path} has a record of the wrong length before byte {stream.tell()}"
            )
        is_http = re.search(rb"(?i)\r\nContent-Type:[ \t]*application/http", header)
        http_end = block.find(blank_line) if is_http else -1
        payload_start = http_end + len(blank_line) if http_end >= 0 else 0
        yield header + block[:payload_start], block[payload_start:]


def _record_id(id_col: str, url_col: str) -> Column:
    """Derive a deterministic version 8 UUID from the page, so task retries produce the same id."""
    page_hash = F.md5(
        F.concat_ws(" ", F.col(id_col).cast("string"), url_col, F.hex("digest"))
    )
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(page_hash, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _escape_url(url: Column) -> Column:
    unsafe_pattern = r"[\x00-\x20\x7f]"

    def escape(character: Column) -> Column:
        encoded = F.concat(F.lit("%"), F.hex(character))
        return F.when(character.rlike(unsafe_pattern), encoded).otherwise(character)

    escaped = F.array_join(F.transform(F.split(url, ""), escape), "")
    return F.when(url.rlike(unsafe_pattern), escaped).otherwise(url)
