"""Round-trip tests for WARC records and the content-addressed archive.

All pages and corrupted files in this module are synthetic.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re

import pytest
from pyspark.sql import functions as F

from ledgerdock.errors import SchemaError
from ledgerdock.llm.archive import ContentArchive
from ledgerdock.llm.warc import build_page_records, read_warc_files, write_warc_files
from tests.support import as_multiset, create_df

PAGE_SCHEMA = "page_id bigint, url string, html string, payload string, digest string, first string"
EDGE_CASE_HTML = "<p>Grüße 😀\0\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def make_warc_record(record_type: bytes, block: bytes, *fields: bytes) -> bytes:
    header = [
        b"WARC/1.0",
        b"warc-type:  " + record_type,
        *fields,
        b"Content-Length: %d" % len(block),
    ]
    return b"\r\n".join([*header, b"", block, b"", b""])


def test_round_trips_pages_and_deduplicates_payloads(large, tmp_path):
    pages = [(n, f"http://example.org/{n}", EDGE_CASE_HTML) for n in range(20, 2, -1)]
    pages += [(1, None, None), (2, "http://example.org/a b\r\nWARC-Type: x", "")]
    pages += [
        (None, "", EDGE_CASE_HTML),
        *[(30, "http://example.org/long", "long " * 500_000)] * 2,
    ]
    records = build_page_records(create_df(large, PAGE_SCHEMA, pages))
    archive = ContentArchive.create(records, f"{tmp_path}/archive")
    assert as_multiset(archive.records()) == as_multiset(records)
    assert archive.payloads().count() == 3

    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        first_page_id = {EDGE_CASE_HTML: 3, None: 1, "": 1}.get(html, page_id)
        type_and_ref = (
            ("response", None)
            if page_id == first_page_id
            else ("revisit", first_page_id)
        )
        expected.append((page_id, len(payload), sha1_base32(payload), *type_and_ref))
    inventory_columns = [
        "origin",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    assert as_multiset(archive.inventory().select(inventory_columns)) == as_multiset(
        expected
    )

    write_warc_files(archive.records(), f"{tmp_path}/files", files=2)
    reloaded_df = read_warc_files(large, f"{tmp_path}/files")
    assert as_multiset(reloaded_df.drop("origin")) == as_multiset(
        records.drop("origin")
    )


def test_incremental_crawl_appends_only_new_payloads(large, tmp_path):
    first_crawl = build_page_records(
        create_df(large, PAGE_SCHEMA, [(1, "u:a", "unchanged"), (2, "u:b", "old")])
    )
    second_crawl = build_page_records(
        create_df(large, PAGE_SCHEMA, [(3, "u:a", "unchanged"), (4, "u:b", "new")])
    )
    archive = ContentArchive.create(first_crawl, f"{tmp_path}/archive")
    archive.add(second_crawl)
    with pytest.raises(SchemaError, match="bigint, not string"):
        archive.add(second_crawl.withColumn("origin", F.lit("elsewhere")))
    assert as_multiset(archive.records()) == as_multiset(first_crawl) + as_multiset(
        second_crawl
    )
    assert as_multiset(archive.payloads().select("payload")) == as_multiset(
        zip([b"unchanged", b"old", b"new"])
    )


def test_warc_headers_match_record_contents(spark):
    rows = [(1, "u:a b", "abc"), (2, "u:b", "abc"), (3, "", "x"), (4, "", "x")]
    pages = create_df(spark, PAGE_SCHEMA, rows)
    first, second, *small_records = sorted(
        build_page_records(pages, min_revisit_bytes=2).collect()
    )
    response, revisit = (
        dict(
            re.findall(
                r"\r\n(\S+): ([^\r]*)", row.head.decode().partition("\r\n\r\n")[0]
            )
        )
        for row in (first, second)
    )
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert (
        revisit["WARC-Refers-To-Target-URI"] == response["WARC-Target-URI"] == "u:a%20b"
    )
    assert revisit["WARC-Payload-Digest"] == f"sha1:{sha1_base32(b'abc')}"
    assert [row.payload for row in (first, second, *small_records)] == [
        b"abc",
        b"",
        b"x",
        b"x",
    ]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_external_warc_file_round_trips_byte_for_byte(spark, tmp_path, pack):
    image = bytes(range(256)) * 9
    content_type = b"Content-Type: application/http;msgtype=response"
    records = [
        make_warc_record(b"warcinfo", b"software: none\r\n\r\n"),
        make_warc_record(
            b"response", b"HTTP/1.0 200 OK\r\nX: \xff\r\n\r\n" + image, content_type
        ),
        make_warc_record(
            b"response",
            b"HTTP/1.1 200 OK\r\n\r\n" + image,
            content_type,
            b"X-Folded: a\r\n b",
        ),
        make_warc_record(b"resource", image),
        make_warc_record(b"metadata", b""),
    ]
    (tmp_path / "in.warc").write_bytes(b"".join(map(pack, records)))
    archive = ContentArchive.create(
        read_warc_files(spark, f"{tmp_path}/in.warc"), f"{tmp_path}/a"
    )
    assert archive.payloads().count() == 3
    write_warc_files(archive.records(), f"{tmp_path}/out", files=1)
    (output_file,) = (tmp_path / "out").glob("part-*")
    assert output_file.read_bytes() == b"".join(records)


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(make_warc_record(b"resource", b"content")[:-6])
    with pytest.raises(Exception, match="cut.warc has a record of the wrong length"):
        read_warc_files(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("fault", ["is damaged", "is missing"])
def test_corrupted_or_missing_payload_raises(spark, tmp_path, fault):
    records = build_page_records(create_df(spark, PAGE_SCHEMA, [(1, "", "a")]))
    valid_archive = ContentArchive.create(records, f"{tmp_path}/a")
    payloads = (
        valid_archive.payloads()
        .withColumn("payload", F.lit(b"b"))
        .limit(int(fault == "is damaged"))
    )
    payloads.write.parquet(f"{tmp_path}/b/payloads")
    valid_archive.heads().write.parquet(f"{tmp_path}/b/heads")
    with pytest.raises(Exception, match=fault):
        ContentArchive(spark, f"{tmp_path}/b").records().collect()


def test_payload_digest_mismatch_raises(spark, tmp_path):
    records = build_page_records(
        create_df(spark, PAGE_SCHEMA, [(1, "", "a")])
    ).withColumn("payload", F.lit(b"b"))
    with pytest.raises(Exception, match="wrong payload digest"):
        ContentArchive.create(records, f"{tmp_path}/a").inventory().collect()


def test_handles_empty_input(spark, tmp_path):
    archive = ContentArchive.create(
        build_page_records(create_df(spark, PAGE_SCHEMA, [])), f"{tmp_path}/a"
    )
    assert archive.inventory().collect() == []
