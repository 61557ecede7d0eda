"""Test the content-addressed archive and WARC file I/O. All pages and records are synthetic."""

import base64
import hashlib
import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from starwright.llm import warc_archive
from starwright.llm.warc_archive import archive_pages, archive_records, read_archive
from starwright.llm.warc_format import (
    get_header_field,
    read_warc_files,
    write_warc_files,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, SCHEMAS, pad_rows, generate_prose
from tests.support import assert_same_rows, collect_column

HTML_WITH_EMBEDDED_WARC_RECORD = "<p>\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nPage-ID: 99\r\nContent-Length: 1\r\n\r\n"
PAGES = [
    *(
        (100 + index, f"http://example.com/{index}", html)
        for index, html in enumerate(EDGE_CASE_TEXTS)
    ),
    (9, "http://example.com/a b\r\nWARC-Type: forged", HTML_WITH_EMBEDDED_WARC_RECORD),
    (10, None, HTML_WITH_EMBEDDED_WARC_RECORD),
    (None, "http://example.com/é", HTML_WITH_EMBEDDED_WARC_RECORD),
    (11, "", "twice"),
    (11, "", "twice"),
    (12, "http://example.com/long", generate_prose(0, 200_000)),
]


@pytest.fixture(scope="module")
def archive(frame, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("archive"))
    archive_pages(frame(SCHEMAS["pages"], pad_rows(PAGES)), archive_dir)
    return archive_dir


def test_payloads_are_deduplicated_by_digest(archive):
    payloads = {(html or "").encode() for _, _, html in PAGES}
    stored_rows = [
        tuple(row.values()) for row in pq.read_table(f"{archive}/payloads").to_pylist()
    ]
    assert_same_rows(
        stored_rows,
        [(hashlib.sha256(payload).digest(), payload) for payload in payloads],
    )


def test_content_length_is_correct_and_revisits_reference_a_response(spark, archive):
    records_df = read_archive(spark, archive)
    for record in collect_column(records_df, "record"):
        header, block = record.split(b"\r\n\r\n", 1)
        assert int(re.search(rb"\nContent-Length: (\d+)", header)[1]) == len(block) - 4
        assert header.count(b"\nWARC-Type: ") == 1
    fields = (
        get_header_field(col("record"), name)
        for name in ("WARC-Record-ID", "WARC-Refers-To")
    )
    record_ids, referenced_ids = (collect_column(records_df, field) for field in fields)
    assert len(set(record_ids)) == len(PAGES)
    assert set(referenced_ids) - {None} < {
        record_id
        for record_id, target in zip(record_ids, referenced_ids)
        if target is None
    }


def test_external_records_round_trip_through_files_and_archive_byte_for_byte(
    spark, frame, archive, tmp_path
):
    binary_payload = bytes(range(256)) + b"\r\n\r\n"
    external_records = [
        b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length:260\r\nX-Odd: \xff\r\n\r\n"
        + binary_payload
        + b"\r\n\r\n",
        b"WARC/1.0\r\nWARC-Type: revisit\r\nContent-Type: application/http\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    ]
    original_records = [
        *collect_column(read_archive(spark, archive), "record"),
        *external_records,
        *external_records,
    ]
    write_warc_files(frame("record binary", original_records), f"{tmp_path}/files")
    archive_records(read_warc_files(spark, f"{tmp_path}/files"), f"{tmp_path}/archive")
    restored_df = read_archive(spark, f"{tmp_path}/archive")
    assert sorted(collect_column(restored_df, "record")) == sorted(original_records)
    assert {binary_payload, HTML_WITH_EMBEDDED_WARC_RECORD.encode()} < set(
        collect_column(restored_df, "payload")
    )


def test_duplicates_below_min_revisit_bytes_remain_responses(spark, frame, tmp_path):
    pages = [
        (page_id, "u", html) for page_id, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    archive_pages(
        frame(SCHEMAS["pages"], pad_rows(pages)), str(tmp_path), min_revisit_bytes=3
    )
    record_types = collect_column(
        read_archive(spark, str(tmp_path)), get_header_field(col("record"), "WARC-Type")
    )
    assert sorted(record_types) == ["response"] * 3 + ["revisit"]


def test_reading_corrupted_payload_raises(spark, archive, tmp_path):
    spark.read.parquet(f"{archive}/heads").write.parquet(f"{tmp_path}/heads")
    # Deliberately corrupt the payloads.
    spark.read.parquet(f"{archive}/payloads").withColumn(
        "payload", lit(b"x")
    ).write.parquet(f"{tmp_path}/payloads")
    with pytest.raises(PySparkException, match="damaged payload"):
        read_archive(spark, str(tmp_path)).collect()


def test_digest_collision_raises(frame, tmp_path, monkeypatch):
    monkeypatch.setattr(warc_archive, "_address", lambda: lit(b"same").alias("address"))
    with pytest.raises(RuntimeError, match="same SHA-256"):
        archive_pages(
            frame(SCHEMAS["pages"], pad_rows([(1, "u", "a"), (2, "u", "b")])),
            str(tmp_path),
        )


def test_reading_truncated_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 10\r\n\r\nshort")
    with pytest.raises(PySparkException, match="does not end"):
        read_warc_files(spark, str(tmp_path)).collect()
