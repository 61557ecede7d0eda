"""Build and parse WARC 1.1 (ISO 28500) record headers, and read and write standard ``.warc`` files.

A record's *head* is everything before its payload: the WARC header and, if present, the HTTP header.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    decode,
    length,
    lit,
    lpad,
    nullif,
    regexp_extract,
    sha1,
    substring_index,
    translate,
    when,
)

from starwright.llm.corpus import configure_session
from starwright.llm.expressions import bind_once

LINE_END = "\r\n"
BLANK_LINE = LINE_END * 2

_RECORDS_PER_BATCH = 64


def header(first_line: str, fields: Mapping[str, Column | str]) -> Column:
    """Build a WARC or HTTP header, including the terminating blank line. Fields with null values are omitted."""
    lines = (
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    )
    return concat(concat_ws(LINE_END, lit(first_line), *lines), lit(BLANK_LINE))


def get_header_field(record: Column, name: str) -> Column:
    """Extract a field from the WARC header of a record or head. Return null if the field is missing."""
    warc_header = substring_index(record.cast("string"), BLANK_LINE, 1)
    return nullif(
        regexp_extract(warc_header, rf"(?i)\r\n{name}:[ \t]*([^\r]*)", 1), lit("")
    )


def base32_sha1(payload: Column) -> Column:
    """Return the SHA-1 digest in RFC 4648 Base32, as used in WARC headers."""
    base32hex = bind_once(
        sha1(payload),
        lambda digest: concat(
            *(
                lpad(conv(digest.substr(pos, 10), 16, 32), 8, "0")
                for pos in range(1, 40, 10)
            )
        ),
    )
    return translate(
        base32hex,
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def get_header_length(record: Column) -> Column:
    """Return the number of bytes before the payload in a complete record."""

    def compute_length(content: Column) -> Column:
        warc_end, http_end = (
            length(substring_index(content, BLANK_LINE, count)) + len(BLANK_LINE)
            for count in (1, 2)
        )
        is_http = get_header_field(content, "Content-Type").ilike("application/http%")
        return when(
            is_http & (http_end <= length(content) - len(BLANK_LINE)), http_end
        ).otherwise(warc_end)

    # Decode as Latin-1 so that character offsets equal byte offsets.
    return bind_once(decode(record, "ISO-8859-1"), compute_length)


def _split_records(stream: BinaryIO) -> Iterator[bytes]:
    line_end = LINE_END.encode()
    while line := stream.readline():
        lines = [line]
        while lines[-1] not in (line_end, b""):
            lines.append(stream.readline())
        warc_header = b"".join(lines)
        length_match = re.search(rb"(?im)^Content-Length:[ \t]*(\d+)", warc_header)
        if not warc_header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"Not a WARC header: {warc_header[:80]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(BLANK_LINE)) != line_end * 2:
            raise ValueError(
                f"A record does not end where its length says: {warc_header[:200]!r}"
            )
        yield warc_header + block + line_end * 2


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path`` into one row per ``record``, preserving the exact bytes.

    Each task loads one file at a time into memory, and files can be up to 2 GB. A malformed record fails the read.
    """

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"].to_pylist():
                stream = (
                    gzip.open(io.BytesIO(content))
                    if content.startswith(b"\x1f\x8b")
                    else io.BytesIO(content)
                )
                for records in batched(_split_records(stream), _RECORDS_PER_BATCH):
                    yield pa.record_batch({"record": pa.array(records, pa.binary())})

    configure_session(spark)
    return (
        spark.read.load(path, "binaryFile")
        .select("content")
        .mapInArrow(split_files, "record binary")
    )


def write_warc_files(records_df: DataFrame, folder: str) -> None:
    """Write the ``record`` column as one gzipped WARC file per partition. ``folder`` must not already exist."""
    unterminated = col("record").substr(lit(1), length("record") - len(BLANK_LINE))
    records_df.select(unterminated.cast("string")).write.text(
        folder, compression="gzip", lineSep=BLANK_LINE
    )
