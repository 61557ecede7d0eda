"""A content-addressed web archive that deduplicates payloads and reconstructs WARC records with a join.

An archive folder contains two Parquet tables. ``payloads`` maps an *address* (the payload's SHA-256 digest) to the
payload bytes. ``heads`` stores each record's exact headers, its payload address, and whether it includes the payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    isnull,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_replace,
    sha2,
    split,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from starwright.llm.corpus import null_to_empty, configure_session, working_space
from starwright.llm.warc_format import (
    BLANK_LINE,
    base32_sha1,
    get_header_length,
    header,
)
from starwright.operators.joins import lookup
from starwright.sources.parquet import create_table
from starwright.sources.workspace import materialize

# WARC extension fields that link records to their source pages.
PAGE_FIELD = "Page-ID"
REFERRED_PAGE_FIELD = "Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _address() -> Column:
    return unhex(sha2("payload", 256)).alias("address")


def _store_payloads(df: DataFrame, folder: str) -> None:
    """Write each distinct ``payload`` once. Deduplicates on the full bytes so that hash collisions are detected."""
    distinct_df = df.select("payload").distinct().select(_address(), "payload")
    stored_df = create_table(distinct_df, f"{folder}/payloads", compression="zstd")
    if not stored_df.groupBy("address").count().filter(col("count") > 1).isEmpty():
        raise RuntimeError(
            f"Different payloads in {folder} have the same SHA-256 digest"
        )


def archive_records(records_df: DataFrame, folder: str) -> None:
    """Write the complete WARC records in the binary ``record`` column to a new archive.

    Duplicate records are kept, null records are dropped, and other columns are ignored.
    """
    record = col("record")
    header_length = col("cut")
    with_length_df = (
        records_df.select("record")
        .dropna()
        .withColumn("cut", get_header_length(record))
    )
    split_df = with_length_df.select(
        record.substr(lit(1), header_length).alias("head"),
        record.substr(
            header_length + 1, length(record) - header_length - len(BLANK_LINE)
        ).alias("payload"),
    )
    with working_space(records_df.sparkSession):
        _store_payloads(split_df, folder)
        create_table(
            split_df.select("head", _address(), lit(True).alias("has_payload")),
            f"{folder}/heads",
        )


def _target_uri(url: Column) -> Column:
    """Percent-encode spaces and control characters in the URL so that it cannot corrupt the header."""
    unsafe_pattern = r"[\x00-\x20\x7F]"
    encoded_chars = transform(
        split(url, ""),
        lambda char: when(
            char.rlike(unsafe_pattern), concat(lit("%"), F.hex(char))
        ).otherwise(char),
    )
    return (
        when(url.rlike(unsafe_pattern), array_join(encoded_chars, ""))
        .when(url != "", url)
        .otherwise("about:blank")
    )


def _record_id(capture: Column) -> Column:
    """Build a name-based UUID from the capture and its payload address."""
    digest = md5(concat(to_json(capture).cast("binary"), "address"))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_page_headers(is_revisit: Column, captured_at: str) -> Column:
    capture = col("capture")
    first_capture = col("first")
    size = col("size")
    http_header = header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": size},
    )
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(first_capture),
        "WARC-Refers-To-Target-URI": first_capture["uri"],
        "WARC-Refers-To-Date": captured_at,
        REFERRED_PAGE_FIELD: first_capture["page_id"],
    }
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(capture),
        "WARC-Date": captured_at,
        "WARC-Target-URI": capture["uri"],
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        PAGE_FIELD: capture["page_id"],
        **{name: when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(size),
    }
    return concat(header("WARC/1.1", fields), http_header).cast("binary")


def archive_pages(
    pages: DataFrame,
    folder: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
) -> None:
    """Write one WARC record per ``(page_id, url, html)`` row to a new archive.

    Among pages that share a payload of at least ``min_revisit_bytes``, the page with the smallest id becomes the
    response and the rest become revisits of it. Pages with smaller payloads are all responses, but the payload is
    still stored once. Duplicates are combined map-side before any shuffle, so heavy skew on one payload is safe.

    Null html becomes an empty payload, and a null or empty URL becomes ``about:blank``. Payloads are never truncated.
    Null ids sort last. Ties are broken by URL, and exactly one row becomes the response even among exact duplicates.
    Other columns are ignored, and empty input produces an empty archive.
    """
    payloads_df = pages.select(
        "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
    )
    capture = struct(
        isnull("page_id").alias("unnumbered"),
        "page_id",
        _target_uri(col("url")).alias("uri"),
        monotonically_increasing_id().alias("serial"),
    )
    metadata_df = payloads_df.select(
        capture.alias("capture"),
        _address(),
        base32_sha1(col("payload")).alias("digest"),
        length("payload").cast("long").alias("size"),
    )
    with working_space(pages.sparkSession):
        _store_payloads(payloads_df, folder)
        captures_df = materialize(metadata_df, "captures")
        first_captures_df = captures_df.groupBy("address").agg(
            F.min("capture").alias("first")
        )
        is_revisit = (col("capture.serial") != col("first.serial")) & (
            col("size") >= min_revisit_bytes
        )
        heads_df = lookup(captures_df, first_captures_df, ["address"], "inner").select(
            _build_page_headers(is_revisit, captured_at).alias("head"),
            "address",
            (~is_revisit).alias("has_payload"),
        )
        create_table(heads_df, f"{folder}/heads", compression="zstd")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(record, payload)`` rows with each record's exact bytes and its full payload, even for revisits.

    Every payload is verified against its address. A missing or corrupt payload fails the read.
    """
    configure_session(spark)
    heads_df, payloads_df = (
        spark.read.parquet(f"{folder}/{name}") for name in ("heads", "payloads")
    )
    joined_df = lookup(
        heads_df, payloads_df.filter(_address() == col("address")), ["address"]
    )
    payload_error = raise_error(
        concat(lit("Missing or damaged payload "), F.hex("address"))
    )
    body = when(col("has_payload"), col("payload")).otherwise(lit(b""))
    return joined_df.withColumn("payload", coalesce("payload", payload_error)).select(
        concat("head", body, lit(BLANK_LINE.encode())).alias("record"), "payload"
    )
