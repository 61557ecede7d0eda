"""Exactly-once streaming ingestion of CSV files from a landing directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import DataStreamWriter

from starwright.functions.logic import any_of, is_true
from starwright.plans.ingestion import FEEDS
from starwright.sources.batches import BatchedTables
from starwright.sources.landing import (
    Feed,
    extract_data_lines,
    land_lines,
    scan_landing,
)
from starwright.sources.workspace import new_scratch_path
from starwright.streaming.backfill import backfill_inbox
from starwright.streaming.file_streams import Inbox, run_available_now
from starwright.streaming.sinks import build_routing_writer

QUARANTINE, TALLY = "quarantine", "tally"

_FILE_KEY = ("feed", "file_name")


def landed_tables(
    spark: SparkSession, output: str, feeds: Sequence[Feed] = FEEDS
) -> BatchedTables:
    """Return the output tables: one per feed, a quarantine for bad lines, and line counts per file and micro-batch."""
    schemas = {
        **{feed.name: feed.record_schema for feed in feeds},
        QUARANTINE: "feed string, file_name string, line_text string",
        TALLY: "feed string, file_name string, loaded_lines bigint, quarantined_lines bigint",
    }
    return BatchedTables(spark, output, schemas)


def load_landed_files(
    spark: SparkSession, inbox: Inbox, output: str, feeds: Sequence[Feed] = FEEDS
) -> DataStreamWriter:
    """Build the stream writer that populates :func:`landed_tables` from a landing directory."""
    is_loaded = col("loaded")

    def validate_lines(batch_df: DataFrame) -> DataFrame:
        return extract_data_lines(batch_df).withColumn(
            "loaded", is_true(any_of(feed.accepts_line() for feed in feeds))
        )

    def count_lines_per_file(lines: DataFrame) -> DataFrame:
        counts = (
            count_if(is_loaded).alias("loaded_lines"),
            count_if(~is_loaded).alias("quarantined_lines"),
        )
        return lines.groupBy(*_FILE_KEY).agg(*counts)

    routes = {
        **{feed.name: feed.records for feed in feeds},
        QUARANTINE: lambda lines: lines.filter(~is_loaded).drop("loaded"),
        TALLY: count_lines_per_file,
    }
    raw_stream = scan_landing(
        spark.readStream.option("maxFilesPerTrigger", inbox.files_per_batch),
        inbox.folder,
    )
    return build_routing_writer(
        landed_tables(spark, output, feeds), raw_stream, validate_lines, routes
    )


def read_file_line_counts(spark: SparkSession, output: str) -> DataFrame:
    """Return the cumulative counts of loaded and quarantined lines per file."""
    counts = [
        F.sum(column).alias(column) for column in ("loaded_lines", "quarantined_lines")
    ]
    return landed_tables(spark, output).read(TALLY).groupBy(*_FILE_KEY).agg(*counts)


def stream_csv_landing(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write ``csv_lines`` out as landing files, ingest them as a stream, and return the line counts per file."""
    output = output or new_scratch_path(spark, "csv-landing")
    run_available_now(
        spark,
        load_landed_files(
            spark,
            backfill_inbox(spark, source, "csv_lines", output, land_lines),
            output,
        ),
    )
    return read_file_line_counts(spark, output)
