"""Backfill streaming sources from the stored marketplace input tables."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starwright.plans import marketplace as m
from starwright.sources import files
from starwright.sources.workspace import scratch_scope
from starwright.streaming.file_streams import (
    MAX_FILES_PER_BATCH,
    REPLAY_BATCHES,
    Inbox,
    run_available_now,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def cut_into_files(rows: DataFrame, folder: str) -> None:
    """Split rows across enough Parquet files to fill several micro-batches."""
    rows_per_file = math.ceil(rows.count() / REPLAY_BATCHES)
    files.safe_overwrite_writer(rows, folder).option(
        "maxRecordsPerFile", rows_per_file
    ).parquet(folder)


def backfill_inbox(
    spark: SparkSession,
    source: str,
    table_name: str,
    output: str,
    write_files: Callable[[DataFrame, str], None] = cut_into_files,
) -> Inbox:
    """Load each row of an input table exactly once into an inbox under ``output`` and return the inbox.

    Each call passes ``write_files`` the rows of the source files that have not been ingested yet.
    A checkpointed stream tracks files by path, so new data must arrive as new files; modified files are ignored.
    """
    table_path = m.resolve_input_path(spark, source, table_name)
    folder = f"{output}/inbox/{table_name}"

    def ingest_batch(files_df: DataFrame, batch_id: int) -> None:
        commit_marker = f"{folder}/_delivered/{batch_id}"
        if not files.exists(spark, commit_marker):
            with scratch_scope(spark):
                paths = [
                    files.escape_glob(row.path)
                    for row in files_df.select("path").collect()
                ]
                write_files(
                    m.read_input_files(spark, table_name, table_path, paths),
                    f"{folder}/delivery-{batch_id}",
                )
            files.write_text(spark, commit_marker, "")

    # A file stream requires a directory or a glob. Using a glob also supports single-file tables.
    pattern = f"{table_path[:-1]}[{table_path[-1]}]"
    reader = spark.readStream.options(
        maxFilesPerTrigger=MAX_FILES_PER_BATCH, recursiveFileLookup=True
    )
    file_stream = reader.load(pattern, "binaryFile", _BINARY_FILE_SCHEMA)
    run_available_now(
        spark,
        file_stream.writeStream.foreachBatch(ingest_batch).option(
            "checkpointLocation", f"{folder}/_checkpoint"
        ),
    )
    return Inbox.in_batches(spark, folder)
