"""File-based streaming sources and helpers for processing all available input."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, first, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starwright.functions.numbers import nan_as_null
from starwright.session import (
    JOIN_SETTINGS,
    get_local_defaults,
    set_defaults,
    temporary_defaults,
)

# Target number of micro-batches for replaying a stored table. Tables with very many files need more.
REPLAY_BATCHES = 3
MAX_FILES_PER_BATCH = 1000

# Late rows are never dropped, so state never expires. RocksDB keeps it on disk, off the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Inbox:
    """A streaming input directory, read at most ``files_per_batch`` files per micro-batch."""

    folder: str
    files_per_batch: int = MAX_FILES_PER_BATCH

    @classmethod
    def in_batches(
        cls, spark: SparkSession, folder: str, num_batches: int = REPLAY_BATCHES
    ) -> Inbox:
        """Create an inbox that reads the existing files in about ``num_batches`` micro-batches."""
        file_count = spark.read.load(
            folder, "binaryFile", recursiveFileLookup=True
        ).count()
        return cls(
            folder, min(math.ceil(file_count / num_batches) or 1, MAX_FILES_PER_BATCH)
        )

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read incoming Parquet files as a stream, replacing NaN with null."""
        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return nan_as_null(reader.parquet(self.folder, recursiveFileLookup=True))


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key in the micro-batch where it first appears, dropping duplicates however late they arrive.

    Built-in streaming deduplication has no map-side combine, so one task would receive every duplicate of a row. An
    aggregation combines them before the shuffle. The stream must be written in update mode.
    """
    first_row = first(struct(*stream.columns)).alias("row")
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("is_new")
    timestamped_df = stream.withColumn("_batch_time", current_timestamp())
    return (
        timestamped_df.groupBy(*keys)
        .agg(first_row, is_new)
        .filter("is_new")
        .select("row.*")
    )


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with disk-backed state. The number of state partitions cannot change after the first run."""
    set_defaults(spark, JOIN_SETTINGS)
    with temporary_defaults(spark, STATE_SETTINGS | get_local_defaults(spark)):
        return writer.start()


def run_available_now(spark: SparkSession, *writers: DataStreamWriter) -> None:
    """Process all available input and stop. The next call resumes from the checkpoints."""
    queries = []
    try:
        for writer in writers:
            queries.append(start(spark, writer.trigger(availableNow=True)))
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
