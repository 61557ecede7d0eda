"""Idempotent sinks that write each row exactly once, even when a micro-batch is replayed after a restart."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from starwright.operators.changes import latest_per_key
from starwright.sources.batches import BatchedTables

# Batches whose ID is a multiple of this hold a full snapshot. It must not change for an existing table.
SNAPSHOT_INTERVAL = 16

_ROWS_TABLE = "rows"

Transform = Callable[[DataFrame], DataFrame]


def drain_batch(batch_df: DataFrame) -> None:
    """Consume an already committed micro-batch. Spark only saves streaming state when the batch's rows are read."""
    batch_df.write.format("noop").mode("append").save()


def build_append_writer(rows: DataFrame, folder: str) -> DataStreamWriter:
    """Build a writer that appends a stream to the Parquet table in ``folder``."""
    return rows.writeStream.format("parquet").options(
        path=folder, checkpointLocation=f"{folder}/_checkpoint"
    )


def build_routing_writer(
    store: BatchedTables,
    rows: DataFrame,
    transform: Transform,
    routes: Mapping[str, Transform],
) -> DataStreamWriter:
    """Build a writer that transforms each micro-batch once and appends each route's output to its table in ``store``."""

    def write_batch(batch_df: DataFrame, batch: int) -> None:
        transformed_df = transform(batch_df).persist()
        try:
            store.append(
                batch, {table: route(transformed_df) for table, route in routes.items()}
            )
        finally:
            transformed_df.unpersist()

    return rows.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", f"{store.root}/_checkpoint"
    )


@dataclass(frozen=True)
class UpsertTable:
    """A sink that keeps the latest row per key by ``order`` and sums the ``totals`` columns over all of the key's rows.

    A micro-batch writes only a delta for the keys it touches, so its cost does not grow with the table.
    Periodic snapshots limit how many deltas a reader has to merge. By default, rows are ordered by batch ID.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    order: Sequence[str] = ("_batch",)
    totals: Sequence[str] = ()

    @property
    def _store(self) -> BatchedTables:
        return BatchedTables(
            self.spark, self.folder, {_ROWS_TABLE: f"{self.schema}, _batch bigint"}
        )

    def fed_by(self, changes: DataFrame) -> DataStreamWriter:
        """Build a writer that upserts the ``changes`` stream into this table."""
        writer = changes.writeStream.outputMode("update").foreachBatch(self.apply)
        return writer.option("checkpointLocation", f"{self.folder}/_checkpoint")

    def apply(self, changes: DataFrame, batch: int) -> None:
        """Upsert one micro-batch unless it is already committed."""
        if self._store.is_committed(batch):
            drain_batch(changes)
            return
        rows = changes.withColumn("_batch", lit(batch).cast("long"))
        if batch and batch % SNAPSHOT_INTERVAL == 0:
            rows = rows.unionByName(self._since_snapshot())
        self._store.append(batch, {_ROWS_TABLE: self._combine(rows)})

    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""
        return self._combine(self._since_snapshot()).drop("_batch")

    def _combine(self, rows: DataFrame) -> DataFrame:
        sum_aliases = {name: f"_sum_{name}" for name in self.totals}
        merged_df = latest_per_key(
            rows,
            self.keys,
            self.order,
            *(F.sum(name).alias(sum_aliases[name]) for name in sum_aliases),
        )
        return merged_df.select(
            *(col(sum_aliases.get(name, name)).alias(name) for name in rows.columns)
        )

    def _since_snapshot(self) -> DataFrame:
        committed_batches = self._store.committed()
        snapshot_batch = (
            max(committed_batches, default=0) // SNAPSHOT_INTERVAL * SNAPSHOT_INTERVAL
        )
        return self._store.read(
            _ROWS_TABLE,
            [batch for batch in committed_batches if batch >= snapshot_batch],
        )
