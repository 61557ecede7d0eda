"""Parquet tables with atomic batch commits, so readers never see a partial batch."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starwright.session import map_concurrently
from starwright.sources import files
from starwright.sources.parquet import write_table


@dataclass(frozen=True)
class BatchedTables:
    """Tables stored as ``<root>/<table>/batch=<n>``; a batch is committed once ``<root>/_commits/<n>`` exists.

    An interrupted writer leaves only uncommitted directories, which are overwritten on retry.
    Committed directories are never rewritten. Concurrent writers are not supported.
    Within a batch, each table is partitioned by its columns in ``split_by``.
    """

    spark: SparkSession
    root: str
    schemas: Mapping[str, StructType | str]
    split_by: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def committed(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        names = files.list_names(self.spark, f"{self.root}/_commits")
        return sorted(int(name) for name in names if name.isdigit())

    def is_committed(self, batch_id: int) -> bool:
        """Return whether the batch has a commit marker."""
        return files.exists(self.spark, f"{self.root}/_commits/{batch_id}")

    def next_batch(self) -> int:
        """Return the ID following the last committed batch, or 0 if there is none."""
        return max(self.committed(), default=-1) + 1

    def read(self, table: str, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches of a table, defaulting to all committed batches."""
        paths = [
            self._path(table, batch_id)
            for batch_id in (self.committed() if batch_ids is None else batch_ids)
        ]
        if not paths:
            return self.spark.createDataFrame([], self.schemas[table]).limit(0)
        reader = self.spark.read.schema(self.schemas[table]).option(
            "basePath", f"{self.root}/{table}"
        )
        return reader.parquet(*paths).drop("batch")

    def stage(self, table: str, batch_id: int, df: DataFrame) -> DataFrame:
        """Write one table's rows for an uncommitted batch and read them back."""
        return write_table(
            df, self._path(table, batch_id), self.split_by.get(table, ())
        )

    def commit(self, batch_id: int) -> None:
        """Write the commit marker, atomically making everything staged for the batch visible."""
        files.write_text(self.spark, f"{self.root}/_commits/{batch_id}", "")

    def append(self, batch_id: int, tables: Mapping[str, DataFrame]) -> None:
        """Stage and commit a batch. This is a no-op if the batch is already committed."""
        if not self.is_committed(batch_id):
            map_concurrently(
                self.spark,
                lambda table: self.stage(table, batch_id, tables[table]),
                tables,
            )
            self.commit(batch_id)

    def _path(self, table: str, batch_id: int) -> str:
        return f"{self.root}/{table}/batch={batch_id}"
