"""Helpers for writing Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from starwright.sources import files

# A row group is read by one task. Small row groups keep downstream reads parallel even if few tasks wrote the table.
ROW_GROUP_BYTES = 16 * 2**20
# Options for large tables of IDs. The default codec only compresses repeated byte sequences, which IDs lack.
ZSTD_OPTIONS = {"compression": "zstd"}
# Options for scratch tables with sorted values or row positions, which benefit from delta encoding.
ZSTD_SORTED_OPTIONS = {**ZSTD_OPTIONS, "parquet.writer.version": "v2"}


def _write_and_read_back(
    df: DataFrame, writer: DataFrameWriter, path: str
) -> DataFrame:
    writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_table(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write a new Parquet table and read it back. The path must not already exist."""
    return _write_and_read_back(df, df.write.options(**options), path)


def write_table(df: DataFrame, path: str, split_by: Sequence[str] = ()) -> DataFrame:
    """Write a Parquet table, overwriting any previous run's output, and read it back.

    The table is partitioned by the ``split_by`` columns, if any, so that filters on them can prune partitions.
    """
    output_df = df.hint("rebalance", *split_by) if split_by else df
    return _write_and_read_back(
        df, files.safe_overwrite_writer(output_df, path).partitionBy(*split_by), path
    )
