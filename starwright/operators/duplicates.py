"""Find and remove rows with duplicate keys.

Key counts are computed with an aggregation and joined back. A window partitioned by key would send all rows
of a hot key to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from starwright.operators.audit import AuditedTable, is_not_deleted
from starwright.operators.joins import lookup, is_duplicate_candidate
from starwright.sources.workspace import materialize


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``(*keys, copies)`` for each key that occurs more than once. Nulls compare equal."""
    return df.groupBy(*keys).agg(count("*").alias("copies")).filter(col("copies") > 1)


def count_row_occurrences(
    df: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Return each distinct row with its count in ``count_col``, shuffling only rows that may have duplicate ``keys``."""
    is_candidate = is_duplicate_candidate(df, keys)
    counts_df = (
        df.filter(is_candidate).groupBy(*df.columns).agg(count("*").alias(count_col))
    )
    return counts_df.union(df.filter(~is_candidate).withColumn(count_col, lit(1)))


def duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, adding the key's ``copies`` (total rows) and ``versions`` (distinct rows)."""
    duplicate_keys_df = (
        df.groupBy(*df.columns)
        .agg(count("*").alias("copies"))
        .groupBy(*keys)
        .agg(F.sum("copies").alias("copies"), count("*").alias("versions"))
        .filter(col("copies") > 1)
    )
    return lookup(df, duplicate_keys_df, keys, "inner", nulls_match=True)


def _ascending_nulls_last(columns: Sequence[str]) -> Column:
    return struct(
        *(field for column in columns for field in (isnull(column), col(column)))
    )


def keep_first(
    table: AuditedTable,
    step: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_col: str | None = None,
) -> AuditedTable:
    """Keep the first row per key by ``order_by`` (ascending, nulls last) and log the removed duplicates.

    If ``count_col`` is given, add a column of that name with the number of duplicates removed for each key.
    """
    duplicate_keys_df = materialize(
        find_duplicate_keys(table.rows, keys).withColumnRenamed("copies", "_copies"),
        "repeated-keys",
    )

    def add_survivor_ids(df: DataFrame) -> DataFrame:
        # Exact duplicates differ only by row ID, which must be materialized to stay stable across reads.
        duplicates_df = lookup(df, duplicate_keys_df, keys, "inner", nulls_match=True)
        duplicates_df = materialize(
            duplicates_df.withColumn("_row", monotonically_increasing_id()),
            "repeated-rows",
        )
        first_row_id = F.min(_ascending_nulls_last([*order_by, "_row"]))["_row"]
        survivors_df = (
            duplicates_df.filter(is_not_deleted())
            .groupBy(*keys)
            .agg(first_row_id.alias("_winner"))
        )
        unique_df = lookup(df, duplicate_keys_df, keys, "left_anti", nulls_match=True)
        return unique_df.unionByName(
            lookup(duplicates_df, survivors_df, keys, nulls_match=True),
            allowMissingColumns=True,
        )

    table = table.with_removals_marked().transform(add_survivor_ids)
    table = table.remove_where(
        step, col("_row") != col("_winner"), f"repeats {', '.join(keys)}"
    )
    if count_col:
        table = table.with_columns({count_col: zeroifnull(col("_copies") - 1)})
    return table.drop("_row", "_winner", "_copies")
