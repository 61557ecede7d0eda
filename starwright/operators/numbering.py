"""Running totals and consecutive row numbers that avoid a window over an entire table or group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from starwright.functions.constants import pick
from starwright.operators.joins import lookup
from starwright.sources.workspace import materialize


def add_running_total(
    df: DataFrame,
    name: str,
    weight: Column,
    bucket: Column,
    order: Sequence[str],
    keys: Sequence[str],
) -> DataFrame:
    """Add column ``name`` with the cumulative sum of ``weight`` per ``keys``, ordered by ``bucket`` then ``order``.

    Rows are summed within their bucket, so the group-level window processes only one total per bucket.
    ``bucket`` must therefore be a deterministic expression that produces a bounded number of buckets of
    bounded size, such as the date of distinct timestamps.
    """
    bucket_keys = [*keys, "_bucket"]
    bucketed_df = df.withColumn("_bucket", bucket)
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *bucket_keys,
            zeroifnull(F.sum("_weight").over(offset_window)).alias("_offset"),
        )
    )
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        lookup(bucketed_df, offsets_df, bucket_keys, "inner", nulls_match=True)
        .withColumn(name, col("_offset") + F.sum(weight).over(running_window))
        .drop("_bucket", "_offset")
    )


def add_row_numbers_by_group(
    df: DataFrame,
    name: str,
    group_col: str,
    start_values: Sequence[int],
    order: Sequence[Column | str],
) -> DataFrame:
    """Prepend column ``name`` with row numbers by ``order``, starting at ``start_values[i]`` where ``group_col`` is i.

    A single distributed sort gives each row a position within its partition. Only per-partition group summaries
    are collected to the driver, where they determine the offsets that make the positions consecutive.
    """
    position_exprs = {
        "_partition": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    sorted_df = materialize(
        df.orderBy(group_col, *order).withColumns(position_exprs), "ordered"
    )
    partition_stats = sorted(
        sorted_df.groupBy("_partition", group_col)
        .agg(F.min("_position"), count("*"))
        .collect()
    )
    partition_offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    group_starts = {}
    total_rows = 0
    for partition_id, group_id, min_position, row_count in partition_stats:
        partition_offsets[partition_id] = total_rows - min_position
        group_starts.setdefault(group_id, total_rows)
        total_rows += row_count
    group_offsets = [
        start_value - group_starts.get(group_id, 0)
        for group_id, start_value in enumerate(start_values)
    ]
    row_number = (
        col("_position")
        + pick(partition_offsets, "long", "_partition")
        + pick(group_offsets, "long", group_col)
    )
    return sorted_df.select(row_number.alias(name), *df.columns)


def add_row_numbers(
    df: DataFrame, name: str, first: int, order: Sequence[Column | str]
) -> DataFrame:
    """Prepend column ``name`` with consecutive row numbers by ``order``, starting at ``first``."""
    return add_row_numbers_by_group(
        df.withColumn("_group", lit(0)), name, "_group", [first], order
    ).drop("_group")
