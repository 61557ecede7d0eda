"""Audited imputation of missing values using column statistics, group statistics or constants."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    call_function,
    coalesce,
    col,
    isnull,
    lit,
    nullifzero,
    pmod,
    shiftright,
)

from starwright.functions.logic import any_null
from starwright.functions.numbers import finite_or_null, nan_as_null
from starwright.functions.times import epoch_seconds, from_epoch_seconds
from starwright.operators.audit import AuditedTable
from starwright.operators.joins import lookup
from starwright.operators.quantiles import Histogram, count_values, mode_from_counts
from starwright.session import map_concurrently
from starwright.sources.workspace import materialize

STEP = "impute"
STRATEGIES = ("mean", "median", "mode")


@dataclass(frozen=True)
class ImputationSpec:
    """Specifies how to impute ``column``: with its mean, exact median or mode, either globally or per ``group``."""

    column: str
    strategy: str = "median"
    group: str | None = None

    def __post_init__(self) -> None:
        if self.strategy not in STRATEGIES:
            raise ValueError(
                f"strategy must be one of {', '.join(STRATEGIES)}, not {self.strategy!r}"
            )


def _format_reason(strategy: str, group_col: str | None) -> str:
    return (
        f"strategy={strategy}, group={group_col}"
        if group_col
        else f"strategy={strategy}"
    )


def _compute_fill_values(df: DataFrame, spec: ImputationSpec) -> DataFrame:
    """Compute the fill ``value`` for the whole table, or for each group that has missing values."""
    keys = [spec.group] if spec.group else []
    if keys:
        df = lookup(
            df,
            df.filter(isnull(spec.column)).select(*keys).distinct(),
            keys,
            "left_semi",
        )
    if spec.strategy == "mean":
        fill_df = df.groupBy(*keys).agg(
            avg(finite_or_null(col(spec.column))).cast("double").alias("value")
        )
    elif spec.strategy == "median":
        fill_df = Histogram.of(df, finite_or_null(col(spec.column)), keys).quantiles(
            value=0.5
        )
    else:
        fill_df = (
            count_values(df, col(spec.column), keys)
            .groupBy(*keys)
            .agg(mode_from_counts().alias("value"))
        )
    return materialize(fill_df, "fill-values")


def impute(table: AuditedTable, specs: Sequence[ImputationSpec]) -> AuditedTable:
    """Apply all ``specs`` at once, so that statistics and groups are based on the original values.

    A value stays null if its group key is null or its group has no values. Mean and median imputation ignore
    infinite values and cast the column to double.
    """
    table = table.transform(nan_as_null)
    source_df = table.rows
    fill_dfs = map_concurrently(
        source_df.sparkSession,
        lambda spec: _compute_fill_values(source_df, spec),
        specs,
    )
    fill_cols = {spec.column: f"_fill_{spec.column}" for spec in specs}

    def add_fill_columns(df: DataFrame) -> DataFrame:
        for spec, fill_df in zip(specs, fill_dfs):
            if spec.group:
                df = lookup(
                    df, fill_df.toDF(spec.group, fill_cols[spec.column]), [spec.group]
                )
            else:
                df = df.withColumn(fill_cols[spec.column], fill_df.scalar())
        double_casts = {
            spec.column: col(spec.column).cast("double")
            for spec in specs
            if spec.strategy != "mode"
        }
        return df.withColumns(double_casts)

    updates = {
        column: coalesce(column, fill_col) for column, fill_col in fill_cols.items()
    }
    reasons = {spec.column: _format_reason(spec.strategy, spec.group) for spec in specs}
    return (
        table.transform(add_fill_columns)
        .update(STEP, updates, reasons)
        .drop(*fill_cols.values())
    )


def impute_constants(table: AuditedTable, constants: Mapping[str, Any]) -> AuditedTable:
    """Fill missing values in each column with a constant, cast to the column's type."""
    dtypes = dict(table.all_rows.dtypes)
    updates = {
        column: coalesce(column, lit(value).cast(dtypes[column]))
        for column, value in constants.items()
    }
    return table.transform(nan_as_null).update(
        STEP, updates, _format_reason("constant", None)
    )


def add_missing_indicator(table: AuditedTable, column: str) -> AuditedTable:
    """Add the 0/1 column ``<column>_missing_flag`` instead of imputing, for when missingness is informative."""
    flag_col = f"{column}_missing_flag"
    flagged_table = table.transform(nan_as_null).with_columns(
        {flag_col: isnull(column).cast("int")}
    )
    return flagged_table.note(STEP, column, f"not filled but marked in {flag_col}")


def _mean_timestamp(timestamp: Column) -> Column:
    """Return the mean timestamp, rounded half to even to the nearest second.

    Integer arithmetic keeps the result exact and independent of partitioning.
    """
    seconds = epoch_seconds(timestamp)
    count = nullifzero(F.count(timestamp))
    # Sum the high and low bits separately: one long sum would overflow on billions of rows, and wide decimals are slow.
    high_sum = F.sum(shiftright(seconds, 20))
    low_sum = F.sum(seconds.bitwiseAND(2**20 - 1))
    total = high_sum.cast("decimal(20, 0)") * 2**20 + low_sum
    remainder = pmod(total, count)
    quotient = call_function("div", total - remainder, count)
    rounds_up = (2 * remainder > count) | (
        (2 * remainder == count) & (quotient % 2 != 0)
    )
    return from_epoch_seconds(quotient + rounds_up.cast("long"))


def impute_mean_timestamps(
    table: AuditedTable, columns: Sequence[str], group_col: str
) -> AuditedTable:
    """Fill missing timestamps with the group mean. They stay null if the group key is null or the group has none."""
    fill_cols = {column: f"_fill_{column}" for column in columns}
    means_df = table.rows.groupBy(group_col).agg(
        bool_or(any_null(columns)).alias("_has_gap"),
        *(
            _mean_timestamp(col(column)).alias(fill_col)
            for column, fill_col in fill_cols.items()
        ),
    )
    fill_df = materialize(means_df.filter("_has_gap").drop("_has_gap"), "fill-values")
    updates = {
        column: coalesce(column, fill_col) for column, fill_col in fill_cols.items()
    }
    return (
        table.transform(lambda df: lookup(df, fill_df, [group_col]))
        .update(STEP, updates, _format_reason("mean", group_col))
        .drop(*fill_cols.values())
    )
