"""Missing-value statistics by column, row, group and missingness pattern. NaN counts as missing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bround,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from starwright.functions.logic import (
    all_matching_labels,
    any_null,
    first_matching_label,
)
from starwright.functions.numbers import nan_as_null, percent
from starwright.operators.joins import lookup, stack

# Missing-percentage threshold for flagging a column or group as highly incomplete.
HIGH_MISSING_PCT = 10


def count_missing(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*group_cols, row_count, column_name, column_type, missing_count)`` for each column, in one pass."""
    dtypes = dict(df.dtypes)
    count_exprs = [
        struct(
            lit(column).alias("column_name"),
            lit(dtypes[column]).alias("column_type"),
            count_if(isnull(column)).alias("missing_count"),
        )
        for column in columns
    ]
    counts_df = (
        nan_as_null(df)
        .groupBy(*group_cols)
        .agg(count("*").alias("row_count"), array(*count_exprs).alias("counts"))
    )
    return counts_df.select(*group_cols, "row_count", inline("counts"))


def compute_missing_rates(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the result of :func:`count_missing` with ``present_count`` and the unrounded ``missing_pct`` added."""
    row_count = col("row_count")
    missing_count = col("missing_count")
    return count_missing(df, columns, group_cols).withColumns(
        {
            "present_count": row_count - missing_count,
            "missing_pct": percent(missing_count, row_count),
        }
    )


def summarize_missing(df: DataFrame) -> DataFrame:
    """Return the counts, rounded missing percentage, status and type of each column that has missing values."""
    rounded_pct = bround("missing_pct", 2)
    return (
        compute_missing_rates(df, df.columns)
        .filter(col("missing_count") > 0)
        .select(
            "column_name",
            "missing_count",
            "present_count",
            rounded_pct.alias("missing_pct"),
            first_matching_label(
                {"OK": rounded_pct == 0, "Moderate": rounded_pct < HIGH_MISSING_PCT},
                "High",
            ).alias("status"),
            "column_type",
        )
    )


def missing_rates_by_group(
    df: DataFrame, columns: Sequence[str], group_col: str
) -> DataFrame:
    """Return each column's missing percentage per non-null group, along with its overall percentage."""
    group_rates = compute_missing_rates(df, columns, [group_col])
    overall_rates = compute_missing_rates(df, columns).select(
        "column_name", col("missing_pct").alias("overall_pct")
    )
    return lookup(
        group_rates.dropna(subset=group_col), overall_rates, ["column_name"], "inner"
    ).select(
        "column_name",
        group_col,
        "missing_count",
        "present_count",
        "missing_pct",
        "overall_pct",
        (col("missing_pct") > HIGH_MISSING_PCT).alias("is_high"),
    )


def count_incomplete_rows(df: DataFrame) -> DataFrame:
    """Return one row with the total row count, and the count and percentage of rows with any missing value."""
    row_count = count("*")
    incomplete_count = count_if(any_null(df.columns))
    return nan_as_null(df).agg(
        row_count.alias("row_count"),
        incomplete_count.alias("incomplete_rows"),
        percent(incomplete_count, row_count).alias("incomplete_pct"),
    )


def count_missing_patterns(df: DataFrame) -> DataFrame:
    """Count the rows for each combination of missing columns. Complete rows have an empty pattern."""
    pattern = all_matching_labels({column: isnull(column) for column in df.columns})
    counts_df = (
        nan_as_null(df)
        .groupBy(pattern.alias("missing_columns"))
        .agg(count("*").alias("row_count"))
    )
    return counts_df.withColumn(
        "row_pct", percent(col("row_count"), df.agg(count("*")).scalar())
    )


def compare_missing(
    before_df: DataFrame, after_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare row counts and each column's missing percentage between two snapshots of a table."""
    snapshots = {"before": before_df, "after": after_df}
    null_flags_df = stack(
        nan_as_null(df).select(
            lit(state).alias("_state"),
            *(isnull(column).alias(column) for column in columns),
        )
        for state, df in snapshots.items()
    )
    row_counts = {state: count_if(col("_state") == state) for state in snapshots}

    def compare_column(column: str) -> Column:
        missing_counts = {
            state: count_if((col("_state") == state) & col(column))
            for state in snapshots
        }
        return struct(
            lit(column).alias("column_name"),
            *(row_counts[state].alias(f"rows_{state}") for state in snapshots),
            *(
                percent(missing_counts[state], row_counts[state]).alias(f"pct_{state}")
                for state in snapshots
            ),
        )

    return null_flags_df.agg(
        array(*map(compare_column, columns)).alias("columns")
    ).select(inline("columns"))
