"""Exact and approximate summary statistics for numeric columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    inline,
    lit,
    percentile_approx,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from starwright.functions.logic import first_matching_label
from starwright.functions.numbers import finite_or_null, number
from starwright.operators.quantiles import Histogram, unpivot_numeric, mode_from_counts

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}


class Distributions:
    """Lazily computed exact statistics for selected numeric columns of a DataFrame.

    Null, NaN and infinite values are ignored, and undefined statistics are None. All quantiles share a single
    table scan, and the named ``further_quantiles`` are computed together with the :attr:`quartiles`.
    """

    def __init__(
        self, df: DataFrame, columns: Sequence[str], **further_quantiles: float
    ):
        self.columns = tuple(columns)
        self._further_quantiles = further_quantiles
        self.values = df.select(
            *(
                finite_or_null(col(column).cast("double")).alias(column)
                for column in columns
            )
        )
        self.rows = df.select(*columns)

    @cached_property
    def histogram(self) -> Histogram:
        """The value counts of each column, grouped by ``column_name``."""
        return Histogram.of(
            unpivot_numeric(self.values, self.columns), col("value"), ["column_name"]
        )

    def moment_table(self) -> DataFrame:
        """Return one row per column with its counts, mean, stddev, variance, population skewness, min and max."""
        column_stats = [
            struct(
                lit(column).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count(column).alias("value_count"),
                avg(column).alias("mean_value"),
                stddev_samp(column).alias("stddev_value"),
                var_pop(column).alias("variance"),
                F.skewness(column).alias("population_skewness"),
                F.min(column).alias("min_value"),
                F.max(column).alias("max_value"),
            )
            for column in self.columns
        ]
        return self.values.agg(array(*column_stats).alias("columns")).select(
            inline("columns")
        )

    @cached_property
    def moments(self) -> dict[str, Row]:
        """The rows of :meth:`moment_table`, keyed by column name."""
        return self._by_column(self.moment_table())

    def quantiles(self, **probabilities: float) -> dict[str, Row]:
        """Return the named quantiles, keyed by column name."""
        return self._by_column(self.histogram.quantiles(**probabilities))

    @cached_property
    def quartiles(self) -> dict[str, Row]:
        """``q1``, ``median_value``, ``q3`` and any ``further_quantiles``, keyed by column name."""
        return self.quantiles(**QUARTILES, **self._further_quantiles)

    @cached_property
    def median_deviations(self) -> dict[str, float | None]:
        """The median absolute deviation (MAD) of each column."""
        median = coalesce(
            *(
                when(col("column_name") == column, number(quartiles.median_value))
                for column, quartiles in self.quartiles.items()
            )
        )
        mad_df = self.histogram.mapped(F.abs(col("value") - median)).quantiles(
            deviation=0.5
        )
        return {
            column: row.deviation for column, row in self._by_column(mad_df).items()
        }

    def _by_column(self, stats_df: DataFrame) -> dict[str, Row]:
        rows_by_column = {row.column_name: row for row in stats_df.collect()}
        null_row = Row(**dict.fromkeys(stats_df.columns))
        return {column: rows_by_column.get(column, null_row) for column in self.columns}


def profile_columns(distributions: Distributions) -> DataFrame:
    """Return each column's row, null and distinct counts, mean, stddev, min, quartiles, max and mode."""
    histogram = distributions.histogram
    frequency_stats_df = histogram.counts.groupBy("column_name").agg(
        F.count("*").alias("distinct_count"), mode_from_counts().alias("mode_value")
    )
    return (
        distributions.moment_table()
        .join(frequency_stats_df, "column_name", "left")
        .join(histogram.quantiles(**QUARTILES), "column_name", "left")
        .select(
            "column_name",
            "row_count",
            (col("row_count") - col("value_count")).alias("null_count"),
            zeroifnull("distinct_count").alias("distinct_count"),
            "mean_value",
            "stddev_value",
            "min_value",
            *QUARTILES,
            "max_value",
            "mode_value",
        )
    )


def profile_skew(distributions: Distributions) -> DataFrame:
    """Return each column's mean, median and sample skewness, with a label for its degree of right skew."""
    count = col("value_count").cast("double")
    mean = col("mean_value")
    median = col("median_value")
    bias_corrected = (
        col("population_skewness") * sqrt(count * (count - 1)) / (count - 2)
    )
    skewness = when(
        count >= 3,
        when(col("min_value") == col("max_value"), 0.0).otherwise(bias_corrected),
    )
    return (
        distributions.moment_table()
        .join(
            distributions.histogram.quantiles(median_value=0.5), "column_name", "left"
        )
        .select(
            "column_name",
            mean,
            median,
            skewness.alias("skewness"),
            when(mean > median, try_divide(mean, median)).alias("mean_to_median"),
            first_matching_label(
                {"highly_skewed": skewness > 1, "positive": skewness > 0},
                "not_positive",
            ).alias("verdict"),
        )
    )


def estimate_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    keys: Sequence[str],
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate percentiles per group and column, with a relative rank error of at most about ``1 / accuracy``."""
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        unpivot_numeric(df, columns, keys)
        .dropna(subset="value")
        .groupBy(*keys, "column_name")
        .agg(F.count("*").alias("value_count"), estimates.alias("estimate"))
        .withColumn("percentile", lit(list(percentiles)))
        .select(
            *keys,
            "column_name",
            "value_count",
            inline(arrays_zip("percentile", "estimate")),
        )
        .select(*keys, "column_name", "percentile", "value_count", "estimate")
    )


def estimate_distinct(
    df: DataFrame, columns: Sequence[str], relative_error: float = 0.01
) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count, without shuffling the values."""
    strings_df = df.select(*(col(column).cast("string") for column in columns))
    # Add an all-null row so that every column appears in the result, even for an empty table.
    null_row_df = df.sparkSession.range(1).select(
        *(lit(None).alias(column) for column in columns)
    )
    return (
        strings_df.unionByName(null_row_df)
        .unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name")
        .agg(
            F.count("value").alias("value_count"),
            approx_count_distinct("value", relative_error).alias("distinct_estimate"),
        )
    )
