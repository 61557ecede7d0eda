"""Feature engineering: standard scaling for numeric columns and one-hot encoding for categorical columns."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    count,
    lit,
    nanvl,
    transform,
    when,
    zeroifnull,
)

from starwright.functions.numbers import finite_or_null, number
from starwright.operators.joins import lookup
from starwright.operators.numbering import add_row_numbers
from starwright.operators.profiling import Distributions
from starwright.session import run_concurrently


@dataclass(frozen=True)
class FeatureScaler:
    """Standardises one column: imputes the median, subtracts the mean and divides by the standard deviation.

    ``mean`` and ``deviation`` (population standard deviation) describe the imputed column. ``least`` and ``greatest``
    are its finite minimum and maximum. All statistics are None if the column had no finite values. Infinite values
    are treated as missing during fitting.
    """

    column: str
    median: float | None
    mean: float | None
    deviation: float | None
    least: float | None
    greatest: float | None

    def filled(self) -> Column:
        """Return the column with null and NaN replaced by the median, and infinities clipped to the finite range."""
        value = nanvl(self.column, number(None))
        clip_bound = when(value > 0, number(self.greatest)).when(
            value < 0, number(self.least)
        )
        return coalesce(finite_or_null(value), clip_bound, number(self.median))

    def scaled(self) -> Column:
        """Return the standardised column: 0 if the fitted column was constant, and null if it had no values."""
        if not self.deviation:
            return number(None if self.median is None else 0.0)
        return (self.filled() - self.mean) / self.deviation

    def feature(self) -> Column:
        """Return :meth:`scaled` with nulls replaced by 0."""
        return coalesce(self.scaled(), lit(0.0))


def fit_scalers(distributions: Distributions) -> list[FeatureScaler]:
    """Fit one scaler per column. Post-imputation moments are derived from the original ones to avoid another scan."""
    spark = distributions.values.sparkSession
    scalers = []
    moments_by_column, quartiles = run_concurrently(
        spark, lambda: distributions.moments, lambda: distributions.quartiles
    )
    for column, moments in moments_by_column.items():
        median = quartiles[column].median_value
        bounds = (moments.min_value, moments.max_value)
        if median is None or moments.min_value == moments.max_value:
            scalers.append(
                FeatureScaler(
                    column, median, median, None if median is None else 0.0, *bounds
                )
            )
            continue
        valid_ratio = moments.value_count / moments.row_count
        shift = median - moments.mean_value
        variance = (
            valid_ratio * moments.variance
            + valid_ratio * (1 - valid_ratio) * shift * shift
        )
        scalers.append(
            FeatureScaler(
                column,
                median,
                moments.mean_value + (1 - valid_ratio) * shift,
                math.sqrt(variance),
                *bounds,
            )
        )
    return scalers


def build_weighted_points(df: DataFrame, scalers: list[FeatureScaler]) -> DataFrame:
    """Return each distinct combination of the imputed columns, with its row count as ``weight``."""
    return df.groupBy(
        *(scaler.filled().alias(scaler.column) for scaler in scalers)
    ).agg(count("*").alias("weight"))


def index_categories(
    df: DataFrame, column: str, index_col: str
) -> tuple[DataFrame, int]:
    """Index a categorical column for drop-first one-hot encoding; return the DataFrame and the indicator count.

    ``index_col`` holds the 1-based position of the row's active indicator, with categories in code point order.
    It is 0 for the dropped first category and for null.
    """
    categories_df = add_row_numbers(
        df.select(column).dropna().distinct(), index_col, 0, [column]
    )
    indexed_df = lookup(df, categories_df, [column]).withColumn(
        index_col, zeroifnull(index_col).cast("int")
    )
    return indexed_df, max(categories_df.count() - 1, 0)


def one_hot_encode(index: Column, indicator_count: Column) -> Column:
    """Expand an index from :func:`index_categories` into an array of 0/1 indicators."""
    return transform(
        array_repeat(index, indicator_count), lambda x, i: (x == i + 1).cast("int")
    )
