"""Univariate outlier detection rules and voting across detection methods.

A rule is fitted once and stores a few parameters, so it can be applied to any batch or streaming DataFrame as
a column expression. Rules are fitted on finite values. Infinity exceeds every threshold, and NaN is never flagged.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bround,
    col,
    count,
    count_if,
    inline,
    lit,
    nanvl,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from starwright.functions.logic import any_of, count_true, is_true
from starwright.functions.numbers import finite_or_null, number, percent
from starwright.operators.joins import lookup
from starwright.operators.profiling import Distributions
from starwright.operators.quantiles import Histogram

# Values this close to a threshold count as inliers, so floating-point error does not cause false positives.
TOLERANCE = 1e-9
# The upper quartile of the standard normal distribution, which puts a MAD on the scale of a z-score.
NORMAL_QUARTILE = 0.6745

UNIVARIATE = "Univariate"
MULTIVARIATE = "Multivariate"
COMBINED = "Combined"


def _nan_to_null(column: str) -> Column:
    return nanvl(column, number(None))


def _is_out_of_bounds(value: Column, lower: Column, upper: Column) -> Column:
    return is_true((value < lower - TOLERANCE) | (value > upper + TOLERANCE))


@dataclass(frozen=True)
class IqrRule:
    """Flags values more than ``multiplier`` interquartile ranges below Q1 or above Q3."""

    column: str
    q1: float | None
    q3: float | None
    multiplier: float

    def _fence(self, quartile: float | None, direction: int) -> Column:
        return number(
            None
            if quartile is None
            else quartile + direction * self.multiplier * (self.q3 - self.q1)
        )

    def flags(self) -> Column:
        """Return a non-null boolean column that is true for outliers."""
        return _is_out_of_bounds(
            _nan_to_null(self.column), self._fence(self.q1, -1), self._fence(self.q3, 1)
        )

    def evidence(self) -> dict[str, Column]:
        """Return the row-level expressions that explain the outlier flag."""
        return {
            "lower_fence": self._fence(self.q1, -1),
            "upper_fence": self._fence(self.q3, 1),
        }

    def statistics(self) -> dict[str, Column]:
        """Return the table-level summary statistics for this rule."""
        q1, q3 = number(self.q1), number(self.q3)
        return {"q1": q1, "q3": q3, "iqr": q3 - q1, **self.evidence()}


@dataclass(frozen=True)
class ZScoreRule:
    """Flags values more than ``threshold`` standard deviations from the mean. A constant column has no outliers."""

    column: str
    mean: float | None
    deviation: float | None
    threshold: float

    def _score(self) -> Column:
        return try_divide(
            _nan_to_null(self.column) - number(self.mean), number(self.deviation)
        )

    def flags(self) -> Column:
        """Return a non-null boolean column that is true for outliers."""
        return is_true(F.abs(self._score()) > self.threshold + TOLERANCE)

    def evidence(self) -> dict[str, Column]:
        """Return the row-level expressions that explain the outlier flag."""
        return {"z_score": self._score()}

    def statistics(self) -> dict[str, Column]:
        """Return the table-level summary statistics for this rule."""
        return {
            "mean_value": number(self.mean),
            "stddev_value": stddev_samp(finite_or_null(_nan_to_null(self.column))),
            "largest_score": F.max(F.abs(self._score())),
        }


@dataclass(frozen=True)
class ModifiedZScoreRule:
    """Flags values far from the median, scaled by the median absolute deviation (MAD). A MAD of 0 flags nothing."""

    column: str
    median: float | None
    deviation: float | None
    threshold: float

    def _score(self) -> Column:
        return try_divide(
            NORMAL_QUARTILE * (_nan_to_null(self.column) - number(self.median)),
            number(self.deviation),
        )

    def flags(self) -> Column:
        """Return a non-null boolean column that is true for outliers."""
        return is_true(F.abs(self._score()) > self.threshold + TOLERANCE)

    def evidence(self) -> dict[str, Column]:
        """Return the row-level expressions that explain the outlier flag."""
        return {"modified_z": self._score()}

    def statistics(self) -> dict[str, Column]:
        """Return the table-level summary statistics for this rule."""
        return {
            "median_value": number(self.median),
            "median_deviation": number(self.deviation),
            "largest_score": F.max(F.abs(self._score())),
        }


OutlierRule = IqrRule | ZScoreRule | ModifiedZScoreRule


def fit_fences(distributions: Distributions, multiplier: float = 1.5) -> list[IqrRule]:
    """Fit an IQR rule for each column from its exact quartiles."""
    return [
        IqrRule(column, quartiles.q1, quartiles.q3, multiplier)
        for column, quartiles in distributions.quartiles.items()
    ]


def fit_z_scores(
    distributions: Distributions, threshold: float = 3.0
) -> list[ZScoreRule]:
    """Fit a z-score rule for each column from its population standard deviation, with missing values mean-imputed."""
    rules = []
    for column, moments in distributions.moments.items():
        has_variance = moments.min_value != moments.max_value
        stddev = (
            math.sqrt(moments.variance * moments.value_count / moments.row_count)
            if has_variance
            else None
        )
        rules.append(ZScoreRule(column, moments.mean_value, stddev, threshold))
    return rules


def fit_modified_z_scores(
    distributions: Distributions, threshold: float = 3.5
) -> list[ModifiedZScoreRule]:
    """Fit a modified z-score rule for each column from its exact median and median absolute deviation."""
    return [
        ModifiedZScoreRule(
            column, distributions.quartiles[column].median_value, mad, threshold
        )
        for column, mad in distributions.median_deviations.items()
    ]


def is_flagged_by_any(rules: Iterable[OutlierRule]) -> Column:
    """Return a boolean column that is true if any rule flags the row."""
    return any_of(rule.flags() for rule in rules)


def _named_struct(columns: Mapping[str, Column]) -> Column:
    return struct(*(value.alias(name) for name, value in columns.items()))


def find_outlier_cells(
    df: DataFrame, rules: Sequence[OutlierRule], *id_cols: str
) -> DataFrame:
    """Return ``(*id_cols, column_name, amount)`` and the evidence columns for each flagged value.

    All ``rules`` must be of the same type.
    """
    outlier_exprs = []
    for rule in rules:
        details = _named_struct(
            {
                "column_name": lit(rule.column),
                "amount": _nan_to_null(rule.column),
                **rule.evidence(),
            }
        )
        outlier_exprs.append(when(rule.flags(), details))
    return df.filter(is_flagged_by_any(rules)).select(
        *id_cols, inline(array_compact(array(*outlier_exprs)))
    )


def summarize_rules(df: DataFrame, rules: Sequence[OutlierRule]) -> DataFrame:
    """Return per-column statistics and outlier counts, with the count and percentage of rows flagged by any rule.

    All ``rules`` must be of the same type.
    """
    column_stats = [
        _named_struct(
            {
                "column_name": lit(rule.column),
                **rule.statistics(),
                "outlier_count": count_if(rule.flags()),
            }
        )
        for rule in rules
    ]
    flagged_count = count_if(is_flagged_by_any(rules))
    return df.agg(
        array(*column_stats).alias("columns"),
        flagged_count.alias("flagged_rows"),
        bround(percent(flagged_count, count("*")), 2).alias("flagged_pct"),
    ).select(inline("columns"), "flagged_rows", "flagged_pct")


def add_outlier_votes(
    df: DataFrame, method_flags: Mapping[str, Column], min_votes: int = 2
) -> DataFrame:
    """Add each method's non-null flag as a column, the number of true flags as ``votes``, and ``is_outlier``."""
    votes_df = df.withColumns(dict(method_flags)).withColumn(
        "votes", count_true(col(name) for name in method_flags)
    )
    return votes_df.withColumn("is_outlier", col("votes") >= min_votes)


def summarize_votes(votes_df: DataFrame, method_kinds: Mapping[str, str]) -> DataFrame:
    """Return the count and percentage of flagged rows for each method and for the consensus.

    ``votes_df`` comes from :func:`add_outlier_votes`, and ``method_kinds`` maps each method name to its kind.
    """
    methods = [
        *((name, name, kind) for name, kind in method_kinds.items()),
        ("consensus", "is_outlier", COMBINED),
    ]
    method_stats = [
        struct(
            lit(method).alias("method"),
            count_if(flag_col).alias("flagged"),
            bround(percent(count_if(flag_col), count("*")), 2).alias("flagged_pct"),
            lit(kind).alias("kind"),
        )
        for method, flag_col, kind in methods
    ]
    return votes_df.agg(array(*method_stats).alias("methods")).select(inline("methods"))


def count_outliers_by_group(
    df: DataFrame, column: str, group_col: str, multiplier: float = 1.5
) -> DataFrame:
    """Return each group's value count, IQR fences, and outlier counts against both its own and the global fences."""
    histogram = Histogram.of(df, _nan_to_null(column), [group_col])
    value = col("value")
    weight = col("weight")
    q1 = col("q1")
    q3 = col("q3")
    quartiles = (
        Histogram.of(histogram.counts, finite_or_null(value), weight=weight)
        .quantiles(q1=0.25, q3=0.75)
        .first()
    )
    global_rule = IqrRule("value", quartiles.q1, quartiles.q3, multiplier)
    group_fences = (
        histogram.mapped(finite_or_null(value))
        .quantiles(q1=0.25, q3=0.75)
        .select(
            group_col,
            (q1 - multiplier * (q3 - q1)).alias("lower_fence"),
            (q3 + multiplier * (q3 - q1)).alias("upper_fence"),
        )
    )
    is_group_outlier = _is_out_of_bounds(value, col("lower_fence"), col("upper_fence"))
    return (
        lookup(histogram.counts, group_fences, [group_col], nulls_match=True)
        .groupBy(group_col)
        .agg(
            F.sum(weight).alias("value_count"),
            F.max("lower_fence").alias("lower_fence"),
            F.max("upper_fence").alias("upper_fence"),
            F.sum(when(is_group_outlier, weight).otherwise(0)).alias("outlier_rows"),
            F.sum(when(global_rule.flags(), weight).otherwise(0)).alias(
                "global_outlier_rows"
            ),
        )
    )
