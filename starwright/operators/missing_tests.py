"""Statistical tests for the missingness mechanism of a column.

Verdicts use the standard terms: missing completely at random (``mcar``), missing depending on observed
values (``mar``), and missing depending on the missing value itself (``mnar``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    concat,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    log,
    nullif,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
    zeroifnull,
)

from starwright.functions.logic import first_matching_label, is_true
from starwright.functions.numbers import number
from starwright.functions.probability import chi_square_tail, student_t_two_sided
from starwright.operators.features import fit_scalers
from starwright.operators.joins import lookup
from starwright.operators.missingness import count_missing
from starwright.operators.profiling import Distributions
from starwright.operators.quantiles import unpivot_numeric
from starwright.sources.workspace import materialize

# The p-value below which a test is significant, and the p-value cutoff for each star rating.
SIGNIFICANCE_LEVEL = 0.05
SIGNIFICANCE_STARS = {"***": 0.001, "**": 0.01, "*": 0.05}
# McFadden pseudo R-squared thresholds above which the predictors explain missingness strongly or weakly.
MAR_THRESHOLDS = {"strong_mar": 0.1, "weak_mar": 0.02}


def _count_missing_with_totals(
    df: DataFrame, columns: Sequence[str], group_col: str
) -> DataFrame:
    """Count missing values per column and level of ``group_col``, and join each column's totals."""
    # One zero-count row per column keeps every column in the result, even for an empty table.
    zero_counts = count_missing(df.limit(0), columns)
    counts = materialize(
        count_missing(df, columns, [group_col]).unionByName(
            zero_counts, allowMissingColumns=True
        ),
        "counts",
    )
    totals = counts.groupBy("column_name").agg(
        F.sum("row_count").alias("total_rows"),
        F.sum("missing_count").alias("total_missing"),
        count_if(col("row_count") > 0).alias("levels"),
        F.min(group_col).alias("least_level"),
    )
    return lookup(counts, totals, ["column_name"], "inner")


def chi_square_tests(
    df: DataFrame, columns: Sequence[str], group_col: str
) -> DataFrame:
    """Run Pearson's chi-square test of independence between each column's missingness and ``group_col``.

    Null is treated as a separate level. Yates' correction is applied at one degree of freedom. With zero
    degrees of freedom, the statistic is 0 and the p-value is 1.
    """
    rate = try_divide("total_missing", "total_rows")
    row_count = col("row_count")
    dof = when((rate > 0) & (rate < 1), col("levels") - 1).otherwise(0)
    residual = greatest(
        F.abs(col("missing_count") - row_count * rate)
        - when(dof == 1, 0.5).otherwise(0.0),
        lit(0.0),
    )
    # A level's missing and non-missing counts have the same absolute residual, so one term covers both.
    chi2_term = zeroifnull(
        try_divide(residual * residual, row_count * rate * (1 - rate))
    )
    p_value = col("p_value")
    return (
        _count_missing_with_totals(df, columns, group_col)
        .groupBy("column_name", dof.alias("dof"))
        .agg(F.sum(chi2_term).alias("chi2"))
        .withColumn(
            "p_value",
            when(col("dof") > 0, chi_square_tail(col("chi2"), col("dof"))).otherwise(
                1.0
            ),
        )
        .select(
            "column_name",
            bround("chi2", 4).alias("chi2"),
            "dof",
            bround(p_value, 6).alias("p_value"),
            first_matching_label({"mar": p_value < SIGNIFICANCE_LEVEL}, "mcar").alias(
                "verdict"
            ),
            first_matching_label(
                {stars: p_value < alpha for stars, alpha in SIGNIFICANCE_STARS.items()},
                "ns",
            ).alias("significance"),
        )
    )


def _max_log_likelihood(missing_count: Column, row_count: Column) -> Column:
    """Return the Bernoulli log-likelihood at the observed rate, ``missing_count / row_count``."""
    missing_term, present_term = (
        zeroifnull(n * log(try_divide(n, row_count)))
        for n in (missing_count, row_count - missing_count)
    )
    return missing_term + present_term


def _evaluate_fit(fits_df: DataFrame) -> DataFrame:
    """Compute McFadden's pseudo R-squared and a verdict from each fit's ``log_likelihood``."""
    null_log_likelihood = _max_log_likelihood(col("missing_count"), col("row_count"))
    pseudo_r2 = 1 - try_divide("log_likelihood", null_log_likelihood)
    mar_conditions = {
        verdict: pseudo_r2 > threshold for verdict, threshold in MAR_THRESHOLDS.items()
    }
    return fits_df.select(
        "column_name",
        "row_count",
        "missing_count",
        col("predictor_count").cast("long"),
        bround(pseudo_r2, 4).alias("pseudo_r2"),
        first_matching_label(
            {"failed": isnull(pseudo_r2), **mar_conditions}, "mcar"
        ).alias("verdict"),
    )


def fit_logit_on_group(
    df: DataFrame, columns: Sequence[str], group_col: str
) -> DataFrame:
    """Fit a logistic regression of each column's missingness on the one-hot encoded ``group_col``.

    The lowest level and null form the reference category. The model is saturated, so its maximum likelihood
    is computed directly from the counts, even when a level is always or never missing.
    """
    indicator = nullif(group_col, "least_level").alias("indicator")
    row_count = F.sum("row_count").alias("row_count")
    missing_count = F.sum("missing_count").alias("missing_count")
    return _evaluate_fit(
        _count_missing_with_totals(df, columns, group_col)
        .groupBy("column_name", indicator)
        .agg(row_count, missing_count)
        .groupBy("column_name")
        .agg(
            row_count,
            missing_count,
            count("indicator").alias("predictor_count"),
            F.sum(_max_log_likelihood(col("missing_count"), col("row_count"))).alias(
                "log_likelihood"
            ),
        )
    )


def fit_logit_on_features(
    df: DataFrame,
    target_name: str,
    missing_col: str,
    numeric_cols: Sequence[str],
    index_col: str,
) -> DataFrame:
    """Fit an unregularised logistic regression of the boolean ``missing_col`` on numeric and categorical features.

    Numeric features are median-imputed and standardised. ``index_col`` comes from ``features.index_categories``
    and is one-hot encoded. Returns one row, with ``target_name`` as its ``column_name``.
    """
    level_counts = materialize(
        df.groupBy(index_col).agg(
            count("*").alias("row_count"), count_if(missing_col).alias("missing_count")
        ),
        "levels",
    )
    # A level that is always or never missing is perfectly separated and, in the limit, adds nothing to the
    # log-likelihood. Excluding it gives that limit without a diverging coefficient.
    mixed_levels = level_counts.filter(
        col("missing_count").between(1, col("row_count") - 1)
    )
    training_count, max_index = mixed_levels.agg(
        F.sum("row_count"), F.max(index_col)
    ).first()
    log_likelihood = 0.0
    if training_count:
        scalers = fit_scalers(Distributions(df, numeric_cols)) if numeric_cols else []
        training_df = lookup(
            df, mixed_levels.select(index_col), [index_col], "left_semi"
        ).select(
            col(missing_col).cast("double").alias("label"),
            col(index_col).alias(
                "level",
                metadata={"ml_attr": {"type": "nominal", "num_vals": max_index + 2}},
            ),
            *(scaler.feature().alias(scaler.column) for scaler in scalers),
        )
        log_likelihood = -training_count * _minimize_log_loss(training_df, numeric_cols)
    return _evaluate_fit(
        level_counts.agg(
            lit(target_name).alias("column_name"),
            zeroifnull(F.sum("row_count")).alias("row_count"),
            zeroifnull(F.sum("missing_count")).alias("missing_count"),
            (count_if(col(index_col) > 0) + len(numeric_cols)).alias("predictor_count"),
            number(log_likelihood).alias("log_likelihood"),
        )
    )


def _minimize_log_loss(training_df: DataFrame, numeric_cols: Sequence[str]) -> float:
    encoded_df = (
        OneHotEncoder(inputCol="level", outputCol="indicators")
        .fit(training_df)
        .transform(training_df)
    )
    assembled_df = VectorAssembler(
        inputCols=[*numeric_cols, "indicators"], outputCol="features"
    ).transform(encoded_df)
    model = LogisticRegression(regParam=0.0, maxIter=200, tol=1e-7).fit(assembled_df)
    return model.summary.objectiveHistory[-1]


def _numeric_moments(
    df: DataFrame, missing_col: str, numeric_cols: Sequence[str]
) -> DataFrame:
    def compute_moments(in_sample: Column) -> Column:
        value = when(in_sample, col("value"))
        return struct(
            count(value).alias("n"),
            avg(value).alias("mean"),
            var_samp(value).alias("variance"),
        )

    return (
        unpivot_numeric(df, numeric_cols, [missing_col])
        .groupBy(col("column_name").alias("predictor"))
        .agg(
            compute_moments(~col(missing_col)).alias("present"),
            compute_moments(col(missing_col)).alias("absent"),
        )
    )


def _indicator_moments(
    df: DataFrame, missing_col: str, category_col: str, prefix: str
) -> DataFrame:
    """Compute each indicator's mean and variance from counts, which avoids building a column per level."""
    is_missing = col(missing_col)
    present_count, missing_count, reference_level = df.agg(
        count_if(~is_missing), count_if(is_missing), F.min(category_col)
    ).first()

    def compute_moments(in_sample: Column, sample_size: int) -> Column:
        n = lit(sample_size).cast("long")
        proportion = try_divide(count_if(in_sample), n)
        variance = try_divide(proportion * (1 - proportion) * n, n - 1)
        return struct(
            n.alias("n"), proportion.alias("mean"), variance.alias("variance")
        )

    return (
        df.filter(col(category_col) != lit(reference_level))
        .groupBy(concat(lit(prefix), category_col).alias("predictor"))
        .agg(
            compute_moments(~is_missing, present_count).alias("present"),
            compute_moments(is_missing, missing_count).alias("absent"),
        )
    )


def welch_tests(
    df: DataFrame,
    missing_col: str,
    numeric_cols: Sequence[str],
    category_col: str | None = None,
    prefix: str = "",
) -> DataFrame:
    """Run Welch's t-test on each predictor, comparing rows where the boolean ``missing_col`` is false and true.

    The predictors are ``numeric_cols`` and an indicator, named ``prefix`` plus the level, for every level of
    ``category_col`` except the lowest. A predictor is omitted if either sample has no values for it.
    """
    moments = _numeric_moments(df, missing_col, numeric_cols)
    if category_col:
        moments = moments.unionByName(
            _indicator_moments(df, missing_col, category_col, prefix)
        )
    present = col("present")
    absent = col("absent")
    present_sq_error, absent_sq_error = (
        try_divide(sample["variance"], sample["n"]) for sample in (present, absent)
    )
    sq_error = present_sq_error + absent_sq_error
    dof_denominator = try_divide(present_sq_error**2, present["n"] - 1) + try_divide(
        absent_sq_error**2, absent["n"] - 1
    )
    return (
        moments.filter((present["n"] > 0) & (absent["n"] > 0))
        .select(
            "predictor",
            present["mean"].alias("mean_present"),
            absent["mean"].alias("mean_missing"),
            try_divide(present["mean"] - absent["mean"], sqrt(sq_error)).alias(
                "t_value"
            ),
            try_divide(sq_error**2, dof_denominator).alias("dof"),
        )
        .withColumn("p_value", student_t_two_sided(col("t_value"), col("dof")))
        .withColumns(
            {
                "p_value": bround("p_value", 4),
                "significant": is_true(col("p_value") < SIGNIFICANCE_LEVEL),
            }
        )
    )
