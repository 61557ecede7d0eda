"""The diagnosis job: analyse missing values, missingness mechanisms, skewness and outliers in one run."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from starwright.functions.logic import first_matching_label
from starwright.operators.joins import stack
from starwright.operators.outliers import summarize_rules, summarize_votes
from starwright.operators.profiling import Distributions, profile_skew
from starwright.plans import marketplace as m
from starwright.plans import missing_values
from starwright.plans.amount_outliers import (
    VOTING_METHODS,
    dearest_outliers,
    fit_amount_fences,
    add_amount_outlier_votes,
)
from starwright.plans.tuning import DEFAULT_TUNING, TuningConfig
from starwright.session import map_concurrently, run_concurrently
from starwright.sources.csv_files import write_csv, write_report
from starwright.sources.workspace import materialize, new_scratch_path, scratch_scope


def _to_findings(
    results_df: DataFrame,
    test_name: str,
    statistic_col: str,
    subject_col: str | Column = "column_name",
) -> DataFrame:
    selected_df = results_df.select(
        lit(test_name), subject_col, col(statistic_col).cast("double"), "verdict"
    )
    return selected_df.toDF("test_name", "subject", "statistic", "verdict")


def _diagnose_order_times(
    spark: SparkSession, source: str, output: str
) -> list[DataFrame]:
    missing_values.missing_summary(spark, source, output)
    write_csv(
        missing_values.missing_by_status(spark, source), f"{output}/missing_by_status"
    )
    return [
        _to_findings(
            missing_values.missing_chi_square(spark, source), "chi_square", "chi2"
        ),
        _to_findings(
            missing_values.missing_logit_orders(spark, source), "logit", "pseudo_r2"
        ),
    ]


def _diagnose_categories(
    spark: SparkSession, source: str, output: str
) -> list[DataFrame]:
    observations_df = missing_values.build_category_observations(spark, source)
    logit_df, welch_tests_df = run_concurrently(
        spark,
        lambda: missing_values.fit_category_logit(observations_df),
        lambda: materialize(
            missing_values.run_category_welch_tests(observations_df), "welch-tests"
        ),
    )
    write_csv(welch_tests_df, f"{output}/welch_tests")
    significant_count = count_if("significant")
    verdict = first_matching_label(
        {"possible_mnar": significant_count > 0}, "no_signal"
    )
    welch_summary_df = welch_tests_df.agg(
        significant_count.alias("signals"), verdict.alias("verdict")
    )
    return [
        _to_findings(logit_df, "logit", "pseudo_r2"),
        _to_findings(welch_summary_df, "welch", "signals", lit(m.CATEGORY_NAME)),
    ]


def _diagnose_amounts(
    spark: SparkSession, source: str, output: str, tuning: TuningConfig
) -> list[DataFrame]:
    items_df = m.read_table(spark, source, m.ITEM).select(
        *m.ITEM_KEY, "product_id", *m.AMOUNT_COLUMNS
    )
    distributions = Distributions(items_df, m.AMOUNT_COLUMNS)
    votes_df = materialize(
        add_amount_outlier_votes(items_df, distributions, tuning), "votes"
    )
    reports = {
        "outlier_scorecard": summarize_votes(votes_df, VOTING_METHODS),
        "outlier_fences": summarize_rules(
            items_df, fit_amount_fences(distributions, tuning)
        ),
        "dearest_outliers": dearest_outliers(votes_df),
    }
    map_concurrently(
        spark, lambda name: write_report(reports[name], f"{output}/{name}"), reports
    )
    wide_counts_df = votes_df.agg(
        count_if("by_iqr").alias("iqr"), count_if("by_modified_z").alias("modified_z")
    )
    counts_df = wide_counts_df.unpivot(
        [], wide_counts_df.columns, "method", "flagged"
    ).withColumn("verdict", lit(None))
    skewness_df = _to_findings(profile_skew(distributions), "skewness", "skewness")
    return [skewness_df, _to_findings(counts_df, "outliers", "flagged", "method")]


def diagnose_raw_tables(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tuning: TuningConfig = DEFAULT_TUNING,
) -> DataFrame:
    """Summarise missing values, test their missingness mechanism, measure skewness and count outliers.

    Writes ``missing_summary``, ``missing_by_status``, ``welch_tests``, ``outlier_scorecard``, ``outlier_fences``,
    ``dearest_outliers`` and ``findings``. Returns the findings: one statistic and verdict per test and subject.
    """
    output = output or new_scratch_path(spark, "diagnosis")
    diagnostics = (
        _diagnose_order_times,
        _diagnose_categories,
        partial(_diagnose_amounts, tuning=tuning),
    )
    with scratch_scope(spark) as persist_result:
        results = map_concurrently(
            spark, lambda diagnose: diagnose(spark, source, output), diagnostics
        )
        findings_df = persist_result(
            stack(df for dfs in results for df in dfs), "findings"
        )
    write_report(findings_df, f"{output}/findings", "test_name", "subject")
    return findings_df
