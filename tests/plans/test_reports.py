"""Tests for the audit logs and reports that individual jobs write alongside their results."""

import pytest

from starwright.plans import amount_outliers, value_repairs
from starwright.plans import marketplace as m
from tests.support import assert_same_rows, read_report


@pytest.mark.parametrize(
    ("job", "statistics"),
    [
        (
            amount_outliers.outlier_iqr,
            {"q1": lambda x: x.quantile(0.25), "q3": lambda x: x.quantile(0.75)},
        ),
        (
            amount_outliers.outlier_zscore,
            {"mean_value": lambda x: x.mean(), "stddev_value": lambda x: x.std()},
        ),
        (
            amount_outliers.outlier_modified_z,
            {"median_deviation": lambda x: (x - x.median()).abs().median()},
        ),
    ],
)
def test_outlier_job_reports_statistics_and_counts(
    spark, odd, tmp_path, job, statistics
):
    outliers = job(spark, odd, str(tmp_path)).toPandas()
    items = m.read_table(spark, odd, m.ITEM).toPandas()
    report = {row["column_name"]: row for row in read_report(tmp_path / "statistics")}
    assert set(report) == set(m.AMOUNT_COLUMNS) and len(outliers)
    for column, row in report.items():
        assert int(row["outlier_count"]) == (outliers.column_name == column).sum()
        for name, statistic in statistics.items():
            assert float(row[name]) == pytest.approx(statistic(items[column]))


def test_outlier_scorecard_reports_each_method_and_consensus(spark, odd, tmp_path):
    votes = amount_outliers.outlier_consensus(spark, odd, str(tmp_path)).toPandas()
    expected = {
        **votes[list(amount_outliers.VOTING_METHODS)].sum(),
        "consensus": votes.is_outlier.sum(),
    }
    assert {
        row["method"]: int(row["flagged"])
        for row in read_report(tmp_path / "scorecard")
    } == expected


@pytest.mark.parametrize(
    ("job", "raw"),
    [
        (value_repairs.impute_global, "raw_products"),
        (value_repairs.impute_grouped, "raw_order_items"),
        (value_repairs.impute_constant_and_flag, "raw_products"),
        (value_repairs.impute_order_times, "raw_orders"),
    ],
)
def test_imputation_logs_every_imputed_value(spark, odd, tmp_path, job, raw):
    nulls_after = job(spark, odd, str(tmp_path)).toPandas().isna().sum()
    imputed_counts = (
        m.with_parsed_times(m.read_input(spark, odd, raw)).toPandas().isna().sum()
        - nulls_after
    )
    log = (
        spark.read.parquet(f"{tmp_path}/audit_log")
        .filter("action = 'changed'")
        .toPandas()
    )
    assert len(log) and dict(log.column_name.value_counts()) == dict(
        imputed_counts[imputed_counts > 0]
    )
    assert (
        log.value_before.isna().all()
        and log.value_after.notna().all()
        and log.reason.str.contains("strategy").all()
    )


@pytest.mark.parametrize(
    "job", [value_repairs.standardize_cities, value_repairs.canonicalize_cities]
)
def test_city_repair_logs_every_change(spark, odd, tmp_path, job):
    changed = job(spark, odd, str(tmp_path)).filter("city_before != city_after")
    log = spark.read.parquet(f"{tmp_path}/audit_log").select(
        "table_name", "value_before", "value_after"
    )
    assert_same_rows(log, changed.select("table_name", "city_before", "city_after"))
    assert not log.isEmpty()


def test_deduplication_logs_every_removed_row(spark, odd, tmp_path):
    deduped = value_repairs.dedupe_order_items(spark, odd, str(tmp_path)).toPandas()
    removed_count = (
        spark.read.parquet(f"{tmp_path}/audit_log").filter("action = 'removed'").count()
    )
    assert (
        removed_count
        == deduped.removed_count.sum()
        == m.read_table(spark, odd, m.ITEM).count() - len(deduped)
        > 0
    )
