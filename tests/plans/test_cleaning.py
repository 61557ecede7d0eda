"""Tests for the invariants of the cleaned tables and the outputs of the cleaning jobs."""

from functools import partial

import pytest
from pyspark.sql.functions import isnull

from starwright.catalog import JOBS
from starwright.operators.audit import audit_log
from starwright.operators.matching import apply_corrections
from starwright.plans import (
    cleaning,
    cleaning_reports,
    cleaning_sql,
    deletions,
    value_repairs,
)
from starwright.plans import cleaning_steps as steps
from starwright.plans import marketplace as m
from starwright.plans.tuning import TuningConfig
from starwright.sources import files
from starwright.sources.workspace import new_scratch_path
from tests import odd_marketplace
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    read_report,
)


@pytest.fixture(scope="module")
def cleaned(spark, odd, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("cleaned")
    cleaning.clean_raw_tables(spark, odd, str(output_dir))
    return output_dir


@pytest.mark.parametrize("table", m.TABLES)
def test_cleaned_table_matches_reference_sql(spark, odd, cleaned, table):
    columns = ", ".join(
        column for column in m.get_used_columns(table) if column not in m.AMOUNT_COLUMNS
    )
    sql = f"{cleaning_sql.WITH_CLEANING_STEPS} SELECT {columns} FROM {cleaning_sql.CLEANED_TABLES[table]}"
    assert_matches_sql(m.read_table(spark, str(cleaned), table), odd, sql)


def test_cleaned_tables_satisfy_completeness_chronology_and_referential_integrity(
    spark, cleaned
):
    tables = {
        name: df.toPandas() for name, df in m.read_tables(spark, str(cleaned)).items()
    }
    orders = tables[m.ORDER]
    assert (
        len(orders)
        and orders.notna().all(axis=None)
        and "canceled" not in set(orders.order_status)
    )
    assert (orders[m.APPROVAL_TIME] <= orders[m.CARRIER_TIME]).all()
    assert (
        orders[m.CARRIER_TIME]
        <= orders[[m.DELIVERY_TIME, m.ESTIMATED_DELIVERY_TIME]].min(axis=1)
    ).all()
    assert set(orders.order_id) == set(tables[m.ITEM].order_id)
    assert set(tables[m.PRODUCT][m.CATEGORY_NAME]) <= set(
        tables[m.CATEGORY][m.CATEGORY_NAME]
    )


def test_audit_log_and_reports_reconcile_with_row_counts(spark, odd, cleaned):
    log = spark.read.parquet(f"{cleaned}/audit_log").toPandas()
    assert (
        log[["step", "row_key", "reason", "run_time"]].notna().all(axis=None)
        and log.run_time.nunique() == 1
    )
    assert set(log[log.action == "removed"].step) == set(cleaning.DELETING_STEPS)
    for table in m.TABLES:
        actions = log[log.table_name == table].action
        row_delta = (
            m.read_table(spark, str(cleaned), table).count()
            - m.read_table(spark, odd, table).count()
        )
        assert row_delta == (actions == "added").sum() - (actions == "removed").sum()
    removals = read_report(cleaned / "rows_removed")
    summary = read_report(cleaned / "audit_summary")
    assert (
        sum(int(row["rows_removed"]) for row in removals)
        == (log.action == "removed").sum()
    )
    assert {row["step"]: int(row["changes"]) for row in summary} == dict(
        log.step.value_counts()
    )
    assert [int(row["changes"]) for row in summary] == log.step.value_counts().tolist()
    assert [
        row["pct_after"] for row in read_report(cleaned / "missing_before_after")
    ] == ["0.0"] * 3


def test_only_outlier_amounts_are_clipped_and_logged(spark, sample, tmp_path):
    before = (
        connect_duckdb(sample)
        .sql(
            f"{cleaning_sql.WITH_CLEANING_STEPS} FROM {cleaning_sql.CLEANED_TABLES[m.ITEM]}"
        )
        .df()
    )
    after = cleaning.cleaned_order_items(spark, sample, str(tmp_path)).toPandas()
    log = (
        spark.read.parquet(f"{tmp_path}/audit_log")
        .filter("step = 'winsorize'")
        .toPandas()
    )
    assert (
        after.price.max()
        == pytest.approx(before.price.quantile(0.99))
        != before.price.max()
    )
    for column, raw_column in zip(m.AMOUNT_COLUMNS, steps.RAW_AMOUNT_COLUMNS):
        assert sorted(after[raw_column].dropna()) == sorted(before[column].dropna())
        old, new = (
            log[log.column_name == column][field].astype(float)
            for field in ("value_before", "value_after")
        )
        assert sorted([*after[column].dropna(), *old]) == sorted(
            [*before[column].dropna(), *new]
        )
        assert new.tolist() == pytest.approx(
            old.clip(*before[column].quantile([0.01, 0.99])).tolist()
        )


def test_fused_cascade_audit_log_matches_sequential_steps(spark, odd, cleaned):
    blocked_cities, aliases = (
        m.read_input(spark, odd, name) for name in ("blocked_cities", "city_aliases")
    )
    tables = m.read_audited(spark, odd)
    tables[m.PRODUCT] = apply_corrections(
        tables[m.PRODUCT], m.CATEGORY_NAME, steps.find_category_corrections(tables)
    )
    for step in (
        steps.promote_or_drop_categories,
        steps.repair_seller_cities,
        steps.delete_invalid_customers,
        partial(steps.delete_blocked_sellers, blocked_cities=blocked_cities),
        steps.normalize_order_dates,
        lambda tables: {name: table.materialized() for name, table in tables.items()},
        steps.delete_shipped_before_purchase,
        steps.delete_canceled_orders,
        steps.impute_order_times,
        steps.delete_incomplete_orders,
        steps.delete_uncategorized_products,
        steps.standardize_cities,
        partial(steps.canonicalize_cities, aliases=aliases),
        steps.normalize_category_labels,
        lambda tables: {
            **tables,
            m.ITEM: steps.winsorize_items(tables[m.ITEM])[0].drop(*steps.VOTE_COLUMNS),
        },
        steps.repair_chronology,
        steps.dedupe_categories,
    ):
        tables = step(tables)
    fused_log = spark.read.parquet(f"{cleaned}/audit_log")
    assert_same_rows(
        fused_log.drop("run_time"), audit_log(tables.values()).drop("run_time")
    )


def test_audit_summary_matches_log_and_cleans_up_scratch_tables(
    spark, sample, tmp_path
):
    scratch_dir = new_scratch_path(spark, "any").rpartition("/")[0]
    files_before = files.list_names(spark, scratch_dir)
    summary = cleaning_reports.clean_audit_summary(
        spark, sample, str(tmp_path)
    ).toPandas()
    assert files.list_names(spark, scratch_dir) == files_before
    assert summary.entries.sum() == spark.read.parquet(f"{tmp_path}/audit_log").count()
    assert (
        summary.entries.is_monotonic_decreasing
        and set(summary.step) < set(JOBS)
        and summary.step.nunique() == 17
    )
    assert set(summary.action[summary.columns_affected.isna()]) == {
        "deleted",
        "promoted",
    }

    amounts = (
        connect_duckdb(sample)
        .sql(
            f"{cleaning_sql.WITH_CLEANING_STEPS} SELECT price, freight_value FROM items_7"
        )
        .df()
    )
    (low, q1, median, q3, high), tolerance = (
        amounts.quantile([0.01, 0.25, 0.5, 0.75, 0.99]).to_numpy(),
        1e-9,
    )
    is_iqr_outlier = (
        (amounts - (q1 + q3) / 2).abs() > 3.5 * (q3 - q1) + tolerance
    ).any(axis=1)
    is_z_outlier = (
        0.6745 * (amounts - median).abs() / (amounts - median).abs().median()
        > 3.5 + tolerance
    ).any(axis=1)
    clip_counts = ((amounts < low) | (amounts > high)).sum(axis=1)
    (winsorize_row,) = summary[summary.step == "winsorize_amounts"].itertuples()
    assert (
        clip_counts[is_iqr_outlier & is_z_outlier].sum()
        == winsorize_row.rule_entries
        <= winsorize_row.entries
    )
    assert winsorize_row.entries <= clip_counts[is_iqr_outlier | is_z_outlier].sum()


def test_order_timestamps_round_trip_with_custom_date_format(spark, odd, tmp_path):
    orders = cleaning.clean_raw_tables(
        spark, odd, str(tmp_path), TuningConfig(date_format="dd.MM.yyyy, HH:mm:ss")
    )
    assert_matches_sql(orders, odd, cleaning_sql.CLEANED_ORDERS)
    assert {
        row[m.PURCHASE_TIME][10:12]
        for row in read_report(tmp_path / "cleaned_orders.csv")
    } == {", "}


def test_delete_orphans_writes_remaining_rows_and_is_idempotent(spark, odd, tmp_path):
    deleted = deletions.delete_orphans(spark, odd, f"{tmp_path}/first").toPandas()
    unchanged = {
        name: odd_marketplace.tables()[name]
        for name in ("raw_customers", "raw_sellers", "raw_categories")
    }
    rerun_dir = odd_marketplace.write(tmp_path / "again", unchanged)
    for table in (m.PRODUCT, m.ORDER, m.ITEM):
        remaining_df = spark.read.parquet(f"{tmp_path}/first/tables/{table}")
        assert (
            remaining_df.count() + (deleted.table_name == table).sum()
            == m.read_table(spark, odd, table).count()
        )
        remaining_df.write.parquet(f"{rerun_dir}/raw_{m.STORAGE_NAMES[table]}.parquet")
    assert sum(
        int(row["rows_removed"]) for row in read_report(tmp_path / "first/rows_removed")
    ) == len(deleted)
    assert deletions.delete_orphans(spark, rerun_dir).isEmpty()


def test_orders_without_items_are_kept_when_no_cascade_is_triggered(spark, tmp_path):
    tables = odd_marketplace.tables()
    tables["blocked_cities"] = ["nowhere"]
    tables["raw_products"] = [("never sold", "one_off", *[None] * 7)]
    source_dir = odd_marketplace.write(tmp_path, tables)
    assert deletions.delete_blocked_sellers(spark, source_dir).isEmpty()
    assert_same_rows(
        deletions.category_promote_or_drop(spark, source_dir),
        [(m.PRODUCT, "deleted", "never sold", None)],
    )


def test_repair_jobs_report_unrepairable_values(spark, odd, tmp_path):
    sellers = value_repairs.repair_seller_cities(spark, odd, str(tmp_path)).toPandas()
    invalid_cities = set(sellers[sellers.outcome == "invalid"].city_before)
    assert {
        row["city"] for row in read_report(tmp_path / "invalid_cities")
    } == invalid_cities
    assert (
        spark.read.parquet(f"{tmp_path}/audit_log").count()
        == (sellers.outcome == "repaired").sum()
    )

    failed_count = (
        value_repairs.normalize_order_dates(spark, odd, str(tmp_path))
        .toPandas()
        .failed_count.sum()
    )
    assert (
        sum(int(row["failed_count"]) for row in read_report(tmp_path / "failed_dates"))
        == failed_count
    )
    assert (
        spark.read.parquet(f"{tmp_path}/audit_log")
        .filter(isnull("value_after"))
        .count()
        == failed_count
    )
