"""Tests for warehouse builds, incremental loads and restarts."""

import re

import pytest
from pyspark.sql.functions import col

from starwright.operators import joins, numbering
from starwright.plans import end_to_end, sales_star, warehouse, warehouse_sql
from starwright.plans import marketplace as m
from starwright.plans.sales_star import SALES_STAR
from starwright.plans.tuning import TuningConfig
from starwright.sources.workspace import materialize
from tests import odd_marketplace
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    read_report,
    collect_sorted_rows,
    settings,
    collect_column,
)


def stop(*arguments, **options):
    raise InterruptedError


def test_build_star_schema_writes_reconciliation_and_violation_reports(
    spark, odd, tmp_path
):
    row_counts = dict(
        collect_sorted_rows(
            warehouse.build_star_schema(spark, odd, str(tmp_path)).select(
                "table_name", "row_count"
            )
        )
    )
    for schema in SALES_STAR.schemas:
        expected_dtypes = [(field.name, field.type) for field in schema.fields]
        assert (
            spark.read.parquet(f"{tmp_path}/data/{schema.name}-*").dtypes
            == expected_dtypes
        )
    outcomes = {
        row["outcome"]: int(row["row_count"])
        for row in read_report(tmp_path / "reconciliation")
    }
    expected = dict(
        connect_duckdb(odd)
        .sql(warehouse_sql.ITEM_OUTCOMES)
        .select("outcome", "row_count")
        .fetchall()
    )
    expected["lost_to_key"] = expected.pop("repeated") + expected.pop("collapsed")
    assert (
        outcomes == expected and outcomes["loaded"] == row_counts[SALES_STAR.fact_name]
    )
    kinds = {
        row["constraint_kind"]
        for row in read_report(tmp_path / "constraint_violations")
    }
    assert kinds == {"max_length", "not_null", "unique"}


def test_location_ids_are_contiguous_and_deterministic(spark, odd):
    members = warehouse.location_dimensions(spark, odd)
    assert_same_rows(warehouse.location_dimensions(spark, odd), members)
    for dimension in (sales_star.DIM_CUSTOMER_LOCATION, sales_star.DIM_SELLER_LOCATION):
        ids = sorted(
            collect_column(
                members.filter(col("dimension") == dimension.name), "location_id"
            )
        )
        assert ids == list(range(dimension.first_id, dimension.first_id + len(ids)))


@pytest.fixture(scope="module")
def facts_and_catalog(spark, odd):
    tables = m.read_tables(spark, odd)
    return sales_star.build_facts(
        sales_star.fact_groups(tables)
    ), sales_star.build_category_members(tables)


def get_plan_without_broadcasts(spark, build_df):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        return build_df()._jdf.queryExecution().executedPlan()


def count_shuffles_with_column(plan, column):
    shuffles_column = (
        plan.nodeName() == "Exchange" and f"{column}#" in plan.output().toString()
    )
    return shuffles_column + sum(
        count_shuffles_with_column(plan.children().apply(n), column)
        for n in range(plan.children().size())
    )


def test_facts_are_shuffled_once_for_all_five_time_dimensions(
    spark, odd, facts_and_catalog
):
    star = warehouse.build_star(spark, odd)
    non_time_dim_count = len(SALES_STAR.dimensions) - len(sales_star.TIME_DIMENSIONS)
    for build_df in (
        lambda: SALES_STAR.with_ids(facts_and_catalog[0], star),
        lambda: SALES_STAR.joined(star, *SALES_STAR.dimensions),
    ):
        assert (
            count_shuffles_with_column(
                get_plan_without_broadcasts(spark, build_df), "price"
            )
            == non_time_dim_count + 1
        )


def test_load_scans_facts_twice_sorts_once_and_writes_each_table_once(
    facts_and_catalog, monkeypatch
):
    plans = []

    def materialize_spy(df, label):
        plans.append((label, df._jdf.queryExecution().optimizedPlan().toString()))
        return materialize(df, label)

    monkeypatch.setattr(numbering, "materialize", materialize_spy)
    SALES_STAR.load(
        facts_and_catalog[0],
        lambda name, df: materialize_spy(df, name),
        facts_and_catalog[1],
    )
    labels = [label for label, _ in plans]
    plan_text = "".join(plan for _, plan in plans)
    assert sorted(labels) == sorted(
        ["ordered", *(schema.name for schema in SALES_STAR.schemas)]
    )
    assert (
        len(re.findall(r"Relation \[.*outcome#", plan_text)) == 2
        and plan_text.count("Sort [") == 1
    )


def test_wide_table_is_unchanged_when_parent_keys_are_treated_as_skewed(
    spark, odd, monkeypatch
):
    monkeypatch.setattr(joins, "TASK_BYTES", 0)
    monkeypatch.setattr(joins, "TASK_ROWS_PER_KEY", 1)
    assert joins.has_skewed_key(m.read_table(spark, odd, m.SELLER), ["seller_id"])
    assert not joins.has_skewed_key(m.read_table(spark, odd, m.CATEGORY), ["line_no"])
    assert_matches_sql(
        warehouse.warehouse_base(spark, odd), odd, warehouse_sql.WIDE_ITEMS
    )


def test_wide_table_scans_each_input_once(spark, odd):
    plan = get_plan_without_broadcasts(
        spark, lambda: warehouse.warehouse_base(spark, odd)
    )
    assert (
        len(
            re.findall(
                r"FileScan parquet \[(?:order|product|seller|customer)_id",
                plan.toString(),
            )
        )
        == 5
    )
    assert count_shuffles_with_column(plan, "price") == 3


@pytest.fixture
def staged(spark, tmp_path, monkeypatch):
    """Provide a function that runs the end-to-end job with stubbed stages and returns the stages that ran."""
    source = odd_marketplace.write(tmp_path / "source", {"state_codes": ["AA"]})

    def stub_stage(spark, source, output, **options):
        with open(m.get_cleaned_path(output, m.ORDER), "a") as file:
            file.write("more")

    for stage in end_to_end.STAGES:
        monkeypatch.setitem(end_to_end.STAGES, stage, stub_stage)

    def run(**options):
        executed = end_to_end.run_stages(spark, source, f"{tmp_path}/output", **options)
        return {stage for stage in executed if executed[stage]}

    return run


def test_finished_stages_are_skipped_until_their_input_changes(staged, tmp_path):
    assert staged() == set(end_to_end.STAGES)
    assert staged() == set()
    assert staged(stages=["cleaning"], force=True) == {"cleaning"}
    assert staged() == {"warehouse"}
    odd_marketplace.write(tmp_path / "source", {"state_codes": ["AA", "BB"]})
    assert staged() == set(end_to_end.STAGES)
    assert staged(tuning=TuningConfig(last_year=2030)) == set(end_to_end.STAGES)


def test_interrupted_stage_is_not_treated_as_complete(staged, monkeypatch):
    staged()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setitem(end_to_end.STAGES, "cleaning", stop)
        staged(stages=["cleaning"], force=True)
    with pytest.raises(RuntimeError, match="needs a finished cleaning stage"):
        staged(stages=["warehouse"])
    assert staged() == {"cleaning", "warehouse"}
