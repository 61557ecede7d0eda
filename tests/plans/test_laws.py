"""Tests for cross-job invariants that must hold for any input data."""

from pathlib import Path

import pytest
from pyspark.sql.functions import lower, trim

from starwright.plans import cleaning, cleaning_reports, value_repairs, warehouse
from starwright.plans import marketplace as m
from starwright.plans.sales_star import FACT_TABLE
from starwright.plans.tuning import DEFAULT_TUNING, LENIENT_TUNING, STRICT_TUNING
from starwright.session import run_concurrently


@pytest.fixture(scope="module")
def results(spark, sample, tmp_path_factory):
    """Return the cleaned items, the resulting fact count, the order lineage and the settings comparison."""
    output_dir = str(tmp_path_factory.mktemp("cleaned"))

    def clean_and_build():
        cleaning.clean_raw_tables(spark, sample, output_dir)
        return (
            m.read_cleaned(spark, output_dir, m.ITEM).toPandas(),
            warehouse.build_star(spark, output_dir)[FACT_TABLE].count(),
        )

    build_result, *reports = run_concurrently(
        spark,
        clean_and_build,
        lambda: cleaning_reports.order_lineage(spark, sample).toPandas(),
        lambda: cleaning_reports.compare_job_settings(spark, sample)
        .toPandas()
        .set_index("setting"),
    )
    return *build_result, *reports


def test_lineage_reconciles_with_cleaned_items_and_facts(results):
    items, fact_count, lineage, _ = results
    assert (lineage.cleaned_items.sum(), lineage.fact_count.sum()) == (
        len(items),
        fact_count,
    )
    assert ((lineage.outcome == "loaded") == (lineage.fact_count > 0)).all()
    assert ((lineage.outcome == "deleted") == lineage.removed_by.notna()).all()


def test_settings_comparison_matches_contamination_rates_and_default_totals(results):
    items, _, _, comparison = results
    assert comparison.loc[
        "default", ["price_total", "freight_total"]
    ].tolist() == pytest.approx(items[list(m.AMOUNT_COLUMNS)].sum().tolist())
    max_ties = items.groupby(list(m.AMOUNT_COLUMNS), dropna=False).size().max()
    for name, tuning in {
        "default": DEFAULT_TUNING,
        "strict": STRICT_TUNING,
        "lenient": LENIENT_TUNING,
    }.items():
        row = comparison.loc[name]
        assert (
            abs(row.forest_rows - tuning.forest_contamination * len(items))
            <= len(items) / 1000 + 1 + max_ties
        )
        assert (
            row.outlier_rows * tuning.min_votes
            <= row.iqr_rows + row.modified_z_rows + row.forest_rows
        )


def test_no_city_aliases_are_suggested_after_adding_suggestions(
    spark, sample, tmp_path
):
    for name in ("raw_customers", "raw_sellers"):
        (tmp_path / f"{name}.parquet").symlink_to(
            Path(sample, f"{name}.parquet").absolute()
        )
    existing = m.read_input(spark, sample, "city_aliases")
    suggested = value_repairs.suggested_city_aliases(spark, sample)
    existing.unionByName(suggested.drop("row_count")).write.parquet(
        f"{tmp_path}/city_aliases.parquet"
    )
    assert (
        not suggested.isEmpty()
        and value_repairs.suggested_city_aliases(spark, str(tmp_path)).isEmpty()
    )
    assert suggested.join(
        existing.select(lower(trim("spelling")).alias("spelling")), "spelling"
    ).isEmpty()
