"""Tests that an infinite amount does not affect other amounts. The two infinite values are synthetic."""

import math

import numpy as np
import pytest

from starwright.plans import amount_outliers, cleaning, profiles
from starwright.plans import marketplace as m
from starwright.plans.cleaning_sql import CLEANED_ITEMS
from tests import odd_marketplace
from tests.support import assert_same_rows, connect_duckdb, read_report

EXTRA_ITEMS_FILTER = "order_item_id > 100"


def build_tables_with_extra_items(output_dir, odd, price, freight):
    """Write the dirty tables plus two items that cleaning retains, one with ``price`` and one with ``freight``."""
    order_id, _, *other_fields = (
        connect_duckdb(odd).sql(CLEANED_ITEMS).order("ALL").fetchall()[0]
    )
    tables = odd_marketplace.tables()
    tables["raw_order_items"] += [
        (order_id, 101, *other_fields, price, 5.0),
        (order_id, 102, *other_fields, 20.0, freight),
    ]
    return odd_marketplace.write(output_dir, tables)


@pytest.fixture(scope="module")
def infinite(odd, tmp_path_factory):
    return build_tables_with_extra_items(
        tmp_path_factory.mktemp("infinite"), odd, math.inf, -math.inf
    )


@pytest.fixture(scope="module")
def missing(odd, tmp_path_factory):
    return build_tables_with_extra_items(
        tmp_path_factory.mktemp("missing"), odd, None, None
    )


@pytest.mark.parametrize(
    "job",
    [
        amount_outliers.outlier_iqr,
        amount_outliers.outlier_zscore,
        amount_outliers.outlier_modified_z,
    ],
)
def test_outlier_rules_flag_infinity_and_exclude_it_from_fitting(
    spark, infinite, missing, tmp_path, job
):
    outliers = job(spark, infinite, str(tmp_path))
    is_infinite = outliers.amount.isin(math.inf, -math.inf)
    assert_same_rows(
        outliers.filter(is_infinite).select("column_name"),
        [("price",), ("freight_value",)],
    )
    assert_same_rows(outliers.filter(~is_infinite), job(spark, missing))
    assert "NaN" not in str(read_report(tmp_path / "statistics"))


def test_scaling_maps_infinity_to_range_bounds(spark, infinite, missing):
    scaled = profiles.scale_amounts(spark, infinite)
    is_original = f"({EXTRA_ITEMS_FILTER}) IS NOT TRUE"
    assert_same_rows(
        scaled.filter(is_original),
        profiles.scale_amounts(spark, missing).filter(is_original),
    )
    values = scaled.toPandas().set_index("order_item_id")
    assert (values.price_scaled[101], values.freight_scaled[102]) == (
        values.price_scaled.drop(101).max(),
        values.freight_scaled.drop(102).min(),
    )


@pytest.mark.parametrize(
    ("job", "score"),
    [
        (amount_outliers.outlier_isolation_forest, "score"),
        (amount_outliers.outlier_local_factor, "factor"),
    ],
)
def test_multivariate_scores_stay_finite(spark, infinite, job, score):
    scored = job(spark, infinite).toPandas()
    assert np.isfinite(scored[score]).all() and 0 < scored.is_outlier.mean() < 0.06


def test_cleaning_clips_infinity(spark, infinite):
    items = cleaning.cleaned_order_items(spark, infinite)
    assert items.filter(EXTRA_ITEMS_FILTER).count() == 2
    assert np.isfinite(items.select(*m.AMOUNT_COLUMNS).fillna(0).toPandas()).all(
        axis=None
    )
    assert items.filter("isnan(price) OR isnan(freight_value)").isEmpty()
