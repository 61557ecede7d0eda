"""Tests for exact quantiles, profiling and scaling, using NumPy as the reference."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from starwright.operators.features import fit_scalers, index_categories, one_hot_encode
from starwright.operators.profiling import (
    Distributions,
    estimate_distinct,
    profile_columns,
    profile_skew,
)
from starwright.operators.quantiles import Histogram
from tests.support import assert_same_rows, collect_sorted_rows, collect_column

PROBABILITIES = {
    "least": 0.0,
    "low": 0.01,
    "q1": 0.25,
    "median": 0.5,
    "high": 0.98,
    "greatest": 1.0,
}


@pytest.mark.parametrize("run_length", [1, 7, 64, 100_000])
def test_quantiles_are_exact_for_any_run_length(frame, run_length):
    rng = np.random.default_rng(5)
    groups = {
        "wide": rng.lognormal(size=1500),
        "tied": np.concatenate([np.full(400, 3.0), rng.integers(-20, 20, 401)]),
        "pair": np.array([-1e300, 1e300]),
        None: np.array([4.0]),
    }
    rows = [
        (group, float(value)) for group, values in groups.items() for value in values
    ] + [("void", None)]
    histogram = Histogram.of(frame("group string, x double", rows), col("x"), ["group"])

    quantiles_df = replace(histogram, run_length=run_length).quantiles(**PROBABILITIES)

    probabilities = list(PROBABILITIES.values())
    assert_same_rows(
        quantiles_df,
        [
            (group, *np.quantile(values, probabilities).tolist())
            for group, values in groups.items()
        ],
    )


def test_profiles_skip_nan_and_leave_undefined_statistics_null(frame):
    df = frame(
        "x double, void int",
        [(value, None) for value in (1.0, 3.0, 3.0, 1.0, 10.0, math.nan, None)],
    )
    assert_same_rows(
        profile_columns(Distributions(df, ["x", "void"])),
        [
            ("x", 7, 2, 3, 3.6, math.sqrt(13.8), 1.0, 1.0, 3.0, 3.0, 10.0, 1.0),
            ("void", 7, 7, 0, *[None] * 8),
        ],
    )


def test_profile_skew_uses_sample_skewness(frame):
    rows = [(1.0, 0.1, 1.0), (2.0, 0.1, 2.0), (3.0, 0.1, None), (10.0, 0.1, None)]
    df = frame("tail double, flat double, short double", rows)
    assert_same_rows(
        profile_skew(Distributions(df, df.columns)),
        [
            ("tail", 4.0, 2.5, 1.763632614803888, 1.6, "highly_skewed"),
            ("flat", 0.1, 0.1, 0.0, None, "not_positive"),
            ("short", 1.5, 1.5, None, None, "not_positive"),
        ],
    )


def test_scaling_uses_median_imputed_values(frame):
    df = frame(
        "x double, flat int, void double",
        [(x, 4, None) for x in (1.0, 2.0, 9.0, 30.0, None, math.nan)],
    )
    x_scaler, constant_scaler, all_null_scaler = fit_scalers(
        Distributions(df, df.columns)
    )
    imputed = np.array([1, 2, 9, 30, 5.5, 5.5])
    assert collect_column(df, x_scaler.scaled()) == pytest.approx(
        (imputed - imputed.mean()) / imputed.std()
    )
    assert collect_column(df, constant_scaler.scaled()) == [0.0] * 6
    assert collect_column(df, all_null_scaler.scaled()) == [None] * 6


def test_one_hot_encodes_first_category_and_null_as_zeros(frame):
    indexed_df, category_count = index_categories(
        frame("state string", ["b", "B", "Ab", "Abc", None, "b"]), "state", "index"
    )
    assert_same_rows(
        indexed_df.select(
            "state", one_hot_encode(col("index"), lit(category_count))
        ).distinct(),
        [
            ("Ab", [0, 0, 0]),
            ("Abc", [1, 0, 0]),
            ("B", [0, 1, 0]),
            ("b", [0, 0, 1]),
            (None, [0, 0, 0]),
        ],
    )


def test_duplicate_rows_do_not_change_distinct_estimate(spark):
    keys_df = spark.range(50_000)
    [(_, value_count, estimate)] = collect_sorted_rows(
        estimate_distinct(keys_df, ["id"])
    )
    assert value_count == 50_000 and estimate == pytest.approx(50_000, rel=0.05)
    assert collect_sorted_rows(
        estimate_distinct(keys_df.union(keys_df).repartition(3), ["id"])
    ) == [("id", 100_000, estimate)]
