"""Tests for missing-value summaries and statistical tests of missingness mechanisms."""

import math

import numpy as np
import pytest

from starwright.operators.features import index_categories
from starwright.operators.missing_tests import (
    chi_square_tests,
    fit_logit_on_features,
    fit_logit_on_group,
    welch_tests,
)
from starwright.operators.missingness import (
    count_incomplete_rows,
    count_missing_patterns,
    summarize_missing,
)
from tests.brute_force import pseudo_r2
from tests.support import assert_same_rows, collect_sorted_rows


def build_df_from_counts(frame, counts):
    rows = [
        (group, x)
        for group, (missing_count, present_count) in counts.items()
        for x in [None] * missing_count + [1] * present_count
    ]
    return frame("group string, x int", rows)


def test_status_uses_rounded_missing_percentage(spark):
    df = spark.range(100_000).selectExpr(
        "nullif(id, 0) AS rare", "if(id < 9996, NULL, 1) AS common", "id"
    )
    assert_same_rows(
        summarize_missing(df),
        [
            ("rare", 1, 99_999, 0.0, "OK", "bigint"),
            ("common", 9996, 90_004, 10.0, "High", "int"),
        ],
    )


def test_nan_is_missing_and_empty_string_is_not(frame):
    df = frame(
        "b string, a double", [("", 1.0), (None, math.nan), ("x", None), ("y", None)]
    )
    assert_same_rows(
        count_missing_patterns(df), [("", 1, 25.0), ("b,a", 1, 25.0), ("a", 2, 50.0)]
    )
    assert collect_sorted_rows(count_incomplete_rows(df)) == [(4, 3, 75.0)]
    assert collect_sorted_rows(count_incomplete_rows(df.limit(0))) == [(0, 0, None)]


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ({"a": (10, 20), None: (20, 10)}, (5.4, 1, 0.020137, "mar", "*")),
        ({"a": (10, 10), "b": (10, 11)}, (0.0, 1, 1.0, "mcar", "ns")),
        ({"a": (0, 10), "b": (5, 5), "c": (10, 0)}, (20.0, 2, 0.000045, "mar", "***")),
        ({"a": (0, 10), "b": (0, 5)}, (0.0, 0, 1.0, "mcar", "ns")),
        ({"a": (3, 10)}, (0.0, 0, 1.0, "mcar", "ns")),
        ({}, (0.0, 0, 1.0, "mcar", "ns")),
    ],
)
def test_chi_square(frame, counts, expected):
    assert_same_rows(
        chi_square_tests(build_df_from_counts(frame, counts), ["x"], "group"),
        [("x", *expected)],
    )


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ({"a": (10, 20), "b": (20, 10)}, (60, 30, 1, 0.0817, "weak_mar")),
        ({"a": (0, 5), "b": (5, 0)}, (10, 5, 1, 1.0, "strong_mar")),
        ({"a": (0, 5), None: (5, 0)}, (10, 5, 0, 0.0, "mcar")),
        ({"a": (0, 5), "b": (0, 5)}, (10, 0, 1, None, "failed")),
        ({}, (0, 0, 0, None, "failed")),
    ],
)
def test_group_and_feature_logits_agree_on_one_categorical_predictor(
    frame, counts, expected
):
    df = build_df_from_counts(frame, counts)
    assert_same_rows(fit_logit_on_group(df, ["x"], "group"), [("x", *expected)])
    indexed_df, _ = index_categories(
        df.withColumn("missing", df.x.isNull()), "group", "index"
    )
    assert_same_rows(
        fit_logit_on_features(indexed_df, "x", "missing", [], "index"),
        [("x", *expected)],
    )


@pytest.mark.parametrize("slope", [0.0, 1.5, 1000.0])
def test_logit_on_numeric_features_reaches_optimum_even_under_separation(frame, slope):
    rng = np.random.default_rng(2)
    x = rng.normal(size=400)
    level = rng.integers(0, 4, 400)
    is_missing = (slope * x + 0.4 * level + rng.logistic(size=400) > 1) & (level < 3)
    x[::50] = np.nan
    rows = list(zip(is_missing.tolist(), x.tolist(), [7.0] * 400, level.tolist()))
    df = frame("missing boolean, x double, flat double, level int", rows)

    fit = fit_logit_on_features(
        df, "subject", "missing", ["x", "flat"], "level"
    ).first()

    assert (fit.row_count, fit.missing_count, fit.predictor_count) == (
        400,
        is_missing.sum(),
        5,
    )
    assert fit.pseudo_r2 == pytest.approx(
        pseudo_r2(df.toPandas(), "missing", ["x"], "level"), abs=2e-4
    )


def test_welch_tests_skip_or_return_null_for_untestable_columns(frame):
    present_rows = [(False, x, 1.0, 1.0, 1.0) for x in (1.0, 2.0, 3.0, 4.0)]
    missing_rows = [
        (True, 6.0, 2.0, 5.0, None),
        (True, 8.0, 2.0, None, None),
        (True, 10.0, 2.0, None, None),
    ]
    df = frame(
        "missing boolean, x double, flat double, single double, one_sided double",
        present_rows + missing_rows,
    )
    assert_same_rows(
        welch_tests(df, "missing", df.columns[1:]),
        [
            ("x", 2.5, 8.0, -5.5 / math.sqrt(1.75), 1323 / 409, 0.0218, True),
            ("flat", 1.0, 2.0, None, None, None, False),
            ("single", 1.0, 5.0, None, None, None, False),
        ],
    )
