"""Tests for value-level repairs and imputation."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from starwright.operators import repairs
from starwright.operators.imputation import (
    ImputationSpec,
    add_missing_indicator,
    impute,
    impute_constants,
    impute_mean_timestamps,
)
from tests.support import assert_same_rows, collect_column

NOON = datetime(2017, 3, 11, 12)
HOUR = timedelta(hours=1)


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, "vila D'ORMA"),
        ({"case": "title"}, "Vila D'Orma"),
        ({"case": "lower", "trim": False}, "\tvila d'orma"),
        ({"case": "upper"}, "VILA D'ORMA"),
    ],
)
def test_standardize_strings_preserves_nulls(audited, options, expected):
    table = repairs.standardize_strings(
        audited("city string", ["\tvila D'ORMA", None]), ["city"], **options
    )
    assert collect_column(table.rows, "city") == [expected, None]


def test_rejects_unknown_options(audited):
    with pytest.raises(ValueError, match="case must be one of"):
        repairs.standardize_strings(audited("city string", []), ["city"], "camel")
    with pytest.raises(ValueError, match="strategy must be one of"):
        ImputationSpec("x", "guess")


def test_canonicalize_uses_last_alias_without_chaining(audited, frame):
    aliases_df = frame(
        "line_no int, spelling string, canonical string",
        [(2, " A", "b"), (1, "a", "old"), (3, "b", "c")],
    )
    table = repairs.canonicalize(
        audited("id int, city string", [(1, "A\t"), (2, " z "), (3, None)]),
        "city",
        aliases_df,
    )
    assert_same_rows(table.rows, [(1, "b"), (2, " z "), (3, None)])


def test_place_is_repaired_only_if_a_name_remains(audited):
    table = audited(
        "city string", ["zel / aa", "sa\u0303o (x)", "123 / aa", "/aa", None]
    )
    assert collect_column(repairs.repair_place_names(table, "city").rows, "city") == [
        "zel",
        "são",
        "123 / aa",
        "/aa",
        None,
    ]


def test_winsorize_clips_all_columns_of_outlier_rows_only(audited):
    table = audited(
        "x double, y double, bad boolean",
        [(0.0, 0.0, False), (100.0, 0.0, True), (None, 5.0, True)],
    )
    clipped = repairs.winsorize(
        table, {"x": (1.04, 96.16), "y": (1.0, 9.0)}, col("bad")
    )
    assert_same_rows(clipped.rows.drop("bad"), [(0.0, 0.0), (96.16, 1.0), (None, 5.0)])
    assert "outlier clipped to [1.04, 96.16]" in collect_column(clipped.log(), "reason")


def test_repair_time_order_fixes_out_of_order_timestamps_idempotently(audited):
    rows = [
        (NOON, NOON + HOUR, NOON - HOUR),
        (NOON, NOON, NOON),
        (None, NOON, NOON - HOUR),
    ]
    table = audited(
        "anchor timestamp_ntz, early timestamp_ntz, late timestamp_ntz", rows
    )
    for _ in range(2):
        table = repairs.repair_time_order(
            table, "anchor", ["early"], {"late": 24 * HOUR}
        )
    repaired_row = (NOON, NOON, NOON + 24 * HOUR)
    assert_same_rows(
        table.rows_with_change_count("n"),
        [(*repaired_row, 2), (*rows[1], 0), (*rows[2], 0)],
    )


@pytest.mark.parametrize(
    ("strategy", "expected"), [("mean", 3.5), ("median", 2.0), ("mode", 1)]
)
def test_imputation_skips_all_null_groups_and_null_group_keys(
    audited, strategy, expected
):
    rows = [("a", x) for x in (1, 1, 2, 2, 5, 10, None)] + [
        ("b", None),
        (None, 7),
        (None, None),
    ]
    imputed = impute(
        audited("group string, x int", rows), [ImputationSpec("x", strategy, "group")]
    )
    assert_same_rows(
        imputed.rows_with_change_count("n").filter("n > 0"), [("a", expected, 1)]
    )
    assert imputed.rows.filter("x IS NULL").count() == 2
    assert collect_column(imputed.log(), "reason") == [
        f"strategy={strategy}, group=group"
    ]


def test_imputation_ignores_removed_rows_and_treats_nan_as_missing(audited):
    table = audited(
        "x double, void double",
        [(1.0, None), (3.0, None), (math.nan, None), (99.0, None)],
    )
    imputed = impute(
        table.remove_where("delete", col("x") == 99, "large"),
        [ImputationSpec("x", "mean"), ImputationSpec("void", "mode")],
    )
    assert_same_rows(imputed.rows, [(1.0, None), (2.0, None), (3.0, None)])


def test_constant_imputation_preserves_type_and_complete_columns_get_missing_indicator(
    audited,
):
    table = add_missing_indicator(
        impute_constants(audited("n int, weight int", [(None, 0)]), {"n": "7"}),
        "weight",
    )
    assert_same_rows(table.rows, [(7, 0, 0)])
    assert sorted(collect_column(table.log(), "action")) == ["changed", "noted"]


@pytest.mark.parametrize(
    ("seconds", "mean"),
    [((0, 1), 0), ((1, 2), 2), ((-2, -1), -2), ((-1, 0), 0), ((0, 1, 1), 1)],
)
def test_mean_timestamps_are_rounded_half_to_even(audited, seconds, mean):
    epoch = datetime(1970, 1, 1)
    rows = [("a", epoch + timedelta(seconds=second)) for second in seconds] + [
        ("a", None),
        ("b", None),
    ]
    imputed = impute_mean_timestamps(
        audited("group string, at timestamp_ntz", rows), ["at"], "group"
    )
    assert_same_rows(
        imputed.rows_with_change_count("n").filter("n > 0"),
        [("a", epoch + timedelta(seconds=mean), 1)],
    )
