"""Tests that every tuning threshold is propagated to the jobs that depend on it."""

from dataclasses import fields

import pytest
from pyspark.sql.functions import col, regexp_replace

from starwright.functions.times import is_time
from starwright.plans import amount_outliers, assessment, value_repairs
from starwright.plans import marketplace as m
from starwright.plans.cleaning import clean
from starwright.plans.tuning import TuningConfig
from starwright.session import map_concurrently
from tests.support import collect_sorted_rows

PARAM_OVERRIDES = {
    assessment.scorecard_orders: {
        "first_year": 2018,
        "last_year": 2016,
        "allow_future": True,
    },
    amount_outliers.outlier_iqr: {"fence_multiplier": 0.5},
    amount_outliers.outlier_zscore: {"z_threshold": 9.0},
    amount_outliers.outlier_modified_z: {"modified_z_threshold": 0.5},
    amount_outliers.outlier_forest_reuse: {
        "history_end_year": 2017,
        "forest_contamination": 0.3,
    },
    amount_outliers.outlier_local_factor: {
        "local_contamination": 0.3,
        "neighbour_count": 5,
    },
    value_repairs.winsorize_amounts: {
        "min_votes": 3,
        "winsor_low": 0.7,
        "winsor_high": 0.6,
    },
    value_repairs.category_fuzzy_correct: {"similarity_cutoff": 0.99},
}


@pytest.mark.parametrize("job", PARAM_OVERRIDES)
def test_parameter_override_changes_result(spark, sample, odd, job):
    # Only the generated tables have orders dated after last_year.
    source = sample if "allow_future" in PARAM_OVERRIDES[job] else odd

    def collect_rounded_result(tuning):
        rows = collect_sorted_rows(job(spark, source, tuning=tuning))
        return [
            [f"{value:.5g}" if isinstance(value, float) else value for value in row]
            for row in rows
        ]

    configs = [
        TuningConfig(),
        *(
            TuningConfig(**{name: value})
            for name, value in PARAM_OVERRIDES[job].items()
        ),
    ]
    default_result, *override_results = map_concurrently(
        spark, collect_rounded_result, configs
    )
    assert default_result not in override_results


def test_all_thresholds_are_covered_and_invalid_values_are_rejected():
    covered = {name for overrides in PARAM_OVERRIDES.values() for name in overrides} | {
        "infer_dates"
    }
    assert {
        setting.name
        for setting in fields(TuningConfig)
        if not isinstance(setting.default, str)
    } == covered
    for invalid_params in (
        {"first_year": 2019},
        {"winsor_low": 1.0},
        {"forest_contamination": 0},
        {"min_votes": 0},
    ):
        with pytest.raises(ValueError):
            TuningConfig(**invalid_params)


def test_cleaning_parses_day_first_dates_only_with_infer_dates(spark, sample, tmp_path):
    for name in m.INPUT_SCHEMAS.keys() - {"raw_orders"}:
        (tmp_path / f"{name}.parquet").symlink_to(f"{sample}/{name}.parquet")
    orders = m.read_input(spark, sample, "raw_orders").filter(
        is_time(col(m.PURCHASE_TIME))
    )
    day_first = regexp_replace(m.PURCHASE_TIME, "(....)-(..)-(..)", "$3/$2/$1")
    orders.withColumn(m.PURCHASE_TIME, day_first).write.parquet(
        f"{tmp_path}/raw_orders.parquet"
    )
    for infer_dates in (False, True):
        cleaned = clean(
            spark, str(tmp_path), TuningConfig(infer_dates=infer_dates), winsorize=False
        ).rows()[m.ORDER]
        assert (
            cleaned.join(orders, ["order_id", m.PURCHASE_TIME], "anti").isEmpty()
            == infer_dates
        )
        assert (cleaned.count() > orders.count() / 2) == infer_dates
