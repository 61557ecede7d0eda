"""Tests for numeric expressions and tail probabilities."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from starwright.functions.numbers import clip, hash_to_fraction, nan_as_null, number
from starwright.functions.probability import chi_square_tail, student_t_two_sided
from tests.support import collect_sorted_rows, collect_column


def test_nan_as_null_replaces_nan_and_preserves_types(frame):
    df = frame("a double, b float, c string", [(math.nan, math.nan, "NaN")])
    assert collect_sorted_rows(nan_as_null(df)) == [(None, None, "NaN")]
    assert nan_as_null(df).dtypes == df.dtypes


def test_clip_preserves_nulls_and_ignores_null_bounds(frame):
    df = frame("x double", [0.0, 5.0, 10.0, None])
    assert collect_column(df, clip(col("x"), number(1), number(9))) == [
        1.0,
        5.0,
        9.0,
        None,
    ]
    assert collect_column(df, clip(col("x"), number(None), number(None))) == [
        0.0,
        5.0,
        10.0,
        None,
    ]


def test_hash_to_fraction_is_uniform(spark):
    fraction = hash_to_fraction("id")
    minimum, mean, maximum = (
        spark.range(100_000)
        .agg(F.min(fraction), avg(fraction), F.max(fraction))
        .first()
    )
    assert 0 <= minimum < 0.001 and 0.999 < maximum < 1
    assert mean == pytest.approx(0.5, abs=0.005)


@pytest.mark.parametrize(
    ("tail", "critical_values"),
    [
        (
            chi_square_tail,
            [
                (3.841459, 1, 0.05),
                (23.209251, 10, 0.01),
                (149.449253, 100, 0.001),
                (1e11, 12, 0.0),
            ],
        ),
        (
            student_t_two_sided,
            [
                (12.706205, 1, 0.05),
                (-3.169273, 10, 0.01),
                (1.959964, 1e9, 0.05),
                (0, 3.2, 1.0),
            ],
        ),
    ],
)
def test_tail_probabilities_match_published_critical_values(
    frame, tail, critical_values
):
    df = frame("statistic double, dof double, p double", critical_values)
    assert collect_column(df, tail(col("statistic"), col("dof"))) == pytest.approx(
        collect_column(df, "p"), abs=1e-6
    )
