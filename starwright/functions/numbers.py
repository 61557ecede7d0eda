"""Numeric expressions that preserve nulls and never fail on division by zero."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    nanvl,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)


def number(value: float | None) -> Column:
    """Return a double literal, or a typed null for ``None`` (an undefined statistic)."""
    return lit(None).cast("double") if value is None else lit(float(value))


def nan_as_null(frame: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column.

    Spark sorts NaN above every number, so it would pass range checks and propagate into means.
    """
    float_dtypes = {
        name: dtype for name, dtype in frame.dtypes if dtype in ("float", "double")
    }
    if not float_dtypes:
        return frame
    return frame.withColumns(
        {
            name: nanvl(name, lit(None).cast(dtype))
            for name, dtype in float_dtypes.items()
        }
    )


def finite_or_null(value: Column) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    return when(F.abs(value.cast("double")) < math.inf, value)


def clip(value: Column, low: Column, high: Column) -> Column:
    """Clamp ``value`` to ``[low, high]``. Null values are preserved and null bounds are ignored."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(part * 100.0, total)


def hash_to_fraction(*columns: Column | str) -> Column:
    """Hash the columns to a uniformly distributed number in [0, 1), as a deterministic alternative to ``rand()``."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)
