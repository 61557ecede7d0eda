"""Null-safe boolean helpers, so that negating a rule never drops rows under SQL's three-valued logic."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, isnull, lit, when


def is_true(condition: Column) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return coalesce(condition, lit(False))


def is_true_or_null(condition: Column) -> Column:
    """Evaluate ``condition``, treating null as true, so a comparison with a null operand passes."""
    return coalesce(condition, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR; return false if there are none."""
    return reduce(operator.or_, list(conditions) or [lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND; return true if there are none."""
    return reduce(operator.and_, list(conditions) or [lit(True)])


def any_null(columns: Iterable[Column | str]) -> Column:
    """Return whether any of the columns is null."""
    return any_of(isnull(column) for column in columns)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the ``conditions`` that are true in each row. The conditions must be non-null."""
    return reduce(
        operator.add, [condition.cast("int") for condition in conditions] or [lit(0)]
    )


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none is true."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(default).cast("string"))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions, in order, or an empty string if none is true."""
    return concat_ws(
        ",", *(when(condition, label) for label, condition in conditions.items())
    )
