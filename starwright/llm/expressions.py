"""Column expressions for working on whole texts and arrays inside the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    octet_length,
    sequence,
    size,
    transform,
    translate,
    when,
    zeroifnull,
)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even if the body uses it for every element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and no other letter."""
    by_table = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(by_table)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """The first 1, 2, 3, … elements of an array combined, in O(n log n) by doubling the reach of each result.

    ``combine`` is given a result and the one before its reach, which is null at the start of the array.
    """

    def double_reach(results: Column, step: Column) -> Column:
        reach = F.pow(lit(2), step).cast("int")
        return transform(
            results, lambda own, index: combine(own, get(results, index - reach))
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values) + 1).cast("int")), values, double_reach
        )

    return bind_once(numbers, scan)


def cumulative_sum(numbers: Column) -> Column:
    """The sums of the first 1, 2, 3, … elements of an array."""
    return _prefix_scan(numbers, lambda own, earlier: own + zeroifnull(earlier))


def cumulative_max(numbers: Column) -> Column:
    """The greatest of the first 1, 2, 3, … elements of an array."""
    return _prefix_scan(numbers, greatest)
