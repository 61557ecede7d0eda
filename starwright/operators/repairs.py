"""Audited data cleaning for strings, spelling variants, dates, outliers and out-of-order timestamps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    make_dt_interval,
    max_by,
    upper,
    when,
)

from starwright.functions import text
from starwright.functions.numbers import clip, number
from starwright.functions.times import (
    STANDARD_FORMAT,
    format_time,
    normalize_time,
    parse_time,
)
from starwright.operators.audit import AuditedTable
from starwright.operators.joins import lookup

Bounds = Mapping[str, tuple[float | None, float | None]]

_CASE_FUNCTIONS = {"lower": lower, "upper": upper, "title": text.title_case}


def standardize_strings(
    table: AuditedTable,
    columns: Sequence[str],
    case: str | None = None,
    trim: bool = True,
) -> AuditedTable:
    """Trim Unicode whitespace and convert to ``case``: ``lower``, ``upper``, ``title``, or None to preserve it."""
    if case is not None and case not in _CASE_FUNCTIONS:
        raise ValueError(
            f"case must be one of {', '.join(_CASE_FUNCTIONS)}, not {case!r}"
        )
    updates = {
        column: text.trim(col(column)) if trim else col(column) for column in columns
    }
    if case:
        updates = {
            column: _CASE_FUNCTIONS[case](value) for column, value in updates.items()
        }
    return table.update("standardize_strings", updates, f"trim={trim}, case={case}")


def canonicalize(table: AuditedTable, column: str, aliases: DataFrame) -> AuditedTable:
    """Map known aliases to their canonical value, ignoring case and surrounding whitespace.

    ``aliases`` has the columns ``line_no``, ``spelling`` and ``canonical``. If several aliases match, the one
    with the highest ``line_no`` is used. Unmatched values are left unchanged.
    """
    mapping_df = aliases.groupBy(text.fold(col("spelling")).alias("_spelling")).agg(
        max_by("canonical", "line_no").alias("_canonical")
    )
    return (
        table.with_columns({"_spelling": text.fold(col(column))})
        .transform(lambda df: lookup(df, mapping_df, ["_spelling"]))
        .update(
            "canonicalize_enum",
            {column: coalesce("_canonical", column)},
            "known spelling of this value",
        )
        .drop("_spelling", "_canonical")
    )


def normalize_labels(table: AuditedTable, columns: Sequence[str]) -> AuditedTable:
    """Remove digits and underscores from labels, then trim and lowercase them."""
    updates = {column: text.normalize_label(col(column)) for column in columns}
    return table.update(
        "normalize_labels",
        updates,
        "labels are lower case, without digits, underscores or padding",
    )


def repair_place_names(table: AuditedTable, column: str) -> AuditedTable:
    """Compose accents and strip suffixes and annotations from place names, but only if the result is a valid name."""
    candidate = col("_candidate")
    return (
        table.with_columns(
            {"_candidate": text.bare_place_name(text.compose(col(column)))}
        )
        .update(
            "repair_place_names",
            {column: when(text.is_name(candidate), candidate).otherwise(col(column))},
            "suffix, remark, padding or wrong accent in a place name",
        )
        .drop("_candidate")
    )


def normalize_dates(
    table: AuditedTable, columns: Sequence[str], pattern: str = STANDARD_FORMAT
) -> AuditedTable:
    """Reformat mixed-format timestamps as strings in a single ``pattern``. Unparseable values become null."""
    updates = {column: normalize_time(col(column)) for column in columns}
    if pattern != STANDARD_FORMAT:
        updates = {
            column: format_time(parse_time(value), pattern)
            for column, value in updates.items()
        }
    return table.update("normalize_dates", updates, f"times are written {pattern}")


def winsorize(
    table: AuditedTable, bounds: Bounds, is_outlier: Column, cause: str = "outlier"
) -> AuditedTable:
    """Clip each column to its ``(low, high)`` bounds, but only in the rows where ``is_outlier`` is true."""
    updates, reasons = {}, {}
    for column, (low, high) in bounds.items():
        updates[column] = when(
            is_outlier, clip(col(column), number(low), number(high))
        ).otherwise(col(column))
        reasons[column] = f"{cause} clipped to [{low}, {high}]"
    return table.update("winsorize", updates, reasons)


def repair_time_order(
    table: AuditedTable,
    anchor: str,
    not_after: Sequence[str],
    not_before: Mapping[str, timedelta],
) -> AuditedTable:
    """Correct timestamps that are out of order relative to the trusted ``anchor`` column.

    A ``not_after`` value later than the anchor is set to the anchor. A ``not_before`` value earlier than the
    anchor is set to the anchor plus that column's offset. A value is left unchanged if it equals the anchor
    or if either timestamp is null.
    """
    anchor_time = col(anchor)
    updates = {}
    reasons = {}
    for column in not_after:
        updates[column] = when(col(column) > anchor_time, anchor_time).otherwise(
            col(column)
        )
        reasons[column] = f"was later than {anchor}"
    for column, offset in not_before.items():
        corrected_time = anchor_time + make_dt_interval(
            secs=lit(offset.total_seconds())
        )
        updates[column] = when(col(column) < anchor_time, corrected_time).otherwise(
            col(column)
        )
        reasons[column] = f"was earlier than {anchor}"
    return table.update("fix_temporal_inconsistency", updates, reasons)
