"""Format inference and parsing for date and timestamp columns.

A value is a date in one of the accepted formats, optionally followed by a space or ``T`` and ``HH:mm`` or ``HH:mm:ss``.
Padding and fractional seconds are dropped, and no time zone is applied. Two formats *conflict* if they differ only in
day/month order: each column is parsed with one of them, chosen from a histogram of all its values.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    rpad,
    when,
)

from starwright.functions.constants import create_literal_df
from starwright.functions.logic import any_of, count_true, is_true
from starwright.functions.text import trim
from starwright.operators.audit import AuditedTable

COMMON_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "dd/MM/yyyy", "MM/dd/yyyy")
DAY_FIRST = "day_first"
MONTH_FIRST = "month_first"

# The regex for each supported format field.
_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MMM": "[A-Za-z]{3}",
    "MM": r"\d\d",
    "M": r"\d\d?",
    "dd": r"\d\d",
    "d": r"\d\d?",
}
_MONTH_NAMES = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]
_TIME_SUFFIX_PATTERN = r"[ T]((?:[01]\d|2[0-3]):[0-5]\d)(?:(:[0-5]\d)(?:\.\d+)?)?\z"


def _tokenize_format(pattern: str) -> list[str]:
    """Split a format into its fields and the literal text before, between and after them."""
    tokens = re.split("(y+|M+|d+)", pattern)
    if sorted(field[0] for field in tokens[1::2]) != ["M", "d", "y"] or not set(
        tokens[1::2]
    ) <= set(_FIELD_PATTERNS):
        raise ValueError(
            f"{pattern!r} must have one year, month and day out of {', '.join(_FIELD_PATTERNS)}"
        )
    return tokens


def _parse_date(text: Column, pattern: str) -> Column:
    """Parse ``text`` with ``pattern``, returning null if it is not a valid date in that format."""
    tokens = _tokenize_format(pattern)
    regex = (
        r"\A"
        + "".join(
            (
                f"({_FIELD_PATTERNS[token]})"
                if token in _FIELD_PATTERNS
                else re.escape(token)
            )
            for token in tokens
        )
        + r"\z"
    )
    parts = {
        field[0]: regexp_extract(text, regex, group)
        for group, field in enumerate(tokens[1::2], start=1)
    }
    if "MMM" in tokens:
        parts["M"] = array_position(lit(_MONTH_NAMES), lower(parts["M"]))
    return when(
        text.rlike(regex), concat_ws("-", parts["y"], parts["M"], parts["d"])
    ).try_cast("date")


def _extract_date_text(column: str) -> Column:
    """Strip padding and the time of day. An invalid time is left in place, so the date fails to parse."""
    return regexp_replace(trim(col(column)), _TIME_SUFFIX_PATTERN, "")


def _extract_time_text(column: str) -> Column:
    hours_minutes, seconds = (
        regexp_extract(trim(col(column)), _TIME_SUFFIX_PATTERN, group)
        for group in (1, 2)
    )
    return concat(rpad(hours_minutes, 5, "00:00"), rpad(seconds, 3, ":00"))


@dataclass(frozen=True)
class InferredDateFormats:
    """The result of format inference for one column.

    Attributes:
        order: Day-first only if more values parse as day-first than as month-first.
        cells: For each format accepted under that order, the number of values for which it is the first match.
        ambiguous: The number of values that two conflicting formats parse to different dates.
        failed: The number of non-null values that match no accepted format.
    """

    order: str
    cells: Mapping[str, int]
    ambiguous: int
    failed: int


class DateParser:
    """Infers and applies column date formats. ``extra_formats``, such as ``d MMM yyyy``, extend the common ones."""

    def __init__(self, extra_formats: Sequence[str] = ()) -> None:
        self._formats = list(dict.fromkeys([*COMMON_FORMATS, *extra_formats]))
        swapped_formats = {
            pattern: "".join(_tokenize_format(pattern)).translate(
                str.maketrans("dM", "Md")
            )
            for pattern in self._formats
        }
        self._rivals = {
            pattern: swapped
            for pattern, swapped in swapped_formats.items()
            if swapped in swapped_formats and pattern.index("d") < pattern.index("M")
        }

    def infer(
        self, df: DataFrame, columns: Sequence[str]
    ) -> dict[str, InferredDateFormats]:
        """Infer the formats of each string column from all of its values, in one pass.

        Values are first grouped by date string, which has low cardinality, so only distinct strings are tested against
        every format. Only one count per column and combination of formats is collected to the driver.
        """
        values_df = df.unpivot([], list(columns), "column", "cell").dropna()
        date_counts_df = values_df.groupBy(
            "column", _extract_date_text("cell").alias("date")
        ).count()
        matching_formats = (
            when(isnotnull(_parse_date(col("date"), pattern)), pattern)
            for pattern in self._formats
        )
        matches_df = date_counts_df.select(
            "column", array(*matching_formats), self._is_ambiguous(col("date")), "count"
        )
        matches_df = matches_df.toDF("column", "formats", "is_ambiguous", "cells")
        histogram = matches_df.groupBy(*matches_df.columns[:-1]).sum("cells").collect()
        return {
            column: self._describe(
                [row[1:] for row in histogram if row.column == column]
            )
            for column in columns
        }

    def rewrite(
        self, table: AuditedTable, inferred_formats: Mapping[str, InferredDateFormats]
    ) -> AuditedTable:
        """Normalize the inferred columns to ``yyyy-MM-dd HH:mm:ss``, or null if unparseable, logging each change.

        Adds each row's ``failed_count`` and ``ambiguous_count``.
        """
        text_columns, date_columns = (
            {column: f"_{kind}_{column}" for column in inferred_formats}
            for kind in ("text", "date")
        )
        parsed_dates = {
            date_columns[column]: coalesce(
                *(
                    _parse_date(col(text_columns[column]), pattern)
                    for pattern in formats.cells
                )
            )
            for column, formats in inferred_formats.items()
        }
        counts = {
            "failed_count": count_true(
                isnotnull(column) & isnull(date_column)
                for column, date_column in date_columns.items()
            ),
            "ambiguous_count": count_true(
                self._is_ambiguous(col(text_column))
                for text_column in text_columns.values()
            ),
        }
        values = {
            column: concat(
                col(date_column).cast("string"), lit(" "), _extract_time_text(column)
            )
            for column, date_column in date_columns.items()
        }
        reasons = {
            column: f"inferred formats, {formats.order}"
            for column, formats in inferred_formats.items()
        }
        return (
            table.with_columns(
                {
                    text_column: _extract_date_text(column)
                    for column, text_column in text_columns.items()
                }
            )
            .with_columns(parsed_dates)
            .with_columns(counts)
            .update("normalize_dates", values, reasons)
            .drop(*text_columns.values(), *date_columns.values())
        )

    def _is_ambiguous(self, text: Column) -> Column:
        return any_of(
            is_true(_parse_date(text, day_first) != _parse_date(text, month_first))
            for day_first, month_first in self._rivals.items()
        )

    def _describe(
        self, histogram: Sequence[tuple[list[str | None], bool, int]]
    ) -> InferredDateFormats:
        formats_by_order = {
            DAY_FIRST: set(self._rivals),
            MONTH_FIRST: set(self._rivals.values()),
        }
        order_counts = {
            date_order: sum(
                count for matches, _, count in histogram if formats & set(matches)
            )
            for date_order, formats in formats_by_order.items()
        }
        order, rejected_order = (
            (DAY_FIRST, MONTH_FIRST)
            if order_counts[DAY_FIRST] > order_counts[MONTH_FIRST]
            else (MONTH_FIRST, DAY_FIRST)
        )
        accepted_formats = [
            pattern
            for pattern in self._formats
            if pattern not in formats_by_order[rejected_order]
        ]
        format_counts = Counter()
        for matches, _, count in histogram:
            format_counts[
                next(
                    (pattern for pattern in accepted_formats if pattern in matches),
                    None,
                )
            ] += count
        ambiguous_count = sum(
            count for _, is_ambiguous, count in histogram if is_ambiguous
        )
        return InferredDateFormats(
            order,
            {pattern: format_counts[pattern] for pattern in accepted_formats},
            ambiguous_count,
            format_counts[None],
        )


def build_format_report(
    spark: SparkSession, inferred_formats: Mapping[str, InferredDateFormats]
) -> DataFrame:
    """Return one row per column and accepted format, with the column's date order and ambiguous and failed counts."""

    def generate_rows() -> Iterator[tuple]:
        for column, formats in inferred_formats.items():
            yield from (
                (
                    column,
                    *format_count,
                    formats.order,
                    formats.ambiguous,
                    formats.failed,
                )
                for format_count in formats.cells.items()
            )

    column_stats_ddl = "date_order string, ambiguous_cells long, failed_cells long"
    return create_literal_df(
        spark,
        generate_rows(),
        f"column_name string, format string, cells long, {column_stats_ddl}",
    )
