"""Parsing, formatting and arithmetic for timezone-naive timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    get_json_object,
    isnotnull,
    regexp_replace,
    struct,
    substring_index,
    to_json,
    when,
)

from starwright.functions.text import trim

STANDARD_FORMAT = "yyyy-MM-dd HH:mm:ss"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_MONTH_FIRST_DATE_PATTERN = r"\A(\d\d)/(\d\d)/(\d{4})"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _cast_timestamp_if_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text).try_cast("timestamp_ntz")


def parse_time(text: Column) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format, or return null if it is invalid."""
    return _cast_timestamp_if_matches(text, f"{_DATE_PATTERN} {_TIME_PATTERN}")


def is_time(text: Column) -> Column:
    """Return whether :func:`parse_time` can parse the text."""
    return isnotnull(parse_time(text))


def normalize_time(text: Column) -> Column:
    """Normalize a timestamp string to ``yyyy-MM-dd HH:mm:ss``, or return null if it cannot be parsed.

    Accepts ``yyyy-MM-dd`` and ``MM/dd/yyyy``, optionally followed by a space or ``T`` and ``HH:mm:ss``. Surrounding
    whitespace is ignored. Slash-separated dates are always parsed month first.
    """
    iso_text = regexp_replace(trim(text), _MONTH_FIRST_DATE_PATTERN, "$3-$1-$2")
    return when(is_time(text), text).otherwise(
        format_time(
            _cast_timestamp_if_matches(
                iso_text, f"{_DATE_PATTERN}([ T]{_TIME_PATTERN})?"
            )
        )
    )


def format_time(timestamp: Column, pattern: str = STANDARD_FORMAT) -> Column:
    """Format a whole-second timestamp using a Spark datetime pattern.

    Avoids ``date_format``, which converts through the session time zone and shifts timestamps that fall in a DST gap.
    """
    if pattern == STANDARD_FORMAT:
        return timestamp.cast("string")
    return get_json_object(
        to_json(struct(timestamp.alias("time")), {"timestampNTZFormat": pattern}),
        "$.time",
    )


def extract_year_month(text: Column) -> Column:
    """Extract ``yyyy-MM`` from a timestamp string, or return null if :func:`parse_time` cannot parse it."""
    return when(is_time(text), substring_index(text, "-", 2))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (end - start).cast("long")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to seconds since 1970-01-01 00:00:00."""
    return seconds_between(expr(_EPOCH), timestamp)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of :func:`epoch_seconds`."""
    return expr(_EPOCH) + seconds.cast("long").cast("interval second")
