"""Classify CSV parse errors and resolve their line numbers in the source file.

Tasks read a file in splits and don't know how many lines precede their own split. A prefix sum over the per-split
line counts gives that offset. The window processes only one row per split, and only errors are joined to the result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starwright.functions.logic import first_matching_label
from starwright.operators.joins import lookup
from starwright.sources.csv_files import count_separators
from starwright.sources.quoted_lines import FILE_SPLIT_KEY

TOO_FEW_FIELDS = "too_few_fields"
TOO_MANY_FIELDS = "too_many_fields"
UNCLOSED_QUOTE = "unclosed_quote"
MISPLACED_QUOTE = "misplaced_quote"
INVALID_ENCODING = "invalid_encoding"
FAILED_CAST = "failed_cast"

_PARSE_ERRORS_TYPE = "array<struct<fault string, column_name string, text string>>"


def classify_line_error(line: Column, field_count: int, separator: str = ",") -> Column:
    """Return the line's error type, or null if it is valid. A quote is unclosed if appending one fixes the quoting."""
    actual_field_count = count_separators(line, separator) + 1
    error_conditions = {
        TOO_FEW_FIELDS: actual_field_count < field_count,
        TOO_MANY_FIELDS: actual_field_count > field_count,
        UNCLOSED_QUOTE: isnotnull(count_separators(concat(line, lit('"')), separator)),
        MISPLACED_QUOTE: isnull(actual_field_count),
    }
    return first_matching_label(error_conditions)


def build_line_errors(error_type: Column, line: Column) -> Column:
    """Build the error array for a malformed line: a single entry with a null column name."""
    return array(struct(error_type, lit(None), line)).cast(_PARSE_ERRORS_TYPE)


def failed_cells(texts: Mapping[str, Column], values: Mapping[str, Column]) -> Column:
    """Build a record's cast error array: one entry per column that is null in ``values`` but not in ``texts``."""
    cast_errors = (
        when(
            isnotnull(texts[name]) & isnull(value),
            struct(lit(FAILED_CAST), lit(name), texts[name]),
        )
        for name, value in values.items()
    )
    return array_compact(array(*cast_errors).cast(_PARSE_ERRORS_TYPE))


def locate_parse_errors(validated_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Explode the ``faults`` column of ``validated_df`` into ``(file_path, line_no, fault, column_name, text)`` rows.

    ``lines_df`` must contain all physical lines, including headers and empty lines. Both DataFrames identify a line
    by its split and a materialized ``position`` that is consecutive within the split. Line numbers start at 1.
    """
    splits_df = lines_df.groupBy(*FILE_SPLIT_KEY).agg(
        F.max("position").alias("last"), count("*").alias("size")
    )
    cumulative_line_count = F.sum("size").over(
        Window.partitionBy(FILE_SPLIT_KEY[0]).orderBy(FILE_SPLIT_KEY[1])
    )
    offsets_df = splits_df.select(
        *FILE_SPLIT_KEY, (cumulative_line_count - col("last")).alias("shift")
    )
    errors_df = lookup(
        validated_df.select(*FILE_SPLIT_KEY, "position", inline("faults")),
        offsets_df,
        FILE_SPLIT_KEY,
        "inner",
    )
    line_no = (col("position") + col("shift")).alias("line_no")
    return errors_df.select("file_path", line_no, "fault", "column_name", "text")
