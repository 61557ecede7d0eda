"""A lossless CSV dialect for the library's tables and reports, and parsing helpers shared by its readers."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    isnotnull,
    isnull,
    lit,
    regexp_count,
    regexp_replace,
    when,
)
from pyspark.sql.types import IntegralType, StructField, StructType

from starwright.sources.files import safe_overwrite_writer

# Strings that export tools use to represent a missing value.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
)

# A multiline CSV file is not splittable and is read by a single task, so cap its size.
MAX_ROWS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
# Spark reads a quoted empty field as null unless nullValue is overridden. This sentinel uses Unicode
# noncharacters, which are reserved for internal use.
_NULL_SENTINEL = "\uffff\ufffe\uffff"
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'


def write_csv(df: DataFrame, path: str, split_by: str | None = None) -> None:
    """Overwrite ``path`` with CSV files that have headers, optionally partitioned by ``split_by``.

    Nulls are written as empty fields and empty strings as ``""``, so values round-trip through :func:`read_csv`.
    """
    writer = safe_overwrite_writer(df, path).options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=MAX_ROWS_PER_FILE
    )
    (writer.partitionBy(split_by) if split_by else writer).csv(path)


def write_report(
    summary_df: DataFrame,
    path: str,
    *order_by: Column | str,
    split_by: str | None = None,
) -> None:
    """Write a summary as one sorted CSV file per directory. Its size must not grow with the input data."""
    sort_keys = [split_by, *order_by] if split_by else order_by
    coalesced_df = summary_df.coalesce(1)
    write_csv(
        coalesced_df.sortWithinPartitions(*sort_keys) if sort_keys else coalesced_df,
        path,
        split_by,
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of :func:`write_csv`, failing on any header or value that does not match ``schema``."""
    options = {"multiLine": True, "lineSep": "\n", "nullValue": _NULL_SENTINEL}
    return spark.read.options(**_CSV_OPTIONS, **options).csv(
        path, schema, mode="FAILFAST", enforceSchema=False
    )


def _build_field_pattern(separator: str) -> str:
    """Build a regex for one field: either quoted, with inner quotes doubled, or free of quotes and separators."""
    return rf'(?:{_QUOTED_FIELD_PATTERN}|[^"{re.escape(separator)}]*+)'


def build_record_pattern(field_count: int, separator: str = ",") -> str:
    """Build a regex that matches a correctly quoted record with exactly ``field_count`` fields."""
    return rf"\A{_build_field_pattern(separator)}(?:{re.escape(separator)}{_build_field_pattern(separator)}){{{field_count - 1}}}\z"


def count_separators(record: Column, separator: str = ",") -> Column:
    """Count the separators outside quotes, or return null if the record's quoting is invalid."""
    unquoted = regexp_replace(record, _QUOTED_FIELD_PATTERN, "")
    field_pattern = _build_field_pattern(separator)
    separator_pattern = re.escape(separator)
    return when(
        record.rlike(rf"\A{field_pattern}(?:{separator_pattern}{field_pattern})*+\z"),
        regexp_count(unquoted, lit(separator_pattern)),
    )


def strip_carriage_return(line: Column | str) -> Column:
    """Remove the trailing carriage return left when a CRLF file is split on line feeds."""
    return regexp_replace(line, r"\r\z", "")


def null_tokens_as_null(raw_value: Column) -> Column:
    """Replace any of the :data:`NULL_TOKENS` with null."""
    return when(~raw_value.isin(*NULL_TOKENS), raw_value)


def read_text_columns(spark: SparkSession, path: str) -> DataFrame:
    """Read a small CSV report with a header as string columns with lowercase names."""
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(path, multiLine=True)
    return raw_df.toDF(*(name.lower() for name in raw_df.columns))


def cast_field(raw_value: Column, field: StructField) -> Column:
    """Cast a string column to the field's type, returning null if the cast fails."""
    if isinstance(field.dataType, IntegralType):
        # Tools that store missing values as NaN export integers as floats, such as 12.0.
        raw_value = regexp_replace(raw_value, r"\.0+\z", "")
    return raw_value.try_cast(field.dataType).alias(field.name)


def get_failed_cast_columns(
    raw_values: Mapping[str, Column], typed_values: Mapping[str, Column]
) -> Column:
    """Return the ``failed_columns`` array, naming the columns whose non-null raw value was cast to null."""
    failures = (
        when(isnotnull(raw_values[name]) & isnull(value), name)
        for name, value in typed_values.items()
    )
    return array_compact(array(*failures).cast("array<string>")).alias("failed_columns")


def cast_to_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Select string columns by name and cast them to ``schema``; null tokens and failed casts become null."""
    return raw_df.select(
        *(cast_field(null_tokens_as_null(col(field.name)), field) for field in schema)
    )
