"""Parse CSV exports with headers from external systems. Every data line is either loaded or quarantined.

Files are read line by line, so they are splittable across tasks. Multiline records are merged before validation.
A valid file therefore loads as it would with a sequential parser, and an unmatched quote invalidates only one line.
"""

from __future__ import annotations

import csv
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_if,
    decode,
    explode,
    from_csv,
    is_valid_utf8,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from starwright.operators.numbering import add_row_numbers
from starwright.sources.csv_files import (
    cast_field,
    get_failed_cast_columns,
    null_tokens_as_null,
    build_record_pattern,
    strip_carriage_return,
)
from starwright.sources.faults import (
    INVALID_ENCODING,
    failed_cells,
    classify_line_error,
    locate_parse_errors,
    build_line_errors,
)
from starwright.sources.parquet import ZSTD_SORTED_OPTIONS
from starwright.sources.quoted_lines import FILE_SPLIT_KEY, merge_multiline_records
from starwright.sources.workspace import materialize_and_measure, scratch_scope

LINE_NUMBER = "line_no"
# Supported field separators, in order of preference.
SEPARATORS = (",", ";", "\t", "|")

_LINE_POSITION_COLUMNS = (*FILE_SPLIT_KEY, "position")


class MalformedExportError(Exception):
    """Raised when an export cannot be read at all."""


@dataclass(frozen=True)
class ParsedExport:
    """An export that has been parsed once and materialized in scratch tables.

    Attributes:
        records: The well-formed records, cast to the declared types. ``failed_columns`` lists the columns that
            are null because their cast failed.
        quarantine: ``(file_name, line_text)`` for lines with invalid quoting or the wrong number of fields.
    """

    records: DataFrame
    quarantine: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The records with only the declared columns."""
        return self.records.drop("failed_columns")

    def failed_casts(self) -> DataFrame:
        """Return ``(column_name, failed_casts)`` for each column with at least one failed cast."""
        failures_df = self.records.select(
            explode("failed_columns").alias("column_name")
        )
        return failures_df.groupBy("column_name").agg(count("*").alias("failed_casts"))

    def counts(self) -> DataFrame:
        """Return one row with the ``loaded_rows``, ``quarantined_lines`` and ``failed_casts`` counts."""
        lines_df = self.records.select("failed_columns").unionByName(
            self.quarantine, allowMissingColumns=True
        )
        return lines_df.agg(
            count("failed_columns").alias("loaded_rows"),
            count("line_text").alias("quarantined_lines"),
            zeroifnull(F.sum(array_size("failed_columns"))).alias("failed_casts"),
        )


@dataclass(frozen=True)
class _Header:
    """The header line of an export, parsed with one of the :data:`SEPARATORS`."""

    text: str
    separator: str

    @property
    def names(self) -> list[str]:
        return [
            name.lower()
            for name in next(csv.reader([self.text], delimiter=self.separator), [])
        ]

    def lacks(self, schema: StructType) -> list[str]:
        return sorted(set(schema.names) - {*self.names, LINE_NUMBER})


def _open_export(
    spark: SparkSession, path: str | list[str], schema: StructType
) -> tuple[DataFrame, _Header]:
    """Return an export's text scan and header, using the first separator that yields all columns in ``schema``."""
    scan_df = spark.read.text(path, lineSep="\n")
    header_text = (scan_df.select(strip_carriage_return("value")).first() or [""])[0]
    header = min(
        (_Header(header_text, separator) for separator in SEPARATORS),
        key=lambda candidate: len(candidate.lacks(schema)),
    )
    if missing_columns := header.lacks(schema):
        raise MalformedExportError(f"{path} lacks the columns {missing_columns}")
    return scan_df, header


def _parse_record(
    record: Column,
    header: _Header,
    schema: StructType,
    build_result: Callable[[Mapping, Mapping], Column],
) -> Column:
    """Parse a well-formed record and apply ``build_result`` to the raw and typed values of its declared columns."""
    column_names = header.names

    def convert_fields(raw_fields: Column) -> Column:
        present_fields = [field for field in schema if field.name in column_names]
        raw_values = {
            field.name: null_tokens_as_null(
                raw_fields[f"_{column_names.index(field.name)}"]
            )
            for field in present_fields
        }
        return build_result(
            raw_values,
            {
                field.name: cast_field(raw_values[field.name], field)
                for field in present_fields
            },
        )

    string_schema = ", ".join(f"_{index} string" for index in range(len(column_names)))
    return transform(
        array(
            from_csv(record, string_schema, {"escape": '"', "sep": header.separator})
        ),
        convert_fields,
    )[0]


def _build_record_struct(
    texts: Mapping[str, Column], values: Mapping[str, Column]
) -> Column:
    return struct(*values.values(), get_failed_cast_columns(texts, values))


def _materialize_physical_lines(
    scan_df: DataFrame, header: _Header
) -> tuple[DataFrame, int]:
    """Materialize all lines for :func:`merge_multiline_records`, and count those with an odd number of quotes."""
    text = strip_carriage_return("line_text")
    record_pattern = build_record_pattern(len(header.names), header.separator)
    flagged_df = scan_df.select(
        *(f"_metadata.{name}" for name in FILE_SPLIT_KEY),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
    ).withColumn("is_record", text.rlike(record_pattern) & ~text.isin(header.text, ""))
    is_odd = ~col("is_record") & (regexp_count("line_text", lit('"')) % 2 == 1)
    flagged_df = flagged_df.withColumn("is_odd", is_odd)
    lines_df, metrics = materialize_and_measure(
        flagged_df, "lines", ZSTD_SORTED_OPTIONS, odd=count_if("is_odd")
    )
    return lines_df, metrics["odd"]


def _extract_data_lines(
    lines_df: DataFrame,
    unbalanced_line_count: int,
    header: _Header,
    max_record_lines: int | None,
) -> DataFrame:
    """Return ``(*_LINE_POSITION_COLUMNS, text, is_record, is_utf8)`` rows, excluding headers and empty lines."""
    is_header = strip_carriage_return("line_text") == header.text
    first_line_aggs = (
        F.min("position").alias("position"),
        min_by(is_header, "position").alias("is_header"),
    )
    first_lines_df = (
        lines_df.filter("file_block_start = 0")
        .groupBy("file_path")
        .agg(*first_line_aggs)
    )
    mismatched_file = F.min(when(~col("is_header"), col("file_path")))
    headers_df, metrics = materialize_and_measure(
        first_lines_df, "headers", other=mismatched_file
    )
    if metrics["other"]:
        raise MalformedExportError(
            f"The files of an export have different headers, such as {metrics['other']}"
        )

    if unbalanced_line_count > 1:
        lines_df = merge_multiline_records(
            lines_df, len(header.names), header.separator, max_record_lines
        )
    raw_line = col("line_text")
    is_utf8 = is_valid_utf8("line_text")
    text = strip_carriage_return(
        when(is_utf8, raw_line).otherwise(decode(raw_line.cast("binary"), "ISO-8859-1"))
    )
    derived_columns = {
        "text": text,
        "is_record": col("is_record") & is_utf8,
        "is_utf8": is_utf8,
    }
    lines_df = lines_df.withColumns(derived_columns).select(
        *_LINE_POSITION_COLUMNS, *derived_columns
    )
    non_records_df = lines_df.filter("NOT is_record AND text != ''").join(
        headers_df.select("position"), "position", "left_anti"
    )
    # A header repeated later in the file is treated as a regular record.
    return lines_df.filter("is_record").unionByName(
        non_records_df.withColumn("is_record", col("text") == header.text)
    )


def parse_export(
    spark: SparkSession,
    path: str | list[str],
    schema: str,
    max_record_lines: int | None = None,
) -> ParsedExport:
    """Parse CSV files or directories, selecting the columns of ``schema`` by name. Empty lines are skipped.

    The separator is detected from the header and must be one of :data:`SEPARATORS`. A record may span any number
    of lines unless ``max_record_lines`` is set, in which case longer records are quarantined. A record that is not
    valid UTF-8 is quarantined in full and decoded as ISO-8859-1 to preserve every byte.
    If ``schema`` has a ``line_no`` and the export has none, rows are numbered from 1 by file path and position.

    Raises:
        MalformedExportError: If a declared column is missing, or the files' headers differ.
    """
    target_schema = StructType.fromDDL(schema)
    text = col("text")
    is_record = col("is_record")
    scan_df, header = _open_export(spark, path, target_schema)
    parsed_columns = {
        "row": when(
            is_record, _parse_record(text, header, target_schema, _build_record_struct)
        ),
        "text": when(~is_record, text),
    }
    with scratch_scope(spark) as materialize_result:
        lines_df = _extract_data_lines(
            *_materialize_physical_lines(scan_df, header), header, max_record_lines
        )
        parsed_df = materialize_result(
            lines_df.withColumns(parsed_columns), "export", **ZSTD_SORTED_OPTIONS
        )
    records_df = parsed_df.filter(is_record).select(*_LINE_POSITION_COLUMNS, "row")
    needs_line_numbers = (
        LINE_NUMBER in target_schema.names and LINE_NUMBER not in header.names
    )
    records_df = (
        add_row_numbers(records_df, LINE_NUMBER, 1, _LINE_POSITION_COLUMNS)
        if needs_line_numbers
        else records_df
    ).drop(*_LINE_POSITION_COLUMNS)
    return ParsedExport(
        records_df.select("*", "row.*").select(*target_schema.names, "failed_columns"),
        parsed_df.filter(~is_record)
        .select("file_path", text)
        .toDF("file_name", "line_text"),
    )


def find_export_errors(
    spark: SparkSession,
    path: str | list[str],
    schema: str,
    max_record_lines: int | None = None,
) -> DataFrame:
    """Return ``(file_path, line_no, fault, column_name, text)`` for each line or value :func:`parse_export` rejects.

    A quarantined line produces one row with a null column name. A failed cast produces one row with the raw value
    and the line number where its record starts. Line numbers match a text editor's, regardless of file splits.
    """
    target_schema = StructType.fromDDL(schema)
    text = col("text")
    scan_df, header = _open_export(spark, path, target_schema)
    error_type = when(
        col("is_utf8"), classify_line_error(text, len(header.names), header.separator)
    ).otherwise(INVALID_ENCODING)
    cast_errors = _parse_record(text, header, target_schema, failed_cells)
    errors = when(col("is_record"), cast_errors).otherwise(
        build_line_errors(error_type, text)
    )
    with scratch_scope(spark) as materialize_result:
        lines_df, unbalanced_line_count = _materialize_physical_lines(scan_df, header)
        validated_df = _extract_data_lines(
            lines_df, unbalanced_line_count, header, max_record_lines
        ).withColumn("faults", errors)
        return materialize_result(locate_parse_errors(validated_df, lines_df), "faults")
