"""Landing-zone CSV files: one record per line, parsed strictly, with malformed lines rejected rather than repaired.

A landing directory has one ``feed=<name>`` subdirectory per feed. Each delivery is either a single file or a
``file_name=<name>`` directory of part files. Every file, including each part file, starts with a header line.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    floor,
    from_csv,
    inline,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    substring_index,
    transform,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from starwright.functions.times import parse_time
from starwright.sources.csv_files import (
    get_failed_cast_columns,
    null_tokens_as_null,
    build_record_pattern,
    strip_carriage_return,
)
from starwright.sources.faults import (
    failed_cells,
    classify_line_error,
    locate_parse_errors,
    build_line_errors,
)
from starwright.sources.files import safe_overwrite_writer
from starwright.sources.workspace import materialize, scratch_scope

LINES_PER_PART = 1_000_000

# Spark's placeholder for an empty string in a partition directory name.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_NUMBER_PATTERNS = {"bigint": r"\A\d+\z", "double": r"\A-?\d+(\.\d+)?\z"}


@dataclass(frozen=True)
class Feed:
    """A feed of landing files, defined by its name and its ordered field names and types."""

    name: str
    fields: Mapping[str, str]

    @property
    def record_schema(self) -> str:
        """The DDL schema of the DataFrame that :meth:`records` returns."""
        fields_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in self.fields.items()
        )
        return f"file_name string, {fields_ddl}, failed_casts int"

    def accepts_line(self) -> Column:
        """Return whether a line belongs to this feed, is correctly quoted and has the expected field count."""
        return (col("feed") == self.name) & col("line_text").rlike(
            build_record_pattern(len(self.fields))
        )

    def records(self, lines: DataFrame) -> DataFrame:
        """Parse the accepted lines. Values that cannot be cast become null and are counted in ``failed_casts``."""
        return (
            self.typed(lines)
            .withColumn("failed_casts", size("failed_columns"))
            .drop("failed_columns")
        )

    def typed(self, lines: DataFrame) -> DataFrame:
        """Like :meth:`records`, but list the failed casts by name in ``failed_columns`` instead of counting them."""
        parsed_df = lines.filter(self.accepts_line()).select(
            "file_name", inline(self._split(col("line_text")))
        )
        normalized_df = parsed_df.withColumns(
            {name: null_tokens_as_null(col(name)) for name in self.fields}
        )
        typed_values = {
            name: _strict_cast(col(name), data_type)
            for name, data_type in self.fields.items()
            if data_type != "string"
        }
        failed_columns = get_failed_cast_columns(
            {name: col(name) for name in typed_values}, typed_values
        )
        return normalized_df.withColumns(
            {**typed_values, "failed_columns": failed_columns}
        )

    def faults(self, scan_df: DataFrame) -> DataFrame:
        """Return ``(file_path, line_no, fault, column_name, text)`` for a :func:`scan_landing` of this feed's directory.

        There is one row per rejected data line, and one per failed cast in the accepted lines.
        """

        def get_cast_errors(raw_fields: Column) -> Column:
            raw_values = {
                name: null_tokens_as_null(raw_fields[name])
                for name, data_type in self.fields.items()
                if data_type != "string"
            }
            return failed_cells(
                raw_values,
                {
                    name: _strict_cast(raw_value, self.fields[name])
                    for name, raw_value in raw_values.items()
                },
            )

        line = strip_carriage_return("value")
        field_count = len(self.fields)
        cast_errors = when(
            line.rlike(build_record_pattern(field_count)),
            transform(self._split(line), get_cast_errors)[0],
        )
        errors = cast_errors.when(
            line != "", build_line_errors(classify_line_error(line, field_count), line)
        )
        with scratch_scope(scan_df.sparkSession) as materialize_result:
            lines_df = materialize(
                scan_df.withColumn("position", monotonically_increasing_id()), "lines"
            )
            return materialize_result(
                locate_parse_errors(
                    lines_df.withColumn("faults", errors), lines_df
                ).filter("line_no > 1"),
                "faults",
            )

    def _split(self, line: Column) -> Column:
        """Parse a well-formed line into a single-element array holding a struct of string fields."""
        return array(
            from_csv(
                line,
                ", ".join(f"{name} string" for name in self.fields),
                {"escape": '"'},
            )
        )


def _strict_cast(raw_value: Column, data_type: str) -> Column:
    if data_type == "timestamp_ntz":
        return parse_time(raw_value)
    return when(raw_value.rlike(_NUMBER_PATTERNS[data_type]), raw_value).try_cast(
        data_type
    )


def land_lines(
    lines: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write ``(feed, file_name, line_no, line_text)`` rows as UTF-8 files in a landing directory.

    Large files are split into part files, so that no single task writes an entire large delivery. Parts that
    don't contain line 1 get a blank header line.
    """
    partition_columns = ["feed", "file_name", "part"]
    parts_df = lines.withColumn("part", floor(col("line_no") / lines_per_part))
    is_header = col("line_no") == 1
    headers_df = parts_df.groupBy(*partition_columns).agg(
        F.max(when(is_header, col("line_text")).otherwise("")).alias("line_text")
    )
    sorted_df = (
        headers_df.unionByName(parts_df.filter(~is_header), allowMissingColumns=True)
        .repartition(*partition_columns)
        .sortWithinPartitions(*partition_columns, asc_nulls_first("line_no"))
        .select(*partition_columns, "line_text")
    )
    safe_overwrite_writer(sorted_df, folder).partitionBy(*partition_columns).text(
        folder, lineSep="\n"
    )


def scan_landing(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read every physical line under ``folder`` with its file path and split offset, as a batch or a stream."""
    scan_df = reader.text(folder, lineSep="\n", recursiveFileLookup=True)
    return scan_df.select("value", "_metadata.file_path", "_metadata.file_block_start")


def extract_data_lines(scan_df: DataFrame) -> DataFrame:
    """Return ``(feed, file_name, line_text)`` for a :func:`scan_landing` batch, excluding headers and empty lines.

    Headers are identified by position, not content, so a later line that looks like a header is treated as data.
    """
    numbered_df = scan_df.withColumn("position", monotonically_increasing_id())
    headers_df = (
        numbered_df.filter(col("file_block_start") == 0)
        .groupBy("file_path")
        .agg(F.min("position").alias("position"))
    )
    lines_df = numbered_df.join(
        headers_df.select("position"), "position", "left_anti"
    ).select(
        _extract_partition_value("feed").alias("feed"),
        original_file_name(),
        regexp_replace("value", r"\r\z", "").alias("line_text"),
    )
    return lines_df.filter(col("line_text") != "")


def original_file_name() -> Column:
    """Return the ``file_name`` under which the file or part file at ``file_path`` was delivered."""
    base_name = _unescape(substring_index("file_path", "/", -1))
    return coalesce(_extract_partition_value("file_name"), base_name).alias("file_name")


def _extract_partition_value(name: str) -> Column:
    """Extract the value of a ``name=value`` directory in the path, undoing both URI and partition escaping."""
    escaped_value = regexp_extract("file_path", f"/{name}=([^/]+)/", 1)
    return replace(
        _unescape(_unescape(nullif(escaped_value, lit("")))),
        lit(_HIVE_DEFAULT_PARTITION),
    )


def _unescape(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
