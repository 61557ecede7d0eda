"""Helpers for comparing results and for building small inputs."""

from __future__ import annotations

import csv
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def to_arrow_table(schema: str, rows: Sequence) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema. Single-column rows may be scalars."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in row_tuples],
        arrow_schema,
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with one view per Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return connection


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples in a deterministic order."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return sorted(zip(*columns), key=_sort_key)


def collect_column(df: DataFrame, column: Column | str) -> list:
    """Collect one column or expression as a list, preserving row order."""
    return df.select(column).toArrow().column(0).to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key that compares floats last, so rounding errors cannot change the order."""
    exact_values = [
        value for value in row if value is not None and not isinstance(value, float)
    ]
    rounded_floats = [
        float(f"{value:.7g}") for value in row if isinstance(value, float)
    ]
    return [value is None for value in row], exact_values, rounded_floats


def _values_match(first: object, second: object) -> bool:
    if isinstance(first, float) and isinstance(second, (int, float)):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9)
    return first == second


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows, expected_rows = (
        (
            collect_sorted_rows(rows)
            if isinstance(rows, DataFrame)
            else sorted(rows, key=_sort_key)
        )
        for rows in (actual, expected)
    )
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if len(a) != len(b) or not all(map(_values_match, a, b))
    ]
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}; first difference: {mismatches[:1]}"
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:3]}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` matches a DuckDB query on the tables in ``data_dir``, comparing only the query's columns."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert_same_rows(df.select(*expected.columns), expected.fetchall())


def read_report(report_dir: Path) -> list[dict[str, str]]:
    """Read the rows of all CSV files in a report directory, in file name order."""
    rows = []
    for path in sorted(report_dir.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session config for the duration of the block."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
