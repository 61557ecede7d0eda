"""Tests for CSV tables, reports and scorecards. The edge-case strings are synthetic."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from starwright.sources.csv_files import (
    read_csv,
    read_text_columns,
    cast_to_schema,
    write_csv,
    write_report,
)
from starwright.sources.scorecards import (
    SCORECARD_SCHEMA,
    read_scorecards,
    write_scorecards,
)
from tests.support import assert_same_rows, read_report, collect_sorted_rows

WHITESPACE_VALUES = [None, "", " ", " a\t", "a\r\nb", "a\r", "\n"]
EDGE_CASE_VALUES = [
    *WHITESPACE_VALUES,
    '"',
    '""',
    '"a"',
    "\\",
    '\\"',
    "#a",
    "\ufeffa",
    "NA",
    "a,b",
    "007",
]


def test_csv_round_trip_preserves_values(spark, frame, tmp_path):
    rows = [
        (a, b, number)
        for a in EDGE_CASE_VALUES
        for b in EDGE_CASE_VALUES
        for number in (None, 0.1 + 0.2)
    ]
    df = frame("a string, b string, number double", rows)
    write_csv(df, str(tmp_path))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path), df.schema)
    ) == collect_sorted_rows(df)


def test_read_csv_rejects_mismatched_header(spark, frame, tmp_path):
    write_csv(frame("a string, b string", [("1", "2")]), str(tmp_path))
    with pytest.raises((PySparkException, Py4JJavaError), match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), "b string, a string").collect()


def test_exports_are_read_by_column_name_with_null_tokens_and_leading_zeros(
    spark, tmp_path
):
    path = tmp_path / "export.csv"
    path.write_bytes(
        '\ufeffWeight,unused,zip\r\n12.0,x,00123\r\n1.5,x,NA\r\nN/A,x,"a\r\nb"'.encode()
    )
    typed_df = cast_to_schema(
        read_text_columns(spark, str(path)),
        StructType.fromDDL("zip string, weight int"),
    )
    assert_same_rows(typed_df, [("00123", 12), (None, None), ("a\nb", None)])


def test_partitioned_report_overwrites_all_existing_partitions(frame, tmp_path):
    write_report(
        frame("name string, n int", [("old", 1)]), str(tmp_path), split_by="name"
    )
    write_report(
        frame("name string, n int", [("new", 2), ("new", 1)]),
        str(tmp_path),
        "n",
        split_by="name",
    )
    assert [path.name for path in tmp_path.glob("name=*")] == ["name=new"]
    assert read_report(tmp_path / "name=new") == [{"n": "1"}, {"n": "2"}]


def test_invalid_or_missing_scorecards_are_skipped_and_reported(
    spark, frame, tmp_path, caplog
):
    saved_rows = [("Order", "Validity", 0.5, 2, "red", 'a: 1, "b": 1')]
    write_scorecards(frame(SCORECARD_SCHEMA, saved_rows), str(tmp_path))
    csv_by_table = {
        "Foreign": "Score,Dimension\n0.25,Validity\n",
        "Broken": "a,b\n1,2\n",
        "Empty": None,
    }
    for table, content in csv_by_table.items():
        (tmp_path / f"table_name={table}").mkdir()
        if content:
            (tmp_path / f"table_name={table}" / "scorecard.csv").write_text(content)

    scorecards, skipped = read_scorecards(
        spark, str(tmp_path), ["Order", "Foreign", "Broken", "Empty", "Absent"]
    )

    assert_same_rows(
        scorecards, [*saved_rows, ("Foreign", "Validity", 0.25, None, None, None)]
    )
    assert set(skipped) == {"Broken", "Empty", "Absent"}
    assert "Skipped the scorecard of Broken" in caplog.text
