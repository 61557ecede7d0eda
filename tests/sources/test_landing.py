"""Tests for landing and parsing CSV lines. The malformed lines are synthetic."""

import itertools

from pyspark.sql.functions import col

from starwright.sources.landing import (
    Feed,
    extract_data_lines,
    land_lines,
    scan_landing,
)
from tests.support import assert_same_rows, settings

PAIRS_FEED = Feed("pairs", {"a": "string", "b": "string"})
LINES_SCHEMA = "feed string, file_name string, line_no bigint, line_text string"


def parse_csv_line_strict(line):
    """Parse a CSV line character by character and return its fields, or None if its quoting is malformed."""
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif char == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (char == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += char
            state = {"start": "bare", "closed": "quoted"}.get(state, state)
    return None if state == "quoted" else fields


def test_parsing_matches_strict_reference_parser_for_all_short_lines(frame):
    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in itertools.product('x," \\\r', repeat=length)
    ]
    lines_df = frame(
        "feed string, file_name string, line_text string",
        [("pairs", line, line) for line in lines],
    )
    fields_by_line = {line: parse_csv_line_strict(line) for line in lines}
    expected = [
        (line, *(f or None for f in fields), 0)
        for line, fields in fields_by_line.items()
        if len(fields or []) == 2
    ]
    assert_same_rows(PAIRS_FEED.records(lines_df), expected)


def test_very_long_field_is_not_truncated(frame):
    value = 'x"' * 100_000
    line = '"' + value.replace('"', '""') + '",b'
    lines_df = frame(
        "feed string, file_name string, line_text string", [("pairs", "f", line)]
    )
    assert_same_rows(PAIRS_FEED.records(lines_df), [("f", value, "b", 0)])


def test_only_the_first_line_of_a_split_file_is_its_header(spark, tmp_path):
    (tmp_path / "feed=pairs").mkdir()
    (tmp_path / "feed=pairs" / "day 1+2.csv").write_bytes(
        ("\ufeffa,b\r\n" + "a,b\r\n\r\n" * 500).encode()
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "512"}):
        counts_df = (
            extract_data_lines(scan_landing(spark.read, str(tmp_path)))
            .groupBy("feed", "file_name", "line_text")
            .count()
        )
        assert_same_rows(counts_df, [("pairs", "day 1+2.csv", "a,b", 500)])


def test_large_files_are_landed_in_parts_without_data_loss(spark, frame, tmp_path):
    file_names = ["big.csv", "", "a/b%2F.csv"]
    lines_df = frame(
        LINES_SCHEMA,
        [
            ("pairs", name, line_no, f"{line_no},x")
            for name in file_names
            for line_no in range(1, 26)
        ],
    )
    headerless_df = frame(LINES_SCHEMA, [("pairs", "headless.csv", 7, "7,x")])

    land_lines(lines_df.union(headerless_df), str(tmp_path), lines_per_part=10)

    assert len(list(tmp_path.glob("*/file_name=big.csv/*/*.txt"))) == 3
    expected_df = (
        lines_df.union(headerless_df).filter(col("line_no") > 1).drop("line_no")
    )
    assert_same_rows(
        extract_data_lines(scan_landing(spark.read, str(tmp_path))), expected_df
    )
