"""Tests that CSV errors are reported on the lines where they were injected. All rows and errors are synthetic."""

import csv
import gzip
import io
import random

import pytest

from starwright.plans import csv_import
from starwright.plans import marketplace as m
from starwright.sources.exports import SEPARATORS, find_export_errors, parse_export
from starwright.sources.landing import original_file_name
from tests.support import assert_same_rows, settings, collect_column

SCHEMA = "id int, city string, price double"
SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "600"}

# Maps each CSV fragment to the (fault, column_name, text) tuples expected for its first line.
EXPECTED_FAULTS_BY_FRAGMENT = {
    b"1,rio,2.5": [],
    b"": [],
    b'NA,"two\nlines",': [],
    b'1,"holds\n2,a record,oops\n\n",2.5': [],
    b'x,"three\nlines\nlong","2,5"': [
        ("failed_cast", "id", "x"),
        ("failed_cast", "price", "2,5"),
    ],
    b"1.5,rio,2.5": [("failed_cast", "id", "1.5")],
    b"id,city,price": [("failed_cast", "id", "id"), ("failed_cast", "price", "price")],
    b"1,rio": [("too_few_fields", None, "1,rio")],
    b'1,"a,b",c,2.5': [("too_many_fields", None, '1,"a,b",c,2.5')],
    b'1,"rio,2.5': [("unclosed_quote", None, '1,"rio,2.5')],
    b'1,"rio"x,2.5': [("misplaced_quote", None, '1,"rio"x,2.5')],
    b"1,s\xe3o paulo,2.5": [("invalid_encoding", None, "1,são paulo,2.5")],
    b'1,"rua\ns\xe3o",2.5': [("invalid_encoding", None, '1,"rua\nsão",2.5')],
}


def test_errors_report_physical_line_numbers_regardless_of_file_splits(spark, tmp_path):
    rng, expected = random.Random(0), []
    for file_name, line_terminator in {
        "unix.csv": b"\n",
        "with space.csv": b"\r\n",
        "packed.csv.gz": b"\n",
    }.items():
        content = b"\xef\xbb\xbfid,city,price"
        for fragment in rng.choices(list(EXPECTED_FAULTS_BY_FRAGMENT), k=150):
            content += line_terminator
            expected += [
                (file_name, content.count(b"\n") + 1, *error)
                for error in EXPECTED_FAULTS_BY_FRAGMENT[fragment]
            ]
            content += fragment
        (tmp_path / file_name).write_bytes(
            gzip.compress(content) if file_name.endswith(".gz") else content
        )
    with settings(spark, SMALL_SPLITS_CONF):
        errors_df = find_export_errors(spark, str(tmp_path), SCHEMA)
    assert_same_rows(
        errors_df.select(original_file_name(), *errors_df.columns[1:]), expected
    )


def test_non_utf8_record_is_quarantined_with_its_bytes_preserved(spark, tmp_path):
    non_utf8_line = b"2,s\xe3o \x80\xff,1.0"
    (tmp_path / "export.csv").write_bytes(
        "id,city,price\n1,são �,1.0\n".encode() + non_utf8_line + b"\r\n"
    )
    export = parse_export(spark, str(tmp_path), SCHEMA)
    assert_same_rows(export.rows, [(1, "são �", 1.0)])
    assert [
        text.encode("latin-1")
        for text in collect_column(export.quarantine, "line_text")
    ] == [non_utf8_line]


@pytest.mark.parametrize("separator", SEPARATORS[1:])
def test_separator_is_detected_from_the_header(spark, tmp_path, separator):
    rng = random.Random(1)
    buffer = io.StringIO(newline="")
    tokens = [*SEPARATORS, '"', "\n", "x", " ", "\\", f"\n1{separator}2{separator}3\n"]
    records = [
        tuple("".join(rng.choices(tokens, k=rng.randint(0, 3))) for _ in range(3))
        for _ in range(150)
    ]
    records += [("", "", ""), (" ", "", " ")]
    csv.writer(buffer, delimiter=separator).writerows([("A", "un,used", "c"), *records])
    (tmp_path / "export.csv").write_bytes(f"{buffer.getvalue()}1,2,3".encode())
    with settings(spark, SMALL_SPLITS_CONF):
        export = parse_export(spark, str(tmp_path), "c string, a string")
    assert_same_rows(export.rows, [(c or None, a or None) for a, _, c in records])
    assert collect_column(export.quarantine, "line_text") == ["1,2,3"]


def test_csv_faults_matches_import_counts_for_exports_and_landed_files(spark, tmp_path):
    header = ",".join(m.get_landing_feed("", "raw_order_items")[0].fields)
    (tmp_path / "raw_order_items.csv").write_text(
        f"{header}\no,1,p,s,soon,dear,1\n\no,2\n"
    )
    (tmp_path / "state_codes.csv").write_text("state_code\n")
    feed_dir = tmp_path / m.LANDING_DIR / "feed=order_items"
    feed_dir.mkdir(parents=True)
    (feed_dir / "late.csv").write_text(
        "any header\r\n\r\n" + "o,1,p,s,,1.5,NA\r\n" * 100 + 'o,-1,p,s,,1,1\r\n"o\r\n'
    )
    with settings(spark, SMALL_SPLITS_CONF):
        errors_df = csv_import.csv_faults(spark, str(tmp_path))
    expected = [
        ("raw_order_items.csv", 2, "failed_cast", "price", "dear"),
        ("raw_order_items.csv", 4, "too_few_fields", None, "o,2"),
        ("late.csv", 103, "failed_cast", "order_item_id", "-1"),
        ("late.csv", 104, "unclosed_quote", None, '"o'),
    ]
    assert_same_rows(
        errors_df.drop("file_path"), [("raw_order_items", *error) for error in expected]
    )
    counts_df = csv_import.import_csv_exports(spark, str(tmp_path))
    assert_same_rows(
        counts_df, [("raw_order_items", 102, 2, 2), ("state_codes", 0, 0, 0)]
    )


def test_directory_without_exports_is_rejected(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no CSV export"):
        csv_import.csv_faults(spark, str(tmp_path))
