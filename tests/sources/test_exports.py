"""Tests that every CSV export line is loaded or quarantined. All rows and errors are synthetic."""

import csv
import io

import hypothesis
import pytest
from hypothesis import strategies as st

from starwright.plans import csv_import
from starwright.plans import marketplace as m
from starwright.sources.exports import MalformedExportError, parse_export
from tests.support import (
    assert_same_rows,
    read_report,
    collect_sorted_rows,
    settings,
    collect_column,
)

HEADER = "seller_id,seller_zip_code_prefix,seller_city,seller_state"
SELLERS_SCHEMA = m.INPUT_SCHEMAS["raw_sellers"]
MALFORMED_LINES = [
    's1,01234,"rio,SP',
    "s2,01234,rio, claro,SP",
    "s3,01234,rio",
    's4,01234,"rio"x,SP',
    's5,01234,rio,"SP',
]


def test_every_line_is_loaded_or_quarantined_even_if_the_file_is_split(
    spark, tmp_path, caplog
):
    valid_rows = [(f"s{i}", "01234", 'rio, "claro"', "SP") for i in range(1000)]
    lines = [f'{seller_id},01234,"rio, ""claro""",SP' for seller_id, *_ in valid_rows]
    for i, line in enumerate(MALFORMED_LINES):
        lines.insert(200 * i + 10, line)
    (tmp_path / "raw_sellers.csv").write_bytes(
        "\r\n".join([f"\ufeff{HEADER}", *lines, ""]).encode()
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        sellers_df = m.read_input(spark, str(tmp_path), "raw_sellers")
    assert_same_rows(sellers_df, valid_rows)
    assert len(sellers_df.inputFiles()) > 3 and "'quarantined_lines': 5" in caplog.text

    report_df = csv_import.import_csv_exports(spark, str(tmp_path), f"{tmp_path}/out")
    assert_same_rows(report_df, [("raw_sellers", 1000, 5, 0)])
    assert_same_rows(m.read_input(spark, f"{tmp_path}/out", "raw_sellers"), valid_rows)
    assert (
        sorted(
            collect_column(
                spark.read.parquet(f"{tmp_path}/out/quarantine"), "line_text"
            )
        )
        == MALFORMED_LINES
    )
    assert read_report(tmp_path / "out/csv_report")[0]["quarantined_lines"] == "5"


def test_columns_are_selected_by_name_and_failed_casts_are_counted(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(
        'Price,"un.used",zip,n\n"1,5",x,00123,12.0\n2.5,x,NA,1.5\nN/A,x,,\n'
    )
    export = parse_export(spark, str(path), "zip string, n int, price double")
    assert_same_rows(
        export.rows, [("00123", 12, None), (None, None, 2.5), (None, None, None)]
    )
    assert_same_rows(export.counts(), [(3, 0, 2)])
    assert_same_rows(export.failed_casts(), [("n", 1), ("price", 1)])
    with pytest.raises(MalformedExportError, match="weight"):
        parse_export(spark, str(path), "zip string, weight int")


def test_multipart_export_rows_are_numbered_by_file_name_not_by_size(spark, tmp_path):
    export_dir = tmp_path / "city_aliases.csv"
    export_dir.mkdir()
    second_part_spellings = [f"spelling {i}" for i in range(900)]
    for file_name, spellings in {
        "1.csv": ["first"],
        "2.csv": second_part_spellings,
    }.items():
        (export_dir / file_name).write_text(
            "".join(f"{spelling},canonical\n" for spelling in ["spelling", *spellings])
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        aliases_df = m.read_input(spark, str(tmp_path), "city_aliases")
    assert collect_sorted_rows(aliases_df.drop("canonical")) == list(
        enumerate(["first", *second_part_spellings], 1)
    )


def test_part_files_with_different_headers_are_rejected(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(MalformedExportError, match="different headers"):
        parse_export(spark, str(tmp_path), "a int, b int")


def test_multiline_records_load_across_splits_and_next_to_malformed_lines(
    spark, tmp_path
):
    cities = ["two\nlines", "\nfirst", "last\n", 'a\r\n\n""b"",\nc'] * 10
    lines = [HEADER]
    for i, city in enumerate(cities):
        lines += [f's{i},1,"{city}",SP', *MALFORMED_LINES[i % 7 : i % 7 + 1]]
    (tmp_path / "export.csv").write_bytes("\n".join([*lines, HEADER]).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        export = parse_export(spark, str(tmp_path), SELLERS_SCHEMA)
    expected = [
        (f"s{i}", "1", city.replace('""', '"'), "SP") for i, city in enumerate(cities)
    ]
    assert_same_rows(export.rows, [*expected, tuple(HEADER.split(","))])
    assert sorted(collect_column(export.quarantine, "line_text")) == sorted(
        line for line in lines if line in MALFORMED_LINES
    )


def test_long_multiline_records_load_among_malformed_lines(spark, tmp_path):
    cities = [
        "\n".join(f'line ""{i}""' for i in range(line_count))
        for line_count in (16, 17, 3000)
    ]
    lines = [HEADER]
    for i, city in enumerate(cities):
        lines += [
            *MALFORMED_LINES * 20,
            f's{i},1,"{city}","S\nP"',
            f't{i},1,"{city}",SP',
        ]
    (tmp_path / "raw_sellers.csv").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        export = m.read_export(spark, str(tmp_path), "raw_sellers")
    expected = [
        (f"{id_prefix}{i}", "1", city.replace('""', '"'), state)
        for i, city in enumerate(cities)
        for id_prefix, state in (("s", "S\nP"), ("t", "SP"))
    ]
    assert_same_rows(export.rows, expected)
    assert sorted(collect_column(export.quarantine, "line_text")) == sorted(
        MALFORMED_LINES * 60
    )


def test_lines_inside_a_quoted_field_are_not_parsed_as_separate_records(
    spark, tmp_path
):
    cities = ["Rua A\nap 1,bloco 2,centro,SP\nrio", f"\n{HEADER}\n" + "a,b,c,d\n" * 300]
    lines = [
        HEADER,
        "s0,1,rio,RJ",
        *(f's{i},1,"{city}",RJ' for i, city in enumerate(cities, start=1)),
    ]
    (tmp_path / "export.csv").write_text(
        "\n".join([*lines, 's3,"1', '",",a,b,c",",', '"', "s4,1,rio,RJ"])
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        export = parse_export(spark, str(tmp_path), SELLERS_SCHEMA)
    expected = [
        (f"s{i}", "1", city, "RJ")
        for i, city in [*enumerate(["rio", *cities]), (4, "rio")]
    ]
    assert_same_rows(export.rows, [*expected, ("s3", "1\n", ",a,b,c", ",\n")])
    assert export.quarantine.isEmpty()


def test_unbalanced_quotes_quarantine_only_their_own_lines(spark, tmp_path):
    valid_lines = [f"p{i},1,rio,SP" for i in range(100)]
    unbalanced_lines = [MALFORMED_LINES[0], MALFORMED_LINES[4], 'x",1,rio,SP']
    lines = [
        HEADER,
        unbalanced_lines[0],
        *valid_lines,
        unbalanced_lines[1],
        *valid_lines,
        's,1,"\nboth\n",SP',
        *valid_lines,
        unbalanced_lines[2],
    ]
    (tmp_path / "1.csv").write_text("\n".join(lines[:-101]))
    (tmp_path / "2.csv").write_text("\n".join([HEADER, *lines[-102:]]))
    export = parse_export(spark, str(tmp_path), SELLERS_SCHEMA)
    assert_same_rows(
        export.rows,
        [tuple(line.split(",")) for line in valid_lines * 3]
        + [("s", "1", "\nboth\n", "SP")] * 2,
    )
    assert sorted(collect_column(export.quarantine, "line_text")) == unbalanced_lines


FIELDS = st.lists(
    st.sampled_from(['"', ",", "\n", "\r\n", "x", " ", "\\", "é", "\n1,2,3\n", '","']),
    max_size=5,
)
RECORDS = st.lists(st.tuples(*[FIELDS.map("".join)] * 3), min_size=8, max_size=20)
DIALECTS = st.tuples(
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]), st.sampled_from(["\n", "\r\n"])
)


@hypothesis.settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[hypothesis.Phase.generate],
    suppress_health_check=list(hypothesis.HealthCheck),
)
@hypothesis.given(
    st.lists(st.tuples(RECORDS, DIALECTS), min_size=6, max_size=8),
    st.integers(100, 400),
)
def test_parsing_valid_files_matches_stdlib_csv_reader(
    spark, tmp_path_factory, parts, split_bytes
):
    export_dir, expected = tmp_path_factory.mktemp("export"), []
    for i, (records, (quoting, line_terminator)) in enumerate(parts):
        buffer = io.StringIO(newline="")
        csv.writer(buffer, quoting=quoting, lineterminator=line_terminator).writerows(
            records
        )
        (export_dir / f"{i}.csv").write_bytes(
            f"a,b,c{line_terminator}{buffer.getvalue()}".encode()
        )
        expected += csv.reader(io.StringIO(buffer.getvalue(), newline=""))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        export = parse_export(
            spark, str(export_dir), "line_no long, a string, b string, c string"
        )
    numbered_rows = [
        (i, *(field or None for field in record))
        for i, record in enumerate(expected, start=1)
    ]
    assert_same_rows(export.rows, numbered_rows)
    assert export.quarantine.isEmpty()


def test_record_exceeding_max_record_lines_is_fully_quarantined(spark, tmp_path):
    (tmp_path / "export.csv").write_text('a,b\n1,"x\ny"\n2,"x\ny\nz"\n')
    assert_same_rows(
        parse_export(
            spark, str(tmp_path), "a int, b string", max_record_lines=2
        ).counts(),
        [(1, 3, 0)],
    )
