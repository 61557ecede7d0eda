"""Test format inference for timestamp columns against ``strptime``."""

import random
from datetime import datetime, timedelta

import pytest

from starwright.operators.date_formats import (
    DAY_FIRST,
    MONTH_FIRST,
    DateParser,
    build_format_report,
)
from tests.support import assert_same_rows

EXPECTED_TIMESTAMPS = {
    " 2017/03/12T02:30\t": "2017-03-12 02:30:00",
    "2016-02-29 23:59:59.999999999": "2016-02-29 23:59:59",
    "31.12.0001": "0001-12-31 00:00:00",
    "7 mAr, 2018 08:05": "2018-03-07 08:05:00",
    "1582-10-10": "1582-10-10 00:00:00",
    **dict.fromkeys(
        [
            "2017-02-29",
            "0000-01-01",
            "2017-1-05",
            "7 Foo, 2018",
            "",
            "31x12x2017",
            "٢٠١٧-01-01",
            None,
        ]
    ),
    **dict.fromkeys(
        f"2017-01-05{suffix}"
        for suffix in (" 24:00", " 10:00:60", " 10:00.5", "  10:00", " 10:00:00Z", " 1")
    ),
}


def test_values_are_parsed_strictly_and_changes_are_logged(audited):
    table = audited("id int, at string", list(enumerate(EXPECTED_TIMESTAMPS)))
    parser = DateParser(["dd.MM.yyyy", "d MMM, yyyy"])
    rewritten = parser.rewrite(table, parser.infer(table.rows, ["at"]))
    expected_changes = [
        (before, after)
        for before, after in EXPECTED_TIMESTAMPS.items()
        if before != after
    ]
    assert_same_rows(
        rewritten.rows.select("id", "at"), enumerate(EXPECTED_TIMESTAMPS.values())
    )
    assert_same_rows(
        rewritten.log().select("value_before", "value_after"), expected_changes
    )


def read(text, pattern):
    try:
        return str(datetime.strptime(text, pattern))
    except ValueError:
        return None


def test_day_month_order_is_inferred_per_column_by_majority(spark, audited):
    rng = random.Random(0)
    day_first = "%d/%m/%Y %H:%M"
    month_first = "%m/%d/%Y %H:%M"
    timestamps = [
        datetime(2016, 1, 1) + timedelta(minutes=rng.randrange(10**6))
        for _ in range(300)
    ]
    columns = {
        "days": [
            ts.strftime(month_first if index < 20 else day_first)
            for index, ts in enumerate(timestamps)
        ],
        "tied": [
            ts.strftime(pattern)
            for ts in timestamps[:150]
            for pattern in (day_first, month_first)
        ],
        "repeated": ["13/01/2017 00:00"] * 200
        + [ts.strftime(month_first) for ts in timestamps[:100]],
    }
    table = audited(
        "days string, tied string, repeated string", list(zip(*columns.values()))
    )
    inferred_formats = DateParser().infer(table.rows, list(columns))
    assert [column.order for column in inferred_formats.values()] == [
        DAY_FIRST,
        MONTH_FIRST,
        DAY_FIRST,
    ]

    expected = []
    for raw_values in zip(*columns.values()):
        parsed_values = list(map(read, raw_values, (day_first, month_first, day_first)))
        candidate_parses = [
            {read(value, day_first), read(value, month_first)} - {None}
            for value in raw_values
        ]
        expected.append(
            (
                *parsed_values,
                parsed_values.count(None),
                sum(len(parses) > 1 for parses in candidate_parses),
            )
        )
    assert_same_rows(DateParser().rewrite(table, inferred_formats).rows, expected)
    assert sum(column.ambiguous for column in inferred_formats.values()) == sum(
        row[-1] for row in expected
    )
    failed_count = [row[0] for row in expected].count(None)
    report_df = build_format_report(spark, inferred_formats).filter(
        "column_name = 'days' AND cells > 0"
    )
    assert_same_rows(
        report_df.select("format", "cells", "failed_cells"),
        [("dd/MM/yyyy", 300 - failed_count, failed_count)],
    )


@pytest.mark.parametrize("pattern", ["yy-MM-dd", "yyyy-MM", "dd/dd/yyyy"])
def test_incomplete_date_format_raises(pattern):
    with pytest.raises(ValueError, match="year, month and day"):
        DateParser([pattern])
