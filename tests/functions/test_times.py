"""Reading and writing times. The session's zone skips 2017-03-12 02:30 and repeats 2017-11-05 01:30."""

from datetime import datetime

from pyspark.sql.functions import col

from starwright.functions import times
from tests.support import collect_column

TIME_IN_DST_GAP = datetime(2017, 3, 12, 2, 30)


def test_parse_time_requires_exact_format(frame):
    invalid_values = [
        *(
            "2017-02-30 10:00:00",
            "2017-05-05 24:00:00",
            "2017-05-05 10:00:60",
            "0000-01-01 00:00:00",
            "2017-05-05",
        ),
        *(
            "2017-5-5 10:00:00",
            " 2017-05-05 10:00:00",
            "2017-05-05 10:00:00\n",
            "2017-05-05T10:00:00",
            "",
            None,
        ),
    ]
    parsed = collect_column(
        frame("value string", [str(TIME_IN_DST_GAP), *invalid_values]),
        times.parse_time(col("value")),
    )
    assert parsed == [TIME_IN_DST_GAP] + [None] * len(invalid_values)


def test_normalize_time_parses_mixed_formats_month_first(frame):
    cases = {
        "03/12/2017 02:30:00": "2017-03-12 02:30:00",
        "03/12/2017T02:30:00": "2017-03-12 02:30:00",
        "\u00a02017-03-12\t": "2017-03-12 00:00:00",
        "02/29/2016": "2016-02-29 00:00:00",
        "02/29/2017": None,
        "25/03/2017": None,
        "3/12/2017": None,
        "2017-03-12  02:30:00": None,
        "2017-03-12 02:30": None,
        "2017-03-12 02:30:00Z": None,
    }
    normalized = times.normalize_time(col("value"))
    assert collect_column(frame("value string", list(cases)), normalized) == list(
        cases.values()
    )


def test_epoch_seconds_ignores_time_zone_and_round_trips(frame):
    timestamps = [
        TIME_IN_DST_GAP,
        datetime(2017, 11, 5, 1, 30),
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(9999, 12, 31),
    ]
    df = frame("time timestamp_ntz", timestamps)
    seconds = times.epoch_seconds(col("time"))
    assert collect_column(df, seconds) == [
        (ts - datetime(1970, 1, 1)).total_seconds() for ts in timestamps
    ]
    assert collect_column(df, times.from_epoch_seconds(seconds)) == timestamps


def test_extract_year_month_returns_null_for_invalid_timestamps(frame):
    df = frame("value string", ["2017-03-12 02:30:00", "2017-03-32 02:30:00", None])
    assert collect_column(df, times.extract_year_month(col("value"))) == [
        "2017-03",
        None,
        None,
    ]
