"""Test lookups, row numbering and late event counts against naive single-machine implementations."""

import random
from datetime import datetime, timedelta

from pyspark.sql.functions import col, expr
from starwright.operators.deadlines import count_late_events
from starwright.operators.joins import (
    find_unmatched_keys,
    fan_out,
    add_membership_flag,
    lookup,
    add_placeholder_parents,
)
from starwright.operators.numbering import add_row_numbers, add_running_total
from tests.shuffles import run_and_count_shuffled_rows
from tests.support import assert_same_rows, settings


def test_null_join_keys_match_only_when_nulls_match_is_enabled(frame):
    keys_df = frame("key string", ["a", "", None])
    names_df = frame("key string, name string", [("", "blank"), (None, "null")])
    assert_same_rows(
        lookup(keys_df, names_df, ["key"]), [("a", None), ("", "blank"), (None, None)]
    )
    assert_same_rows(
        lookup(keys_df, names_df, ["key"], nulls_match=True),
        [("a", None), ("", "blank"), (None, "null")],
    )
    assert_same_rows(
        fan_out(keys_df, add_placeholder_parents(keys_df, names_df, ["key"]), ["key"]),
        lookup(keys_df, names_df, ["key"]),
    )
    assert_same_rows(lookup(keys_df, names_df, ["key"], "left_anti"), [("a",), (None,)])
    assert_same_rows(
        add_membership_flag(keys_df, names_df.select("key"), "known"),
        [("a", False), ("", True), (None, False)],
    )
    assert_same_rows(
        find_unmatched_keys(keys_df.union(keys_df), names_df, ["key"]),
        [("a",), (None,)],
    )


def test_row_numbers_are_consecutive_and_independent_of_partitioning(spark):
    values_df = spark.range(-50, 950).select((col("id") * 7).alias("value"))
    expected = [(1000 + index, (index - 50) * 7) for index in range(1000)]
    for coalesce_enabled in ("true", "false"):
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": coalesce_enabled}
        ):
            assert_same_rows(
                add_row_numbers(values_df.repartition(3), "n", 1000, ["value"]),
                expected,
            )
    assert_same_rows(add_row_numbers(values_df.limit(0), "n", 1000, ["value"]), [])


def test_running_totals_restart_in_each_group(frame):
    rows = [
        (group, position, position % 4)
        for group in ("a", None)
        for position in range(30)
    ]
    df = frame("group string, position int, weight int", rows)
    totals_df = add_running_total(
        df, "total", col("weight"), expr("position div 7"), ["position"], ["group"]
    )
    assert_same_rows(
        totals_df,
        [(*row, sum(position % 4 for position in range(row[1] + 1))) for row in rows],
    )


def test_late_event_counts_match_naive_join(frame):
    rng = random.Random(3)
    timestamps = [
        None,
        *(datetime(2017, 3, 10) + timedelta(hours=9 * step) for step in range(12)),
    ]
    deadlines = [(rng.choice("aaabcdx"), rng.choice(timestamps)) for _ in range(150)]
    events = [(rng.choice("aaaab"), rng.choice(timestamps)) for _ in range(60)] + [
        ("c", timestamps[5]),
        ("d", None),
    ]
    expected = []
    for key, deadline in deadlines:
        matched_times = [
            event_time for event_key, event_time in events if event_key == key
        ]
        comparable_times = [
            event_time for event_time in matched_times if deadline and event_time
        ]
        expected.append(
            (
                key,
                deadline,
                len(matched_times),
                len(comparable_times),
                sum(deadline < event_time for event_time in comparable_times),
            )
        )

    input_dfs = frame("key string, due timestamp_ntz", deadlines), frame(
        "key string, at timestamp_ntz", events
    )
    assert_same_rows(count_late_events(*input_dfs, "key", "due", "at"), expected)


def test_deadlines_for_single_event_keys_are_shuffled_once(spark):
    day_offset_sql = "timestampadd(DAY, {}, TIMESTAMP_NTZ '2018-01-01 00:00:00')".format
    deadlines_df = spark.range(1000).selectExpr(
        "id AS key", f"{day_offset_sql(1)} AS due", "-id AS payload"
    )
    events_df = spark.range(1001).selectExpr(
        "id % 1000 AS key", f"{day_offset_sql('2 * (id div 1000)')} AS at"
    )
    late_counts_df, shuffled_row_count = run_and_count_shuffled_rows(
        spark,
        "payload",
        lambda: count_late_events(deadlines_df, events_df, "key", "due", "at"),
    )
    assert_same_rows(
        late_counts_df.select("key", "late_count"),
        [(key, int(key == 0)) for key in range(1000)],
    )
    assert 1000 <= shuffled_row_count < 1100
