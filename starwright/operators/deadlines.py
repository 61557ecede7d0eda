"""Compare deadlines with events that share a key, without a many-to-many join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when, zeroifnull

from starwright.functions.logic import is_true
from starwright.operators.joins import lookup, prefilter_by_keys, split_by_key_match
from starwright.operators.numbering import add_running_total
from starwright.sources.workspace import materialize


def count_late_events(
    deadlines_df: DataFrame,
    events_df: DataFrame,
    key: str,
    due_column: str,
    event_time_column: str,
) -> DataFrame:
    """For each deadline, count the events that share its ``key``, are comparable with it, and occur after it.

    Adds ``event_count``, ``comparable_count`` and ``late_count``. A key's first and last event times resolve
    nearly every deadline. Only deadlines between the two need a running total over the key's events, so a key
    that repeats on both sides costs the sum of its row counts rather than their product.
    """
    event_stats_df = events_df.groupBy(key).agg(
        count("*").alias("event_count"),
        count(event_time_column).alias("_timed"),
        F.min(event_time_column).alias("_first"),
        F.max(event_time_column).alias("_last"),
    )
    deadline = col(due_column)
    non_null_count = col("_timed")
    first_time = col("_first")
    last_time = col("_last")
    is_within_span = is_true((first_time <= deadline) & (deadline < last_time))
    spans_df = materialize(event_stats_df.filter(first_time < last_time), "event-spans")
    candidates_df = lookup(
        prefilter_by_keys(deadlines_df, spans_df, [key]), spans_df, [key], "inner"
    )
    within_span_df = materialize(candidates_df.filter(is_within_span), "deadlines")

    matched_events_df, _ = split_by_key_match(
        events_df.filter(isnotnull(event_time_column)), within_span_df, [key]
    )
    timeline_df = (
        matched_events_df.select(
            key, col(event_time_column).alias(due_column), lit(1).alias("_events")
        )
        .unionByName(within_span_df.select(key, due_column, lit(0).alias("_events")))
        .groupBy(key, due_column)
        .agg(F.sum("_events").alias("_events"))
    )
    on_time_counts_df = add_running_total(
        timeline_df,
        "_in_time",
        col("_events"),
        deadline.cast("date"),
        [due_column],
        [key],
    )

    outside_span_df = lookup(deadlines_df, event_stats_df, [key]).filter(
        ~is_within_span
    )
    outside_span_df = outside_span_df.withColumn(
        "_in_time", when(deadline < first_time, 0).otherwise(non_null_count)
    )
    within_span_counts_df = lookup(
        within_span_df, on_time_counts_df.drop("_events"), [key, due_column]
    )
    return outside_span_df.unionByName(within_span_counts_df).select(
        *deadlines_df.columns,
        zeroifnull("event_count").alias("event_count"),
        zeroifnull(when(isnotnull(due_column), non_null_count)).alias(
            "comparable_count"
        ),
        zeroifnull(non_null_count - col("_in_time")).alias("late_count"),
    )
