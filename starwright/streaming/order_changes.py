"""Streaming jobs for order change events, which may be late, duplicated or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit
from pyspark.sql.streaming import DataStreamWriter

from starwright.functions.logic import all_of, any_of, count_true
from starwright.functions.times import is_time
from starwright.plans import marketplace as m
from starwright.plans.incremental import CHANGE_ORDER
from starwright.plans.quality_rules import build_chronology_rules
from starwright.sources.workspace import new_scratch_path
from starwright.streaming.backfill import backfill_inbox
from starwright.streaming.file_streams import (
    Inbox,
    run_available_now,
    deduplicate_stream,
)
from starwright.streaming.sinks import UpsertTable

# A change counts as late if it is sent more than this long after its event time.
WATERMARK_DELAY = "INTERVAL 24 HOURS"

_UPDATES = "order_updates"


def order_state_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the upsert table with the current state of each order."""
    schema = f"{m.INPUT_SCHEMAS['raw_orders']}, update_id bigint, changed_at timestamp_ntz, update_count bigint"
    return UpsertTable(
        spark,
        f"{output}/order_state",
        schema,
        ["order_id"],
        CHANGE_ORDER,
        ["update_count"],
    )


def track_order_state(
    spark: SparkSession, inbox: Inbox, output: str
) -> DataStreamWriter:
    """Build the stream writer for :func:`order_state_table`. An older change never overwrites a newer one."""
    updates = deduplicate_stream(
        inbox.read(spark, m.INPUT_SCHEMAS[_UPDATES]).drop("sent_at"), ["update_id"]
    )
    return order_state_table(spark, output).fed_by(
        updates.withColumn("update_count", lit(1))
    )


def daily_quality_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the upsert table with data quality metrics per change date."""
    sum_columns = (
        "update_count",
        "null_cells",
        "invalid_rows",
        "inconsistent_rows",
        "late_rows",
    )
    schema = ", ".join(
        ["change_day date", *(f"{column} bigint" for column in sum_columns)]
    )
    return UpsertTable(
        spark, f"{output}/daily_quality", schema, ["change_day"], totals=sum_columns
    )


def track_daily_quality(
    spark: SparkSession, inbox: Inbox, output: str
) -> DataStreamWriter:
    """Build the stream writer for :func:`daily_quality_table`, deduplicating changes by ``update_id``."""
    metrics = {
        "update_count": lit(1),
        "null_cells": count_true(isnull(column) for column in m.ORDER_COLUMNS),
        "invalid_rows": any_of(
            isnotnull(column) & ~is_time(col(column)) for column in m.ORDER_TIME_COLUMNS
        ),
        "inconsistent_rows": ~all_of(build_chronology_rules().values()),
        "late_rows": col("sent_at") > col("changed_at") + expr(WATERMARK_DELAY),
    }
    updates = inbox.read(spark, m.INPUT_SCHEMAS[_UPDATES]).select(
        "update_id",
        col("changed_at").cast("date").alias("change_day"),
        *(metric.cast("int").alias(name) for name, metric in metrics.items()),
    )
    return daily_quality_table(spark, output).fed_by(
        deduplicate_stream(updates, ["update_id"]).drop("update_id")
    )


def stream_order_state(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream ``order_updates`` into a table of each order's current state, and return that table."""
    output = output or new_scratch_path(spark, "order-state")
    run_available_now(
        spark,
        track_order_state(
            spark, backfill_inbox(spark, source, _UPDATES, output), output
        ),
    )
    return order_state_table(spark, output).read()


def stream_quality_by_day(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream ``order_updates`` into a table of daily quality and lateness metrics, and return that table."""
    output = output or new_scratch_path(spark, "daily-quality")
    run_available_now(
        spark,
        track_daily_quality(
            spark, backfill_inbox(spark, source, _UPDATES, output), output
        ),
    )
    return daily_quality_table(spark, output).read()
