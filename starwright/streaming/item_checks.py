"""Streaming checks on order items: referential integrity, shipping deadlines and outliers."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.streaming import DataStreamWriter

from starwright.functions.logic import all_matching_labels
from starwright.functions.times import seconds_between
from starwright.operators.joins import lookup, stack
from starwright.operators.outliers import IqrRule, is_flagged_by_any
from starwright.operators.profiling import Distributions
from starwright.operators.quality import VALIDITY, QualityAssessment, QualityRules
from starwright.plans import marketplace as m
from starwright.plans.amount_outliers import fit_amount_fences, is_in_training_period
from starwright.plans.quality_rules import QualityRuleSet
from starwright.plans.tuning import DEFAULT_TUNING, TuningConfig
from starwright.session import map_concurrently, run_concurrently
from starwright.sources import files
from starwright.sources.batches import BatchedTables
from starwright.sources.buckets import MIN_BUCKETS
from starwright.sources.snapshots import Draft, Layout, Manifest, VersionedTables
from starwright.sources.workspace import materialize, new_scratch_path, scratch_scope
from starwright.streaming.backfill import backfill_inbox
from starwright.streaming.file_streams import (
    Inbox,
    run_available_now,
    deduplicate_stream,
)
from starwright.streaming.sinks import (
    UpsertTable,
    build_append_writer,
    drain_batch,
    build_routing_writer,
)

ACCEPTED, QUARANTINED = "accepted", "quarantined"
DEADLINES = "deadlines"
HANDOVERS = "handovers"
ALERTS = "alerts"

_ITEMS, _ORDERS = "raw_order_items", "raw_orders"
_ITEM_SCHEMA = m.INPUT_SCHEMAS[_ITEMS]


def routed_item_tables(spark: SparkSession, output: str) -> BatchedTables:
    """Return the output tables for accepted and quarantined items."""
    schema = f"{_ITEM_SCHEMA}, failed_columns string"
    return BatchedTables(spark, output, {ACCEPTED: schema, QUARANTINED: schema})


def route_items(
    spark: SparkSession, inbox: Inbox, rules: QualityRules, output: str
) -> DataStreamWriter:
    """Build the stream writer for :func:`routed_item_tables`. A column fails if it is invalid, or required and null.

    Parent table keys are snapshotted once, when this function is called.
    """
    rules = rules.with_stored_values(spark)

    def validate_items(items: DataFrame) -> DataFrame:
        assessment = QualityAssessment(items, m.ITEM, rules, [VALIDITY])
        required_columns = rules.required or items.columns
        failures = {
            column: assessment.fails(VALIDITY, column)
            | (isnull(column) & (column in required_columns))
            for column in rules.validity
        }
        return assessment.flagged.select(
            *items.columns, all_matching_labels(failures).alias("failed_columns")
        )

    is_valid = col("failed_columns") == ""
    routes = {
        ACCEPTED: lambda items: items.filter(is_valid),
        QUARANTINED: lambda items: items.filter(~is_valid),
    }
    return build_routing_writer(
        routed_item_tables(spark, output),
        inbox.read(spark, _ITEM_SCHEMA),
        validate_items,
        routes,
    )


def stream_item_quarantine(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream items into ``accepted`` and ``quarantined``, and return each item's outcome and failed columns."""
    output = output or new_scratch_path(spark, "item-quarantine")
    inbox = backfill_inbox(spark, source, _ITEMS, output)
    run_available_now(
        spark,
        route_items(
            spark, inbox, QualityRuleSet.of(spark, source).rules(m.ITEM), output
        ),
    )
    store = routed_item_tables(spark, output)
    return stack(
        store.read(outcome).select(
            *m.ITEM_KEY, lit(outcome).alias("outcome"), "failed_columns"
        )
        for outcome in store.schemas
    )


def deadline_tables(spark: SparkSession, output: str) -> VersionedTables:
    """Return the versioned tables of deduplicated shipping deadlines, carrier handovers and the resulting alerts."""
    deadline_schema = (
        f"order_id string, order_item_id bigint, {m.SHIPPING_LIMIT} timestamp_ntz"
    )
    layouts = {
        DEADLINES: Layout(deadline_schema, bucket_by="order_id"),
        HANDOVERS: Layout(
            f"order_id string, {m.CARRIER_TIME} timestamp_ntz", bucket_by="order_id"
        ),
        ALERTS: Layout(
            f"{deadline_schema}, {m.CARRIER_TIME} timestamp_ntz, seconds_late bigint"
        ),
    }
    return VersionedTables(spark, output, layouts)


def build_deadline_alerts(deadlines: DataFrame, handovers: DataFrame) -> DataFrame:
    """Return one alert per deadline and later handover of the same order. Skewed keys on either side are split."""
    shipping_limit = col(m.SHIPPING_LIMIT)
    carrier_time = col(m.CARRIER_TIME)
    breaches = lookup(deadlines, handovers, ["order_id"], "inner").filter(
        shipping_limit < carrier_time
    )
    return breaches.withColumn(
        "seconds_late", seconds_between(shipping_limit, carrier_time)
    )


def _add_events(draft: Draft, events: DataFrame) -> None:
    """Append new deadlines and handovers, plus the alerts from joining them to each other and to stored events."""
    spark = draft.store.spark
    deadlines = events.filter(isnull(m.CARRIER_TIME)).drop(m.CARRIER_TIME)
    handovers = events.select("order_id", m.CARRIER_TIME).dropna()
    stored_deadlines, stored_handovers = run_concurrently(
        spark,
        lambda: draft.matching(DEADLINES, handovers),
        lambda: draft.matching(HANDOVERS, deadlines),
    )
    alerts = build_deadline_alerts(deadlines, handovers.union(stored_handovers)).union(
        build_deadline_alerts(stored_deadlines, handovers)
    )
    new_rows_by_table = {DEADLINES: deadlines, HANDOVERS: handovers, ALERTS: alerts}
    map_concurrently(
        spark,
        lambda table: draft.append(table, new_rows_by_table[table]),
        new_rows_by_table,
    )
    map_concurrently(spark, draft.limit_segments, new_rows_by_table)


def raise_deadline_alerts(
    spark: SparkSession,
    items_inbox: Inbox,
    orders_inbox: Inbox,
    output: str,
    num_buckets: int | None = None,
) -> DataStreamWriter:
    """Build the stream writer for :func:`deadline_tables`. Deadlines and handovers may arrive in either order.

    A stream-stream join cannot split a skewed key, so each micro-batch is joined to the stored tables instead. Only
    the buckets for the batch's orders are read, and small files are compacted as they accumulate. The first batch
    fixes ``num_buckets``, which defaults to one per core.
    """
    store = deadline_tables(spark, output)
    initial_manifest = Manifest(
        buckets=num_buckets or max(MIN_BUCKETS, spark.sparkContext.defaultParallelism)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        committed_count = store.snapshot().manifest.version
        if batch_id < committed_count:
            drain_batch(batch_df)
            return
        with scratch_scope(spark), store.publishing(
            f"batch {batch_id}", None if committed_count else initial_manifest
        ) as draft:
            _add_events(draft, materialize(batch_df, "arrivals"))

    streams = (
        items_inbox.read(spark, _ITEM_SCHEMA).select(*m.ITEM_KEY, m.SHIPPING_LIMIT),
        orders_inbox.read(spark, m.INPUT_SCHEMAS[_ORDERS]).select(
            "order_id", m.CARRIER_TIME
        ),
    )
    events = m.with_parsed_times(
        streams[0].unionByName(streams[1], allowMissingColumns=True)
    )
    valid_events = events.dropna(subset="order_id").dropna(
        how="all", subset=[m.SHIPPING_LIMIT, m.CARRIER_TIME]
    )
    writer = (
        deduplicate_stream(valid_events, valid_events.columns)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
    )
    return writer.option("checkpointLocation", f"{output}/_checkpoint")


def stream_deadline_breaches(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stream items and orders separately, and return an alert for each item shipped after its deadline."""
    output = output or new_scratch_path(spark, "deadline-alerts")
    items_inbox, orders_inbox = map_concurrently(
        spark,
        lambda name: backfill_inbox(spark, source, name, output),
        [_ITEMS, _ORDERS],
    )
    run_available_now(
        spark, raise_deadline_alerts(spark, items_inbox, orders_inbox, output)
    )
    return deadline_tables(spark, output).snapshot().read(ALERTS)


def load_or_fit_fences(
    training_df: DataFrame, path: str, tuning: TuningConfig = DEFAULT_TUNING
) -> list[IqrRule]:
    """Load the amount IQR fences from ``path``. If missing, fit them on ``training_df`` and save them for restarts."""
    spark = training_df.sparkSession
    if not files.read_text(spark, path):
        fitted_rules = fit_amount_fences(
            Distributions(training_df, m.AMOUNT_COLUMNS), tuning
        )
        files.write_text(
            spark, path, json.dumps([asdict(rule) for rule in fitted_rules])
        )
    return [IqrRule(**fields) for fields in json.loads(files.read_text(spark, path))]


def seller_counts_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the upsert table with running counts of screened items and outliers per seller."""
    schema = "seller_id string, screened_rows bigint, outlier_rows bigint"
    sum_columns = ("screened_rows", "outlier_rows")
    return UpsertTable(
        spark, f"{output}/seller_counts", schema, ["seller_id"], totals=sum_columns
    )


def screen_items(
    spark: SparkSession,
    inbox: Inbox,
    fences: Sequence[IqrRule],
    output: str,
    tuning: TuningConfig = DEFAULT_TUNING,
) -> list[DataStreamWriter]:
    """Build the stream writers that append outlier items to ``outliers`` and update :func:`seller_counts_table`."""
    items = inbox.read(spark, _ITEM_SCHEMA).filter(~is_in_training_period(tuning))
    is_outlier = is_flagged_by_any(fences)
    counts = items.select(
        "seller_id",
        lit(1).alias("screened_rows"),
        is_outlier.cast("int").alias("outlier_rows"),
    )
    outliers = items.filter(is_outlier)
    return [
        build_append_writer(outliers, f"{output}/outliers"),
        seller_counts_table(spark, output).fed_by(counts),
    ]


def stream_outlier_screen(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tuning: TuningConfig = DEFAULT_TUNING,
) -> DataFrame:
    """Check streamed items against IQR fences fitted on historical items, and return the counts per seller."""
    output = output or new_scratch_path(spark, "outlier-screen")
    training_df = m.read_table(spark, source, m.ITEM).filter(
        is_in_training_period(tuning)
    )
    fences = load_or_fit_fences(training_df, f"{output}/fences.json", tuning)
    run_available_now(
        spark,
        *screen_items(
            spark, backfill_inbox(spark, source, _ITEMS, output), fences, output, tuning
        ),
    )
    return seller_counts_table(spark, output).read()
