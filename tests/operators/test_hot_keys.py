"""Test skew handling: a hot key with a third of all rows must not be processed by a single task."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, nullif, when, xxhash64

from starwright.functions.times import from_epoch_seconds
from starwright.operators.audit import AuditedTable
from starwright.operators.duplicates import duplicate_rows, keep_first
from starwright.operators.imputation import ImputationSpec, impute
from starwright.operators.joins import fan_out, lookup, add_placeholder_parents
from starwright.operators.quality import (
    QualityAssessment,
    AllowedValuesRule,
    QualityRules,
)
from starwright.plans import marketplace as m
from starwright.streaming.item_checks import build_deadline_alerts
from tests.support import get_executed_plan, settings

# Simulate a large table with a few megabytes: disable broadcast joins and lower the skewed partition threshold.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
}


def join_to_hot_parents(rows):
    children_df = rows.sparkSession.range(-100, 2000).toDF("key")
    return fan_out(
        children_df, add_placeholder_parents(children_df, rows, ["key"]), ["key"]
    )


def remove_odd_keys(rows):
    odd_keys_df = rows.select("key").distinct().filter("key % 2 = 1")
    return (
        AuditedTable.of(rows, "T", ["key"])
        .remove_keys("delete", odd_keys_df, "odd")
        .rows
    )


def build_alerts_with_hot_key(rows, hot_side):
    def make_events(keys_df, timestamp_col):
        return keys_df.select(
            col("key").alias("order_id"),
            from_epoch_seconds(F.hash(*keys_df.columns)).alias(timestamp_col),
        )

    small_df = rows.sparkSession.range(2000).toDF("key")
    return build_deadline_alerts(
        *(
            make_events(rows if side == hot_side else small_df, side)
            for side in (m.SHIPPING_LIMIT, m.CARRIER_TIME)
        )
    )


OPERATIONS = {
    "hot_deadlines": lambda rows: build_alerts_with_hot_key(rows, m.SHIPPING_LIMIT),
    "hot_handovers": lambda rows: build_alerts_with_hot_key(rows, m.CARRIER_TIME),
    "fan_out": join_to_hot_parents,
    "lookup": lambda rows: lookup(rows, rows.groupBy("key").count(), ["key"]),
    "duplicate_rows": lambda rows: duplicate_rows(rows, ["key"]),
    "quality_flags": lambda rows: QualityAssessment(
        rows,
        "T",
        QualityRules(
            unique=["key"], validity={"key": [AllowedValuesRule(rows.select("key"))]}
        ),
    ).row_flags("payload"),
    "keep_first": lambda rows: keep_first(
        AuditedTable.of(rows, "T", ["key"]), "dedupe", ["key"], ["payload"]
    ).rows,
    "impute": lambda rows: impute(
        AuditedTable.of(rows, "T", ["key"]), [ImputationSpec("amount", "median", "key")]
    ).rows,
    "remove_keys": remove_odd_keys,
}


@pytest.mark.parametrize("operation", OPERATIONS)
def test_join_on_hot_key_splits_skewed_partition(spark, operation):
    skewed_df = spark.range(0, 90_000, 1, 8).select(
        when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key"),
        md5(col("id").cast("string")).alias("payload"),
        nullif(col("id") % 10, lit(0)).alias("amount"),
    )
    with settings(spark, LARGE_TABLE_CONF):
        result_df = OPERATIONS[operation](skewed_df)
        plan = get_executed_plan(result_df.agg(F.max(xxhash64(*result_df.columns))))
    assert "skew=true" in plan
    assert "Window" not in plan
