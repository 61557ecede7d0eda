"""A data quality scorecard for wholesale line items, applying the quality operators to a custom schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starwright.functions.logic import is_true_or_null
from starwright.operators.joins import lookup
from starwright.operators.quality import (
    SCORE_COLUMNS,
    QualityAssessment,
    QualityRules,
    YearRangeRule,
)

FIRST_SHIPPING_YEAR = 1996


def scorecard_custom_rules(spark: SparkSession, source: str) -> DataFrame:
    """Score the ``lineitem`` table, joining it to ``orders`` for the cross-table rules."""
    line_items_df = spark.read.parquet(f"{source}/lineitem.parquet")
    orders_df = spark.read.parquet(f"{source}/orders.parquet").select(
        col("o_orderkey").alias("l_orderkey"), "o_orderkey", "o_orderdate"
    )
    rules = QualityRules(
        required=line_items_df.columns,
        unique=["l_orderkey", "l_linenumber"],
        validity={
            "l_orderkey": [lambda key: key == col("o_orderkey")],
            "l_quantity": [lambda quantity: quantity > 0],
            "l_extendedprice": [lambda price: price > 0],
        },
        consistency={
            "shipped_after_ordered": is_true_or_null(
                col("l_shipdate") >= col("o_orderdate")
            )
        },
        timeliness=YearRangeRule(col("l_shipdate"), FIRST_SHIPPING_YEAR),
    )
    return (
        QualityAssessment(
            lookup(line_items_df, orders_df, ["l_orderkey"]), "lineitem", rules
        )
        .scorecard()
        .select(*SCORE_COLUMNS)
    )
