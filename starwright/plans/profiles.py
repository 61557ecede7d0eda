"""Jobs that profile the distributions of amounts, product measures and keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit

from starwright.functions.times import extract_year_month
from starwright.operators.features import fit_scalers
from starwright.operators.joins import stack
from starwright.operators.profiling import (
    Distributions,
    estimate_distinct,
    estimate_percentiles,
    profile_columns,
    profile_skew,
)
from starwright.plans import marketplace as m
from starwright.session import map_concurrently

# The percentiles used for the IQR fences and winsorization bounds, plus the median.
TRACKED_PERCENTILES = (1, 25, 50, 75, 99)


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact counts, moments, quartiles and mode for the amounts and product measures."""
    amounts_df = m.read_table(spark, source, m.ITEM).select(*m.AMOUNT_COLUMNS)
    measures_df = m.read_input(spark, source, "raw_products").drop(
        "product_id", m.CATEGORY_NAME
    )
    return stack(
        map_concurrently(
            spark,
            lambda df: profile_columns(Distributions(df, df.columns)),
            [amounts_df, measures_df],
        )
    )


def skew_profile(spark: SparkSession, source: str) -> DataFrame:
    """Measure the skewness of price and freight, which determines the suitable outlier detection methods."""
    return profile_skew(
        Distributions(m.read_table(spark, source, m.ITEM), m.AMOUNT_COLUMNS)
    )


def scale_amounts(spark: SparkSession, source: str) -> DataFrame:
    """Build model features from price and freight by imputing nulls with the median, then standardizing."""
    items_df = m.read_table(spark, source, m.ITEM)
    price_scaler, freight_scaler = fit_scalers(
        Distributions(items_df, m.AMOUNT_COLUMNS)
    )
    return items_df.select(
        *m.ITEM_KEY,
        price_scaler.scaled().alias("price_scaled"),
        freight_scaler.scaled().alias("freight_scaled"),
    )


def approx_amount_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate percentiles of the amounts in one pass, over ``all`` items and per month of the shipping limit."""
    periods = explode(array(lit("all"), extract_year_month(col(m.SHIPPING_LIMIT))))
    items_df = (
        m.read_table(spark, source, m.ITEM)
        .withColumn("period", periods)
        .dropna(subset="period")
    )
    return estimate_percentiles(
        items_df, m.AMOUNT_COLUMNS, TRACKED_PERCENTILES, ["period"]
    )


def approx_distinct_counts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the cardinality of key and timestamp columns, to size the dimensions before building them."""
    columns = {
        m.ITEM: ("order_id", "product_id", "seller_id"),
        m.ORDER: ("order_id", "customer_id", *m.ORDER_TIME_COLUMNS),
    }
    tables = m.read_tables(spark, source, columns)
    return stack(
        m.prepend_table_name(estimate_distinct(df, columns[table]), table)
        for table, df in tables.items()
    )
