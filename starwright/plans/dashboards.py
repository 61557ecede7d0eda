"""Dashboard aggregations over the star schema's fact and dimension tables.

The ``compute_*`` functions take a persisted star schema, as returned by ``warehouse.read_star``. The jobs build one first.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit

from starwright.functions.times import seconds_between
from starwright.operators.joins import lookup, stack
from starwright.operators.quantiles import Histogram
from starwright.operators.star import Dimension
from starwright.plans import marketplace as m
from starwright.plans import sales_star
from starwright.plans.sales_star import FACT_TABLE, SALES_STAR
from starwright.plans.warehouse import build_star
from starwright.sources.workspace import materialize

SECONDS_PER_DAY = 86_400


def _total_aggregates() -> list[Column]:
    return [
        count("*").alias("fact_count"),
        F.sum("price").alias("price_total"),
        F.sum("freight_value").alias("freight_total"),
    ]


def _rollup_aggregates() -> list[Column]:
    """Sum the totals pre-aggregated at the finest grain, to avoid expanding each fact row once per grouping set."""
    return [
        F.sum(column).alias(column)
        for column in ("fact_count", "price_total", "freight_total")
    ]


def compute_category_totals(star: Mapping[str, DataFrame]) -> DataFrame:
    """Roll up totals by purchase month, year and all time, per category and overall; a null key means all values."""
    category = m.CATEGORY_NAME
    year = "purchase_year"
    month = "purchase_month"
    column_renames = dict(
        zip(sales_star.DIM_PURCHASE_TIME.calendar_columns, (month, year))
    )
    facts = SALES_STAR.joined(
        star, sales_star.DIM_PURCHASE_TIME, sales_star.DIM_CATEGORY
    ).withColumnsRenamed(column_renames)
    grouping_sets = [
        [*category_keys, *time_keys]
        for category_keys in ([category], [])
        for time_keys in ([year, month], [year], [])
    ]
    monthly_totals = facts.groupBy(category, year, month).agg(*_total_aggregates())
    return monthly_totals.groupingSets(grouping_sets, category, year, month).agg(
        *_rollup_aggregates()
    )


def compute_location_totals(star: Mapping[str, DataFrame]) -> DataFrame:
    """Roll up totals by city, state and overall, for customer and seller locations; a null key means all values."""

    def rollup_by_location(side: str, dimension: Dimension) -> DataFrame:
        totals_by_id = (
            star[FACT_TABLE].groupBy(dimension.id_column).agg(*_total_aggregates())
        )
        locations = star[dimension.name].withColumnsRenamed(
            dict(zip(dimension.key_columns, ("city", "state")))
        )
        totals = (
            totals_by_id.join(locations, dimension.id_column)
            .rollup("state", "city")
            .agg(*_rollup_aggregates())
        )
        return totals.select(lit(side).alias("side"), "*")

    return stack(
        [
            rollup_by_location("customer", sales_star.DIM_CUSTOMER_LOCATION),
            rollup_by_location("seller", sales_star.DIM_SELLER_LOCATION),
        ]
    )


def compute_route_metrics(star: Mapping[str, DataFrame]) -> DataFrame:
    """Compute delivery days, late delivery counts and mean freight for each seller and customer state pair."""
    route_keys = ["seller_state", "customer_state"]
    facts = SALES_STAR.joined(
        star,
        sales_star.DIM_SELLER_LOCATION,
        sales_star.DIM_CUSTOMER_LOCATION,
        sales_star.DIM_ESTIMATED_DELIVERY_TIME,
        sales_star.DIM_PURCHASE_TIME,
        sales_star.DIM_DELIVERY_TIME,
    )
    deliveries = materialize(
        facts.select(
            *route_keys,
            "freight_value",
            (
                seconds_between(col(m.PURCHASE_TIME), col(m.DELIVERY_TIME))
                / SECONDS_PER_DAY
            ).alias("days"),
            (
                col(m.DELIVERY_TIME).cast("date")
                > col(m.ESTIMATED_DELIVERY_TIME).cast("date")
            ).alias("is_late"),
        ),
        "deliveries",
    )
    metrics = deliveries.groupBy(*route_keys).agg(
        count("*").alias("fact_count"),
        count_if("is_late").alias("late_count"),
        avg("days").alias("mean_days"),
        avg("freight_value").alias("mean_freight"),
    )
    medians = Histogram.of(deliveries, col("days"), route_keys).quantiles(
        median_days=0.5
    )
    return lookup(metrics, medians, route_keys).select(
        *route_keys,
        "fact_count",
        "late_count",
        "mean_days",
        "median_days",
        "mean_freight",
    )


def rollup_category_month(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the star schema and roll up revenue and freight by category, month and year."""
    return compute_category_totals(build_star(spark, source, output))


def rollup_locations(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the star schema and roll up revenue and freight by city and state, for customers and sellers."""
    return compute_location_totals(build_star(spark, source, output))


def delivery_by_route(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the star schema and compute delivery time, lateness and freight per seller and customer state pair."""
    return compute_route_metrics(build_star(spark, source, output))
