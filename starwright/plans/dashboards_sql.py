"""DuckDB reference SQL for the dashboard aggregations."""

from starwright.plans import marketplace as m
from starwright.plans.marketplace_sql import format_per_column, count_where
from starwright.plans.warehouse_sql import FACTS

_TOTAL_AGGREGATES = "count(*) AS fact_count, sum(price) AS price_total, sum(freight_value) AS freight_total"

CATEGORY_TOTALS = f"""
SELECT product_category_name, purchase_year, purchase_month, {_TOTAL_AGGREGATES}
FROM (SELECT *, year({m.PURCHASE_TIME})::INT AS purchase_year, month({m.PURCHASE_TIME})::INT AS purchase_month FROM ({FACTS}))
GROUP BY ROLLUP (product_category_name), ROLLUP (purchase_year, purchase_month) HAVING fact_count > 0"""

LOCATION_TOTALS = f"WITH facts AS MATERIALIZED ({FACTS}) " + format_per_column(
    f"""SELECT '@' AS side, @_state AS state, @_city AS city, {_TOTAL_AGGREGATES}
        FROM facts GROUP BY ROLLUP (@_state, @_city) HAVING fact_count > 0""",
    ("customer", "seller"),
    " UNION ALL ",
)

ROUTE_METRICS = f"""
SELECT seller_state, customer_state, count(*) AS fact_count,
       {count_where(f"{m.DELIVERY_TIME}::DATE > {m.ESTIMATED_DELIVERY_TIME}::DATE")} AS late_count,
       avg(span) AS mean_days, median(span) AS median_days, avg(freight_value) AS mean_freight
FROM (SELECT *, (epoch({m.DELIVERY_TIME}) - epoch({m.PURCHASE_TIME})) / 86400 AS span FROM ({FACTS}))
GROUP BY seller_state, customer_state"""
