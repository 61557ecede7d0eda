"""DuckDB reference SQL for the refreshed dashboard totals, aggregating all facts before and after the refresh."""

from starwright.plans import marketplace as m
from starwright.plans.marketplace_sql import format_per_column, count_where
from starwright.plans.refresh_sql import REFRESHED_FACTS
from starwright.plans.warehouse_sql import FACTS

_METRIC_COLUMNS = f"""
    {format_per_column(count_where("side = '@'") + " AS @_facts", ("earlier", "removed", "added", "later"))},
    coalesce(sum(price) FILTER (side = 'later'), 0) AS price_total,
    coalesce(sum(freight_value) FILTER (side = 'later'), 0) AS freight_total"""

_LOCATION_ROLLUP = f"""SELECT '@' AS rollup_name, @_state AS state, @_city AS city, {_METRIC_COLUMNS}
    FROM sides GROUP BY ROLLUP (@_state, @_city)"""

REFRESHED_TOTALS = f"""
WITH earlier AS MATERIALIZED ({FACTS}), later AS MATERIALIZED ({REFRESHED_FACTS}),
sides AS MATERIALIZED (
    SELECT *, year({m.PURCHASE_TIME})::INT AS purchase_year, month({m.PURCHASE_TIME})::INT AS purchase_month
    FROM (SELECT 'earlier' AS side, * FROM earlier UNION ALL SELECT 'later', * FROM later
          UNION ALL SELECT 'removed', * FROM (FROM earlier EXCEPT FROM later)
          UNION ALL SELECT 'added', * FROM (FROM later EXCEPT FROM earlier)))
SELECT rollup_name, product_category_name, purchase_year, purchase_month, state, city,
       CASE WHEN earlier_facts = 0 THEN 'created' WHEN later_facts = 0 THEN 'dropped'
            WHEN removed_facts + added_facts > 0 THEN 'updated' ELSE 'kept' END AS outcome,
       removed_facts, added_facts, later_facts AS fact_count, price_total, freight_total
FROM (SELECT 'category_month' AS rollup_name, product_category_name, purchase_year, purchase_month, {_METRIC_COLUMNS}
      FROM sides GROUP BY ROLLUP (product_category_name), ROLLUP (purchase_year, purchase_month)
      UNION ALL BY NAME {format_per_column(_LOCATION_ROLLUP, ("customer", "seller"), " UNION ALL BY NAME ")})
WHERE earlier_facts + later_facts > 0"""
