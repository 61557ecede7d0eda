"""DuckDB SQL equivalents of the incremental load and upsert jobs."""

from starwright.plans import marketplace as m
from starwright.plans.marketplace_sql import count_where, union_all
from starwright.plans.sales_star import DIM_CATEGORY, FACT_TABLE, SALES_STAR
from starwright.plans.warehouse_sql import FACTS

_INCREMENTAL_TABLES = [
    (FACT_TABLE, SALES_STAR.grain, "NULL"),
    *(
        (dim.name, dim.key_columns, dim.first_id)
        for dim in SALES_STAR.dimensions
        if dim is not DIM_CATEGORY
    ),
]

ROWS_PER_LOAD = f"WITH facts AS MATERIALIZED ({FACTS}) " + union_all(
    f"""SELECT '{name}' AS table_name, {count_where("early")} AS first_rows, {count_where("NOT early")} AS added_rows,
               {first_id} + nullif(count(*), 0) - 1 AS max_id
        FROM (SELECT bool_or(year({m.PURCHASE_TIME}) < 2018) AS early FROM facts GROUP BY {", ".join(key_columns)})"""
    for name, key_columns, first_id in _INCREMENTAL_TABLES
)

LATEST_CHANGES = f"""
SELECT {", ".join(m.ORDER_COLUMNS)}, update_id, changed_at,
       count(DISTINCT update_id) OVER (PARTITION BY order_id) AS update_count
FROM order_updates QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1"""

MERGED_ORDERS = f"""
SELECT *, 'kept' AS outcome FROM raw_orders WHERE order_id NOT IN (SELECT order_id FROM order_updates)
UNION ALL
SELECT {", ".join(m.ORDER_COLUMNS)}, if(order_id IN (SELECT order_id FROM raw_orders), 'updated', 'inserted')
FROM ({LATEST_CHANGES})"""
