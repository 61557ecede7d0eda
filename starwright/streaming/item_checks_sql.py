"""DuckDB reference queries for the final results of the item streams."""

from starwright.plans import marketplace as m
from starwright.plans.amount_outliers_sql import iqr_bounds_sql, out_of_bounds_sql
from starwright.plans.assessment_sql import invalid_cells
from starwright.plans.marketplace_sql import (
    ITEMS,
    RAW_TABLES,
    TYPED_ITEMS,
    TYPED_ORDERS,
    format_per_column,
    count_where,
)

_FAILED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN {is_invalid} OR {'false' if column == m.SHIPPING_LIMIT else f'{column} IS NULL'} THEN '{column}' END"
    for column, is_invalid in invalid_cells(RAW_TABLES)[m.ITEM].items()
)

ROUTED_ITEMS = f"""
SELECT order_id, order_item_id, if(failed_columns = '', 'accepted', 'quarantined') AS outcome, failed_columns
FROM (SELECT *, concat_ws(',', {_FAILED_COLUMN_EXPRS}) AS failed_columns FROM {ITEMS})"""

DEADLINE_ALERTS = f"""
SELECT DISTINCT order_id, order_item_id, {m.SHIPPING_LIMIT}, {m.CARRIER_TIME},
       date_diff('second', {m.SHIPPING_LIMIT}, {m.CARRIER_TIME}) AS seconds_late
FROM {TYPED_ITEMS} JOIN {TYPED_ORDERS} USING (order_id) WHERE {m.SHIPPING_LIMIT} < {m.CARRIER_TIME}"""

_OUTSIDE_HISTORICAL_FENCES = out_of_bounds_sql(
    "@", *(f"(SELECT {bound} FROM history)" for bound in iqr_bounds_sql("@", 3))
)

OUTLIERS_PER_SELLER = f"""
WITH history AS (FROM {TYPED_ITEMS} WHERE year(shipping_limit_date) < 2018)
SELECT seller_id, count(*) AS screened_rows, {count_where("outlying")} AS outlier_rows
FROM (SELECT seller_id, {format_per_column(_OUTSIDE_HISTORICAL_FENCES, m.AMOUNT_COLUMNS, " OR ")} AS outlying
      FROM {TYPED_ITEMS} WHERE coalesce(year(shipping_limit_date) >= 2018, true))
GROUP BY seller_id"""
