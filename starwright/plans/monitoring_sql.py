"""DuckDB SQL reference query for the scorecards, fully recomputed after each of the four deliveries."""

from starwright.plans import marketplace as m
from starwright.plans.assessment_sql import scorecards_sql
from starwright.plans.incremental_sql import MERGED_ORDERS
from starwright.plans.ingestion_sql import ITEM_RECORDS_WITH_TEXT_LIMIT, SELLER_RECORDS
from starwright.plans.marketplace_sql import RAW_TABLES, union_all

_TABLES_AFTER_SECOND_DELIVERY = RAW_TABLES | {m.ORDER: "early_orders"}
_TABLES_AFTER_THIRD_DELIVERY = _TABLES_AFTER_SECOND_DELIVERY | {
    m.ITEM: "all_items",
    m.SELLER: "all_sellers",
}
_TABLES_PER_DELIVERY = (
    RAW_TABLES,
    _TABLES_AFTER_SECOND_DELIVERY,
    _TABLES_AFTER_THIRD_DELIVERY,
    _TABLES_AFTER_THIRD_DELIVERY | {m.ORDER: "final_orders"},
)

_SCORES = union_all(
    f"""SELECT {delivery} AS delivery, table_name, dimension, (SELECT count(*) FROM {tables[name]}) AS row_count,
               issues, score, status FROM ({scorecards_sql(tables, name)})"""
    for delivery, tables in enumerate(_TABLES_PER_DELIVERY, start=1)
    for name in m.TABLES
)

SCORES_PER_DELIVERY = f"""
WITH early_updates AS (FROM order_updates WHERE year(sent_at) < 2018),
early_orders AS MATERIALIZED ({MERGED_ORDERS.replace("order_updates", "early_updates")}),
final_orders AS MATERIALIZED ({MERGED_ORDERS}),
all_items AS MATERIALIZED (FROM {RAW_TABLES[m.ITEM]} UNION ALL BY NAME FROM ({ITEM_RECORDS_WITH_TEXT_LIMIT})),
all_sellers AS MATERIALIZED (FROM raw_sellers UNION ALL BY NAME FROM ({SELLER_RECORDS}))
SELECT *, issues - lag(issues) OVER (PARTITION BY table_name, dimension ORDER BY delivery) AS issue_change
FROM ({_SCORES})"""
