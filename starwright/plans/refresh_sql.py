"""DuckDB SQL reference queries for the warehouse refresh, comparing full fact builds before and after it."""

from starwright.plans import marketplace as m
from starwright.plans.incremental_sql import MERGED_ORDERS
from starwright.plans.ingestion_sql import ITEM_RECORDS_WITH_TEXT_LIMIT, SELLER_RECORDS
from starwright.plans.marketplace_sql import RAW_TABLES
from starwright.plans.warehouse_sql import FACTS, build_facts_sql, build_wide_items_sql

_MERGED_TABLES = RAW_TABLES | {
    m.ORDER: f"(SELECT * EXCLUDE (outcome) FROM ({MERGED_ORDERS}))",
    m.SELLER: f"(FROM raw_sellers UNION ALL BY NAME FROM ({SELLER_RECORDS}))",
    m.ITEM: f"""(FROM {RAW_TABLES[m.ITEM]} UNION ALL BY NAME
                 FROM ({ITEM_RECORDS_WITH_TEXT_LIMIT}) WHERE order_item_id IS NOT NULL)""",
}

REFRESHED_FACTS = build_facts_sql(_MERGED_TABLES)

REFRESHED_WIDE_ITEMS = build_wide_items_sql(_MERGED_TABLES)

CHANGED_FACTS = f"""
WITH earlier AS MATERIALIZED ({FACTS}), later AS MATERIALIZED ({REFRESHED_FACTS})
SELECT 'removed' AS change, * FROM (FROM earlier EXCEPT FROM later)
UNION ALL SELECT 'added', * FROM (FROM later EXCEPT FROM earlier)"""
