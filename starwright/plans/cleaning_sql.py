"""DuckDB reference SQL for the full cleaning job. None of these results depend on winsorization."""

from starwright.plans import marketplace as m
from starwright.plans.assessment_sql import scorecards_sql
from starwright.plans.deletions_sql import (
    BLOCKED_CITY,
    INCOMPLETE_ORDER,
    INVALID_CITY,
    exists_in_sql,
)
from starwright.plans.marketplace_sql import (
    ITEMS,
    RAW_TABLES,
    format_per_column,
    label,
    parse_mixed_timestamp,
    title_case,
    trim,
    union_all,
)
from starwright.plans.value_repairs_sql import (
    CATEGORY_CORRECTIONS,
    REPAIRED_SELLER_CITY,
    REPAIRED_TIMES,
    canonical_city,
    with_filled_times,
)

_ORDER_COLUMN_LIST = ", ".join(m.ORDER_COLUMNS)
_IS_SHIPPED_EARLY = exists_in_sql(
    "order_id", "dated_orders", f"{m.CARRIER_TIME} < {m.PURCHASE_TIME}"
)
_IS_BLOCKED_SELLER = exists_in_sql("seller_id", "repaired_sellers", BLOCKED_CITY)
_REPAIRED_TIME_COLUMNS = ", ".join(
    f"{repaired} AS {column}" for column, repaired in REPAIRED_TIMES.items()
)


def _normalize_city_sql(city_column: str, table: str) -> str:
    title_cased = f"SELECT * REPLACE ({title_case(trim(city_column))} AS {city_column}) FROM {table}"
    return f"SELECT * REPLACE ({canonical_city(city_column)} AS {city_column}) FROM ({title_cased})"


# A CTE named <table>_<n> holds the state of that table after deletion step n.
_STEP_CTES = {
    "corrected_products": f"""
        SELECT product_id, coalesce(name, product_category_name) AS product_category_name
        FROM raw_products LEFT JOIN ({CATEGORY_CORRECTIONS}) ON value = product_category_name""",
    "unlisted": """
        SELECT product_category_name, count(*) AS products FROM corrected_products
        WHERE product_category_name NOT IN (SELECT product_category_name FROM raw_categories) GROUP BY 1""",
    "categories_1": """
        FROM raw_categories UNION ALL
        SELECT (SELECT max(line_no) FROM raw_categories) + row_number() OVER (ORDER BY product_category_name),
               product_category_name, product_category_name
        FROM unlisted WHERE products > 1""",
    "one_off_products": f"FROM corrected_products WHERE {exists_in_sql(m.CATEGORY_NAME, 'unlisted', 'products = 1')}",
    "products_1": "FROM corrected_products EXCEPT ALL FROM one_off_products",
    "items_1": f"FROM {ITEMS} WHERE NOT {exists_in_sql('product_id', 'one_off_products')}",
    "orders_1": f"""
        FROM raw_orders
        WHERE {exists_in_sql("order_id", "items_1")}
           OR (SELECT count(*) FROM items_1) = (SELECT count(*) FROM raw_order_items)""",
    "repaired_sellers": f"SELECT seller_id, {REPAIRED_SELLER_CITY} AS seller_city, seller_state FROM raw_sellers",
    "customers_2": f"SELECT customer_id, customer_city, customer_state FROM raw_customers WHERE NOT ({INVALID_CITY})",
    "homeless_orders": f"FROM orders_1 WHERE {exists_in_sql('customer_id', 'raw_customers', INVALID_CITY)}",
    "orders_2": "FROM orders_1 EXCEPT ALL FROM homeless_orders",
    "items_2": f"FROM items_1 WHERE NOT {exists_in_sql('order_id', 'homeless_orders')}",
    "sellers_3": f"FROM repaired_sellers WHERE NOT {_IS_BLOCKED_SELLER}",
    "items_3": f"FROM items_2 WHERE NOT {_IS_BLOCKED_SELLER}",
    "orders_3": f"""
        FROM orders_2
        WHERE {exists_in_sql("order_id", "items_3")} OR NOT EXISTS (FROM repaired_sellers WHERE {BLOCKED_CITY})""",
    "dated_orders": f"SELECT * REPLACE ({format_per_column(parse_mixed_timestamp('@') + ' AS @', m.ORDER_TIME_COLUMNS)}) FROM orders_3",
    "orders_4": f"FROM dated_orders WHERE NOT {_IS_SHIPPED_EARLY}",
    "items_4": f"FROM items_3 WHERE NOT {_IS_SHIPPED_EARLY}",
    "orders_5": "FROM orders_4 WHERE order_status IS DISTINCT FROM 'canceled'",
    "items_5": f"FROM items_4 WHERE {exists_in_sql('order_id', 'orders_5')}",
    "orders_6": f"SELECT {_ORDER_COLUMN_LIST} FROM {with_filled_times('orders_5')} WHERE NOT {INCOMPLETE_ORDER}",
    "items_6": f"FROM items_5 WHERE {exists_in_sql('order_id', 'orders_6')}",
    "products_7": "FROM products_1 WHERE product_category_name IS NOT NULL",
    "items_7": f"FROM items_6 WHERE NOT {exists_in_sql('product_id', 'products_1', 'product_category_name IS NULL')}",
    "orders_7": f"SELECT * REPLACE ({_REPAIRED_TIME_COLUMNS}) FROM orders_6 WHERE {exists_in_sql('order_id', 'items_7')}",
    "categories_8": f"""
        FROM (SELECT line_no, {format_per_column(label("@") + " AS @", m.RECONCILED_SCHEMAS[m.CATEGORY].columns)} FROM categories_1)
        QUALIFY line_no = min(line_no) OVER (PARTITION BY product_category_name)""",
    "final_customers": _normalize_city_sql("customer_city", "customers_2"),
    "final_sellers": _normalize_city_sql("seller_city", "sellers_3"),
    "final_products": f"SELECT product_id, {label(m.CATEGORY_NAME)} AS product_category_name FROM products_7",
    "final_orders": f"SELECT * REPLACE ({format_per_column('@::VARCHAR AS @', m.ORDER_TIME_COLUMNS)}) FROM orders_7",
}

WITH_CLEANING_STEPS = "WITH " + ", ".join(
    f"{name} AS MATERIALIZED ({query})" for name, query in _STEP_CTES.items()
)

CLEANED_TABLES = {
    m.ORDER: "final_orders",
    m.ITEM: "items_7",
    m.CUSTOMER: "final_customers",
    m.SELLER: "final_sellers",
    m.PRODUCT: "final_products",
    m.CATEGORY: "categories_8",
}

CLEANED_ORDERS = f"""{WITH_CLEANING_STEPS}
SELECT * FROM orders_7 JOIN (SELECT order_id, count(*) AS item_count FROM items_7 GROUP BY 1) USING (order_id)"""

CLEANED_ITEMS = f"{WITH_CLEANING_STEPS} SELECT * EXCLUDE ({', '.join(m.AMOUNT_COLUMNS)}) FROM items_7"

_ROW_COUNT_COLUMNS = (
    "order_rows",
    "item_rows",
    "customer_rows",
    "seller_rows",
    "product_rows",
    "category_rows",
)
_TABLES_AFTER_STEP = {
    "raw": "raw_orders raw_order_items raw_customers raw_sellers raw_products raw_categories",
    "category_promote_or_drop": "orders_1 items_1 raw_customers raw_sellers products_1 categories_1",
    "delete_invalid_customers": "orders_2 items_2 customers_2 raw_sellers products_1 categories_1",
    "delete_blocked_sellers": "orders_3 items_3 customers_2 sellers_3 products_1 categories_1",
    "delete_shipped_before_purchase": "orders_4 items_4 customers_2 sellers_3 products_1 categories_1",
    "delete_canceled_orders": "orders_5 items_5 customers_2 sellers_3 products_1 categories_1",
    "delete_incomplete_orders": "orders_6 items_6 customers_2 sellers_3 products_1 categories_1",
    "delete_uncategorized_products": "orders_7 items_7 customers_2 sellers_3 products_7 categories_1",
    "category_dedupe": "orders_7 items_7 customers_2 sellers_3 products_7 categories_8",
}

ROW_COUNTS_BY_STEP = WITH_CLEANING_STEPS + union_all(
    f"SELECT {step_no} AS step_no, '{step}' AS step, "
    + ", ".join(
        f"(SELECT count(*) FROM {table}) AS {column}"
        for table, column in zip(tables.split(), _ROW_COUNT_COLUMNS)
    )
    for step_no, (step, tables) in enumerate(_TABLES_AFTER_STEP.items())
)

SCORES_BEFORE_AND_AFTER = f"""{WITH_CLEANING_STEPS}
SELECT table_name, dimension, raw.score AS score_before, cleaned.score AS score_after,
       raw.issues AS issues_before, cleaned.issues AS issues_after
FROM ({scorecards_sql(RAW_TABLES, *m.TABLES)}) raw JOIN ({scorecards_sql(CLEANED_TABLES, *m.TABLES)}) cleaned USING (table_name, dimension)"""
