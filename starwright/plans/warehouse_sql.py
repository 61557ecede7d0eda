"""DuckDB reference queries for the warehouse jobs."""

from __future__ import annotations

from collections.abc import Mapping

from starwright.plans import marketplace as m
from starwright.plans.assessment_sql import is_duplicate_sql
from starwright.plans.deletions_sql import exists_in_sql
from starwright.plans.marketplace_sql import (
    RAW_TABLES,
    TYPED_ORDERS,
    format_per_column,
    count_where,
    union_all,
    with_parsed_times,
)
from starwright.plans.sales_star import DIM_CATEGORY, SALES_STAR, TIME_DIMENSIONS

_LOCATION_COLUMNS = (*m.LOCATION_COLUMNS[m.CUSTOMER], *m.LOCATION_COLUMNS[m.SELLER])
_GRAIN_COLUMNS = ", ".join(
    (m.CATEGORY_NAME, *_LOCATION_COLUMNS, *m.ORDER_TIME_COLUMNS, "order_item_id")
)


def build_item_outcomes_sql(tables: Mapping[str, str]) -> str:
    """Return a query that labels each joined item row with its fact table load ``outcome``."""
    return f"""
    SELECT *, coalesce(fault, CASE WHEN row_number() OVER grain = 1 THEN 'loaded'
                                   WHEN order_id = first(order_id) OVER grain THEN 'repeated'
                                   ELSE 'collapsed' END) AS outcome
    FROM (
        SELECT *, CASE WHEN NOT {exists_in_sql("order_id", tables[m.ORDER])} THEN 'no_order'
                       WHEN NOT {exists_in_sql(m.CATEGORY_NAME, tables[m.CATEGORY])} THEN 'no_category'
                       WHEN {format_per_column("@ IS NULL", _LOCATION_COLUMNS, " OR ")} THEN 'no_location'
                       WHEN {format_per_column("@ IS NULL", m.ORDER_TIME_COLUMNS, " OR ")} THEN 'no_time'
                       WHEN price IS NULL OR freight_value IS NULL THEN 'no_amount' END AS fault
        FROM {tables[m.ITEM]}
        LEFT JOIN {with_parsed_times(tables[m.ORDER])} USING (order_id) LEFT JOIN {tables[m.PRODUCT]} USING (product_id)
        LEFT JOIN {tables[m.CUSTOMER]} USING (customer_id) LEFT JOIN {tables[m.SELLER]} USING (seller_id))
    WINDOW grain AS (PARTITION BY fault, {_GRAIN_COLUMNS} ORDER BY order_id, price, freight_value)"""


def build_facts_sql(tables: Mapping[str, str]) -> str:
    """Return a query for the fact rows with their natural keys."""
    return f"SELECT {_GRAIN_COLUMNS}, price, freight_value FROM ({build_item_outcomes_sql(tables)}) WHERE outcome = 'loaded'"


def build_wide_items_sql(tables: Mapping[str, str]) -> str:
    """Return a query for the items that have an order, denormalized with their parent tables' attributes."""
    return f"""
    SELECT order_id, order_item_id, product_id, seller_id, customer_id, order_status, product_category_name,
           {", ".join((*_LOCATION_COLUMNS, *m.ORDER_TIME_COLUMNS))}, price, freight_value
    FROM ({build_item_outcomes_sql(tables)}) WHERE outcome <> 'no_order'"""


def build_star_stats_sql(tables: Mapping[str, str]) -> str:
    """Return a query for the row count, id range and totals of each star schema table."""
    dimension_stats_sql = union_all(
        f"""SELECT '{dimension.name}' AS table_name, count(*) AS row_count,
                   min({dimension.first_id})::BIGINT AS min_id, min_id + row_count - 1 AS max_id,
                   NULL::DOUBLE AS price_total, NULL::DOUBLE AS freight_total
            FROM (SELECT DISTINCT {", ".join(dimension.key_columns)}
                  FROM {tables[m.CATEGORY] if dimension is DIM_CATEGORY else "facts"})"""
        for dimension in SALES_STAR.dimensions
    )
    return f"""WITH facts AS MATERIALIZED ({build_facts_sql(tables)}) {dimension_stats_sql}
               UNION ALL SELECT 'FactTable', count(*), NULL, NULL, sum(price), sum(freight_value) FROM facts"""


FACTS = build_facts_sql(RAW_TABLES)

STAR_STATS = build_star_stats_sql(RAW_TABLES)

ITEM_OUTCOMES = f"""
SELECT outcome, count(*) AS row_count, coalesce(sum(price), 0) AS price_total,
       coalesce(sum(freight_value), 0) AS freight_total
FROM ({build_item_outcomes_sql(RAW_TABLES)}) GROUP BY outcome"""

WIDE_ITEMS = build_wide_items_sql(RAW_TABLES)

_HAS_ITEMS = exists_in_sql("order_id", "raw_order_items")

TIME_MEMBERS = union_all(
    f"""SELECT '{dimension.name}' AS dimension, time_value, 99999 + row_number() OVER (ORDER BY time_value) AS time_id,
               month(time_value)::INT AS time_month, year(time_value)::INT AS time_year
        FROM (SELECT DISTINCT {dimension.key_columns[0]} AS time_value FROM {TYPED_ORDERS} WHERE {_HAS_ITEMS})
        WHERE time_value IS NOT NULL"""
    for dimension in TIME_DIMENSIONS
)

LOCATION_MEMBERS = f"""
SELECT *, if(dimension = 'SellerInformation', 299999, 199999)
          + row_number() OVER (PARTITION BY dimension ORDER BY city, state) AS location_id
FROM (
    SELECT 'CustomerInformation' AS dimension, customer_city AS city, customer_state AS state
    FROM raw_customers WHERE {exists_in_sql("customer_id", "raw_orders", _HAS_ITEMS)}
    UNION SELECT 'SellerInformation', seller_city, seller_state
    FROM raw_sellers WHERE {exists_in_sql("seller_id", "raw_order_items", exists_in_sql("order_id", "raw_orders"))})
WHERE city IS NOT NULL AND state IS NOT NULL"""

CATEGORY_MEMBERS = """
SELECT 999 + dense_rank() OVER (ORDER BY product_category_name) AS id_product_category_name,
       product_category_name, product_category_name_english,
       (SELECT count(*) FROM raw_products WHERE product_category_name = entry.product_category_name) AS product_rows
FROM raw_categories entry QUALIFY line_no = min(line_no) OVER (PARTITION BY product_category_name)"""

_SURROGATE_KEYS = ", ".join(
    f"{dimension.first_id - 1} + dense_rank() OVER (ORDER BY {', '.join(dimension.key_columns)}) AS {dimension.id_column}"
    for dimension in SALES_STAR.dimensions
    if dimension is not DIM_CATEGORY
)

FACTS_WITH_IDS = f"""
SELECT id_product_category_name, {_SURROGATE_KEYS}, order_item_id, price, freight_value,
       product_category_name, {", ".join((*_LOCATION_COLUMNS, *m.ORDER_TIME_COLUMNS))}
FROM ({FACTS}) JOIN ({CATEGORY_MEMBERS}) USING (product_category_name)"""

# Primary and foreign keys are valid by construction, so only values copied from the source can violate constraints.
_CUSTOMER_LOCATIONS = "(SELECT DISTINCT customer_city, customer_state FROM facts)"
_SELLER_LOCATIONS = "(SELECT DISTINCT seller_city, seller_state FROM facts)"

STAR_VIOLATIONS = (
    f"WITH facts AS MATERIALIZED ({FACTS}), categories AS ({CATEGORY_MEMBERS}) "
    + union_all(
        f"""SELECT '{table_name}' AS table_name, '{column}' AS column_name, '{constraint_kind}' AS constraint_kind,
               {count_where("broken")} AS violations
        FROM (SELECT {format_per_column(violation_template, [column])} AS broken FROM {relation}) HAVING violations > 0"""
        for table_name, relation, column, constraint_kind, violation_template in (
            (
                "ProductCategories",
                "categories",
                m.CATEGORY_NAME,
                "max_length",
                "length(@) > 100",
            ),
            (
                "ProductCategories",
                "categories",
                m.CATEGORY_TRANSLATION,
                "max_length",
                "length(@) > 100",
            ),
            (
                "ProductCategories",
                "categories",
                m.CATEGORY_TRANSLATION,
                "not_null",
                "@ IS NULL",
            ),
            (
                "ProductCategories",
                "categories",
                m.CATEGORY_TRANSLATION,
                "unique",
                is_duplicate_sql("@"),
            ),
            (
                "CustomerInformation",
                _CUSTOMER_LOCATIONS,
                "customer_city",
                "max_length",
                "length(@) > 100",
            ),
            (
                "CustomerInformation",
                _CUSTOMER_LOCATIONS,
                "customer_state",
                "max_length",
                "length(@) > 2",
            ),
            (
                "SellerInformation",
                _SELLER_LOCATIONS,
                "seller_city",
                "max_length",
                "length(@) > 100",
            ),
            (
                "SellerInformation",
                _SELLER_LOCATIONS,
                "seller_state",
                "max_length",
                "length(@) > 2",
            ),
        )
    )
)
