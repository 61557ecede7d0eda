"""DuckDB SQL equivalents of the single-rule deletion jobs."""

from starwright.plans import marketplace as m
from starwright.plans.marketplace_sql import (
    TYPED_ORDERS,
    TYPED_TABLES,
    format_per_column,
    is_valid_name,
    union_all,
)


def _deleted_rows_sql(**conditions: str) -> str:
    return union_all(
        f"""SELECT '{name}' AS table_name, {m.RECONCILED_SCHEMAS[name].primary_key[0]} AS row_key,
                   {"order_item_id" if name == m.ITEM else "NULL"}::BIGINT AS order_item_id
            FROM {TYPED_TABLES[name]} WHERE {condition}"""
        for name, condition in conditions.items()
    )


def exists_in_sql(column: str, table: str, condition: str = "true") -> str:
    """Build a predicate that checks for a row in ``table`` matching ``condition`` and ``column``; never null."""
    return (
        f"coalesce({column} IN (SELECT {column} FROM {table} WHERE {condition}), false)"
    )


def _has_no_remaining_items_sql(delete_condition: str) -> str:
    return (
        f"NOT {exists_in_sql('order_id', 'raw_order_items', f'NOT {delete_condition}')}"
    )


INVALID_CITY = f"NOT coalesce({is_valid_name('customer_city')}, false)"
BLOCKED_CITY = "seller_city IN (SELECT city FROM blocked_cities)"
INCOMPLETE_ORDER = f"({format_per_column('@ IS NULL', m.ORDER_COLUMNS, ' OR ')})"

_HAS_INVALID_CUSTOMER = exists_in_sql("customer_id", "raw_customers", INVALID_CITY)
_ORDER_HAS_INVALID_CUSTOMER = exists_in_sql(
    "order_id", "raw_orders", _HAS_INVALID_CUSTOMER
)
_HAS_BLOCKED_SELLER = exists_in_sql("seller_id", "raw_sellers", BLOCKED_CITY)
_ORDER_SHIPPED_EARLY = exists_in_sql(
    "order_id", TYPED_ORDERS, f"{m.CARRIER_TIME} < {m.PURCHASE_TIME}"
)
_HAS_UNCATEGORIZED_PRODUCT = exists_in_sql(
    "product_id", "raw_products", "product_category_name IS NULL"
)
_IS_SINGLETON_CATEGORY = exists_in_sql(m.CATEGORY_NAME, "unlisted", "products = 1")
_HAS_SINGLETON_CATEGORY_PRODUCT = exists_in_sql(
    "product_id", "raw_products", _IS_SINGLETON_CATEGORY
)

_DELETED_FOR_SINGLETON_CATEGORY = _deleted_rows_sql(
    Product=_IS_SINGLETON_CATEGORY,
    OrderItem=_HAS_SINGLETON_CATEGORY_PRODUCT,
    Order=f"EXISTS (FROM raw_order_items WHERE {_HAS_SINGLETON_CATEGORY_PRODUCT}) AND {_has_no_remaining_items_sql(_HAS_SINGLETON_CATEGORY_PRODUCT)}",
)

PROMOTED_AND_DROPPED = f"""
WITH unlisted AS (
    SELECT product_category_name, count(*) AS products FROM raw_products
    WHERE product_category_name NOT IN (SELECT product_category_name FROM raw_categories) GROUP BY 1)
SELECT 'ProductCategoryName' AS table_name, 'promoted' AS outcome, product_category_name AS row_key,
       NULL::BIGINT AS order_item_id
FROM unlisted WHERE products > 1
UNION ALL SELECT table_name, 'deleted', row_key, order_item_id FROM ({_DELETED_FOR_SINGLETON_CATEGORY})"""

DELETED_FOR_INVALID_CITY = _deleted_rows_sql(
    Customer=INVALID_CITY,
    Order=_HAS_INVALID_CUSTOMER,
    OrderItem=_ORDER_HAS_INVALID_CUSTOMER,
)

DELETED_FOR_BLOCKED_CITY = _deleted_rows_sql(
    Seller=_HAS_BLOCKED_SELLER,
    OrderItem=_HAS_BLOCKED_SELLER,
    Order=f"EXISTS (FROM raw_sellers WHERE {BLOCKED_CITY}) AND {_has_no_remaining_items_sql(_HAS_BLOCKED_SELLER)}",
)

DELETED_FOR_EARLY_SHIPMENT = _deleted_rows_sql(
    Order=_ORDER_SHIPPED_EARLY, OrderItem=_ORDER_SHIPPED_EARLY
)

DELETED_AS_CANCELED = _deleted_rows_sql(
    Order="order_status = 'canceled'",
    OrderItem="NOT "
    + exists_in_sql(
        "order_id", "raw_orders", "order_status IS DISTINCT FROM 'canceled'"
    ),
)

DELETED_AS_INCOMPLETE = _deleted_rows_sql(
    Order=INCOMPLETE_ORDER,
    OrderItem="NOT "
    + exists_in_sql("order_id", TYPED_ORDERS, f"NOT {INCOMPLETE_ORDER}"),
)

DELETED_AS_UNCATEGORIZED = _deleted_rows_sql(
    Product="product_category_name IS NULL",
    OrderItem=_HAS_UNCATEGORIZED_PRODUCT,
    Order=_has_no_remaining_items_sql(_HAS_UNCATEGORIZED_PRODUCT),
)

_IS_VALID_PRODUCT = exists_in_sql(m.CATEGORY_NAME, "raw_categories")
_HAS_CUSTOMER = exists_in_sql("customer_id", "raw_customers")
_IS_VALID_ITEM = f"""({exists_in_sql("seller_id", "raw_sellers")} AND {exists_in_sql("product_id", "raw_products", _IS_VALID_PRODUCT)}
                   AND {exists_in_sql("order_id", "raw_orders", _HAS_CUSTOMER)})"""

DELETED_AS_ORPHANS = _deleted_rows_sql(
    Product=f"NOT {_IS_VALID_PRODUCT}",
    OrderItem=f"NOT {_IS_VALID_ITEM}",
    Order=f"NOT ({_HAS_CUSTOMER} AND {exists_in_sql('order_id', 'raw_order_items', _IS_VALID_ITEM)})",
)

DELETION_IMPACT = f"""
SELECT 'invalid_customers' AS scenario,
       (SELECT count(DISTINCT customer_id) FROM raw_customers WHERE {INVALID_CITY}) AS root_count,
       count(*) AS item_rows,
       (SELECT count(DISTINCT order_id) FROM raw_orders WHERE {_HAS_INVALID_CUSTOMER}) AS order_count
FROM raw_order_items WHERE {_ORDER_HAS_INVALID_CUSTOMER}
UNION ALL
SELECT 'blocked_sellers', (SELECT count(DISTINCT seller_id) FROM raw_sellers WHERE {BLOCKED_CITY}),
       count(*), count(DISTINCT order_id)
FROM raw_order_items WHERE {_HAS_BLOCKED_SELLER}
UNION ALL
SELECT 'uncategorized_products',
       (SELECT count(DISTINCT product_id) FROM raw_products WHERE product_category_name IS NULL),
       count(*), count(DISTINCT order_id)
FROM raw_order_items WHERE {_HAS_UNCATEGORIZED_PRODUCT}"""
