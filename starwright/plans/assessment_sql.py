"""DuckDB SQL equivalents of the assessment jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from starwright.plans import marketplace as m
from starwright.plans.marketplace_sql import (
    ITEMS,
    CHRONOLOGY_VIOLATION,
    RAW_TABLES,
    TYPED_ITEMS,
    TYPED_ORDERS,
    format_per_column,
    is_valid_name,
    is_orphan,
    count_where,
    time,
    trim,
    union_all,
)


def is_duplicate_sql(*columns: str) -> str:
    """Return a predicate that is true when another row has the same values in ``columns``."""
    return f"count(*) OVER (PARTITION BY {', '.join(columns)}) > 1"


def scorecard(name: str, table: str, required: Sequence[str], **failures: str) -> str:
    """Build a table's scorecard query from its required columns and a failure condition for each other dimension."""
    null_count = format_per_column("(@ IS NULL)::INT", required, " + ")
    flags = ", ".join(
        f"coalesce({condition}, false)::INT AS {dimension}"
        for dimension, condition in failures.items()
    )
    dimension_scores = union_all(
        f"""SELECT '{name}' AS table_name, '{dimension}' AS dimension,
                   round(1 - sum({dimension}) / (count(*) * {cells_per_row}), 6) AS score,
                   coalesce(sum({dimension}), 0)::BIGINT AS issues,
                   CASE WHEN score >= 0.95 THEN 'green' WHEN score >= 0.8 THEN 'yellow' WHEN score >= 0 THEN 'red' END
                   AS status,
                   {count_where(f"{dimension} > 0")} AS rows_affected
            FROM faults"""
        for dimension, cells_per_row in {
            "Completeness": len(required),
            **dict.fromkeys(failures, 1),
        }.items()
    )
    return f"WITH faults AS MATERIALIZED (SELECT {null_count} AS Completeness, {flags} FROM {table}) {dimension_scores}"


def invalid_cells(tables: Mapping[str, str]) -> dict[str, dict[str, str]]:
    """Return the predicates that identify invalid cells, keyed by table and column."""

    def is_unparseable_time(column: str) -> str:
        return f"({column} IS NOT NULL AND {time(column)} IS NULL)"

    state_codes = "(SELECT state_code FROM state_codes)"
    is_unknown_category = f"upper({m.CATEGORY_NAME}) NOT IN (SELECT upper({m.CATEGORY_NAME}) FROM {tables[m.CATEGORY]})"
    return {
        m.ORDER: {
            "customer_id": is_orphan("customer_id", tables[m.CUSTOMER]),
            **{column: is_unparseable_time(column) for column in m.ORDER_TIME_COLUMNS},
        },
        m.ITEM: {
            **{
                fk.column: is_orphan(fk.column, tables[fk.parent])
                for fk in m.ITEM_FOREIGN_KEYS
            },
            m.SHIPPING_LIMIT: is_unparseable_time(m.SHIPPING_LIMIT),
            "price": "price <= 0",
            "freight_value": "freight_value < 0",
        },
        m.CUSTOMER: {
            "customer_city": f"NOT {is_valid_name('customer_city')}",
            "customer_state": f"customer_state NOT IN {state_codes}",
        },
        m.SELLER: {
            "seller_city": f"NOT {is_valid_name('seller_city')}",
            "seller_state": f"upper(seller_state) NOT IN {state_codes}",
        },
        m.PRODUCT: {
            m.CATEGORY_NAME: f"(NOT {is_valid_name(m.CATEGORY_NAME)} OR {is_unknown_category})"
        },
        m.CATEGORY: {
            column: f"NOT {is_valid_name(column)}"
            for column in m.RECONCILED_SCHEMAS[m.CATEGORY].columns
        },
    }


def scorecards_sql(tables: Mapping[str, str], *table_names: str) -> str:
    """Build the scorecard query for the named tables, including ``rows_affected``."""
    is_unnormalized = f"@ <> lower(@) OR @ <> {trim('@')}"
    inconsistency_conditions = {
        m.ORDER: CHRONOLOGY_VIOLATION,
        m.ITEM: "false",
        m.PRODUCT: format_per_column(is_unnormalized, [m.CATEGORY_NAME]),
        m.CATEGORY: format_per_column(
            is_unnormalized, m.RECONCILED_SCHEMAS[m.CATEGORY].columns, " OR "
        ),
        **{
            name: f"{state} <> upper({state}) OR {state} <> {trim(state)} OR {city} <> {trim(city)}"
            for name, (city, state) in m.LOCATION_COLUMNS.items()
        },
    }
    return union_all(
        scorecard(
            schema.name,
            tables[schema.name],
            [column for column in schema.columns if column != m.SHIPPING_LIMIT],
            Uniqueness=is_duplicate_sql(
                *(schema.columns if schema.name == m.CATEGORY else schema.primary_key)
            ),
            Validity=" OR ".join(invalid_cells(tables)[schema.name].values()),
            Consistency=f"{is_duplicate_sql(*schema.primary_key)} OR {inconsistency_conditions[schema.name]}",
            **(
                {
                    "Timeliness": f"year({time(m.PURCHASE_TIME)}) NOT BETWEEN 2016 AND 2018"
                }
                if schema.name == m.ORDER
                else {}
            ),
        )
        for schema in map(m.RECONCILED_SCHEMAS.get, table_names)
    )


def _scores_sql(*table_names: str) -> str:
    return f"SELECT * EXCLUDE (rows_affected) FROM ({scorecards_sql(RAW_TABLES, *table_names)})"


ORDER_SCORES = _scores_sql(m.ORDER)
ITEM_SCORES = _scores_sql(m.ITEM)
ADDRESS_SCORES = _scores_sql(m.CUSTOMER, m.SELLER)
CATALOG_SCORES = _scores_sql(m.PRODUCT, m.CATEGORY)
ALL_SCORES = _scores_sql(*m.TABLES)

OVERALL_SCORES = f"""
SELECT table_name, coalesce(round_even(sum(round(score * 1e6)) / (100 * count(*)), 0) / 1e4, 0) AS overall_score
FROM ({ALL_SCORES}) GROUP BY table_name"""

SCORE_MATRIX = f"""
SELECT dimension,
       max(score) FILTER (table_name = 'Customer') AS customer_score,
       max(score) FILTER (table_name = 'Order') AS order_score,
       max(score) FILTER (table_name = 'OrderItem') AS order_item_score,
       max(score) FILTER (table_name = 'Product') AS product_score,
       max(score) FILTER (table_name = 'ProductCategoryName') AS category_score,
       max(score) FILTER (table_name = 'Seller') AS seller_score
FROM ({ALL_SCORES}) GROUP BY dimension"""

ORDER_FLAGS = f"""
SELECT order_id, order_status,
       {format_per_column("@ IS NULL", m.ORDER_COLUMNS, " OR ")} AS incomplete,
       {is_duplicate_sql("order_id")} AS duplicated,
       {" OR ".join(invalid_cells(RAW_TABLES)[m.ORDER].values())} AS invalid,
       {is_duplicate_sql("order_id")} OR {CHRONOLOGY_VIOLATION} AS inconsistent,
       coalesce(year({time(m.PURCHASE_TIME)}) NOT BETWEEN 2016 AND 2018, false) AS untimely
FROM raw_orders"""

INVALID_CELLS = union_all(
    f"""SELECT '{table}' AS table_name, {m.RECONCILED_SCHEMAS[table].primary_key[0]} AS row_key,
               {"order_item_id" if table == m.ITEM else "NULL"}::BIGINT AS order_item_id, '{column}' AS column_name,
               {"NULL" if column in m.AMOUNT_COLUMNS else column}::VARCHAR AS text_value,
               {column if column in m.AMOUNT_COLUMNS else "NULL"}::DOUBLE AS number_value
        FROM {RAW_TABLES[table]} WHERE {is_invalid}"""
    for table, conditions in invalid_cells(RAW_TABLES).items()
    for column, is_invalid in conditions.items()
)

VALIDITY_COUNTS = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
               count(*) - {count_where("invalid")} AS valid_count, {count_where("invalid")} AS invalid_count
        FROM (SELECT {is_invalid} AS invalid FROM {RAW_TABLES[table]}) HAVING invalid_count > 0"""
    for table, conditions in invalid_cells(RAW_TABLES).items()
    for column, is_invalid in conditions.items()
)

CONSISTENCY_VIOLATIONS = union_all(
    f"""SELECT '{name}' AS table_name, '{rule}' AS rule_name, {count_where("broken")} AS violations
        FROM (SELECT {is_violation} AS broken FROM {table})"""
    for name, table, rule, is_violation in (
        (m.ORDER, TYPED_ORDERS, "duplicate_key", is_duplicate_sql("order_id")),
        (
            m.ORDER,
            TYPED_ORDERS,
            "approved_before_purchase",
            f"{m.APPROVAL_TIME} < {m.PURCHASE_TIME}",
        ),
        (
            m.ORDER,
            TYPED_ORDERS,
            "carrier_before_purchase",
            f"{m.CARRIER_TIME} < {m.PURCHASE_TIME}",
        ),
        (
            m.ORDER,
            TYPED_ORDERS,
            "delivered_before_purchase",
            f"{m.DELIVERY_TIME} < {m.PURCHASE_TIME}",
        ),
        (m.ITEM, ITEMS, "duplicate_key", is_duplicate_sql(*m.ITEM_KEY)),
    )
)

DEADLINE_BREACHES_BY_SELLER = f"""
SELECT seller_id, count(*) AS pair_count,
       count({m.SHIPPING_LIMIT} < {m.CARRIER_TIME}) AS comparable_count,
       {count_where(f"{m.SHIPPING_LIMIT} < {m.CARRIER_TIME}")} AS breach_count
FROM {TYPED_ITEMS} LEFT JOIN {TYPED_ORDERS} USING (order_id) GROUP BY seller_id"""

ORPHAN_VALUES = union_all(
    f"""SELECT '{fk.child}' AS table_name, '{fk.column}' AS column_name, {fk.column} AS orphan_value,
               count(*) AS row_count
        FROM {RAW_TABLES[fk.child]} WHERE {is_orphan(fk.column, RAW_TABLES[fk.parent])} GROUP BY {fk.column}"""
    for fk in m.FOREIGN_KEYS
)

ITEMS_WITH_DUPLICATE_KEY = f"""
SELECT *, count(*) OVER same_key AS copies,
       count(DISTINCT (product_id, seller_id, shipping_limit_date, price, freight_value)) OVER same_key AS versions
FROM {ITEMS} WINDOW same_key AS (PARTITION BY order_id, order_item_id) QUALIFY copies > 1"""

ITEM_QUALITY_BY_MONTH = f"""
SELECT limit_month, count(*) AS row_count, {count_where("incomplete")} AS incomplete_rows,
       {count_where("duplicate")} AS duplicate_rows, {count_where("orphan")} AS orphan_rows, {count_where("bad")} AS bad_amount_rows,
       {count_where("NOT (incomplete OR duplicate OR orphan OR bad)")} / count(*) AS clean_share
FROM (
    SELECT strftime(shipping_limit_date, '%Y-%m') AS limit_month,
           {format_per_column("@ IS NULL", (*m.ITEM_KEY, "product_id", "seller_id", *m.AMOUNT_COLUMNS), " OR ")} AS incomplete,
           {is_duplicate_sql(*m.ITEM_KEY)} AS duplicate,
           {" OR ".join(is_orphan(fk.column, RAW_TABLES[fk.parent]) for fk in m.ITEM_FOREIGN_KEYS)} AS orphan,
           coalesce(price <= 0 OR freight_value < 0, false) AS bad
    FROM {TYPED_ITEMS})
GROUP BY limit_month"""
