"""DuckDB reference queries for the single-repair jobs."""

from collections.abc import Iterator

from starwright.plans import marketplace as m
from starwright.plans.marketplace_sql import (
    ITEMS,
    RAW_TABLES,
    TYPED_ORDERS,
    format_per_column,
    is_valid_name,
    label,
    parse_mixed_timestamp,
    title_case,
    trim,
    union_all,
)


def canonical_city(city: str) -> str:
    """Return a SQL expression that maps a city alias to its canonical name and leaves other values unchanged."""
    match_condition = f"lower({trim('spelling')}) = lower({trim(city)})"
    return f"coalesce((SELECT arg_max(canonical, line_no) FROM city_aliases WHERE {match_condition}), {city})"


def with_filled_times(orders: str) -> str:
    """Return a subquery that imputes missing progress timestamps by status; ``gaps`` is each row's original null count."""
    mean_epoch = "round_even(sum(epoch(@)::BIGINT) OVER status / count(@) OVER status, 0)::BIGINT"
    impute_template = f"coalesce(@, CASE WHEN order_status IS NOT NULL THEN make_timestamp({mean_epoch} * 1000000) END) AS @"
    return f"""(SELECT * REPLACE ({format_per_column(impute_template, m.PROGRESS_TIME_COLUMNS)}), {_MISSING_TIME_COUNT} AS gaps
                FROM {orders} WINDOW status AS (PARTITION BY order_status))"""


_MISSING_TIME_COUNT = format_per_column(
    "(@ IS NULL)::INT", m.PROGRESS_TIME_COLUMNS, " + "
)

_CITY_FIRST_SEGMENT = r"split_part(split_part(replace(nfc_normalize(seller_city), '\', '/'), '/', 1), ',', 1)"
_STRIPPED_CITY = trim(
    rf"replace(regexp_replace({_CITY_FIRST_SEGMENT}, '\(.*\)', '', 'g'), '´', '''')"
)
REPAIRED_SELLER_CITY = (
    f"if({is_valid_name(_STRIPPED_CITY)}, {_STRIPPED_CITY}, seller_city)"
)

REPAIRED_TIMES = {
    m.APPROVAL_TIME: f"if({m.APPROVAL_TIME} > {m.CARRIER_TIME}, {m.CARRIER_TIME}, {m.APPROVAL_TIME})",
    m.DELIVERY_TIME: f"if({m.DELIVERY_TIME} < {m.CARRIER_TIME}, {m.CARRIER_TIME} + INTERVAL 1 HOUR, {m.DELIVERY_TIME})",
    m.ESTIMATED_DELIVERY_TIME: f"if({m.ESTIMATED_DELIVERY_TIME} < {m.CARRIER_TIME}, {m.CARRIER_TIME} + INTERVAL 1 DAY, {m.ESTIMATED_DELIVERY_TIME})",
}

_CITIES = union_all(
    f"SELECT '{name}' AS table_name, {name.lower()}_id AS row_key, {city_column} AS city_before FROM {RAW_TABLES[name]}"
    for name, city_column in m.CITY_COLUMNS.items()
)

STANDARDIZED_CITIES = (
    f"SELECT *, {title_case(trim('city_before'))} AS city_after FROM ({_CITIES})"
)

CANONICAL_CITIES = (
    f"SELECT *, {canonical_city('city_before')} AS city_after FROM ({_CITIES})"
)

REPAIRED_SELLER_CITIES = f"""
SELECT seller_id, seller_city AS city_before, {REPAIRED_SELLER_CITY} AS city_after,
       CASE WHEN seller_city IS NULL THEN 'unchanged' WHEN NOT {is_valid_name(_STRIPPED_CITY)} THEN 'invalid'
            WHEN city_after <> city_before THEN 'repaired' ELSE 'unchanged' END AS outcome
FROM raw_sellers"""

# DuckDB's levenshtein counts bytes, so it only prefilters candidate pairs; string slices then compare by character.
SPELLING_CLUSTERS = f"""
WITH RECURSIVE places AS (
    SELECT upper({trim("raw_state")}) AS state, lower({trim("nfc_normalize(raw_city)")}) AS city, count(*) AS row_count
    FROM (SELECT customer_city AS raw_city, customer_state AS raw_state FROM raw_customers
          UNION ALL SELECT seller_city, seller_state FROM raw_sellers)
    GROUP BY state, city HAVING state <> '' AND city <> ''),
near AS MATERIALIZED (
    SELECT state, one.city AS a, other.city AS b FROM places one JOIN places other USING (state)
    WHERE least(length(a), length(b)) >= 5 AND abs(length(a) - length(b)) <= 1 AND levenshtein(a, b) <= 4),
links AS MATERIALIZED (
    SELECT * FROM near WHERE list_bool_or(
        [a[:i] = b[:i] AND (a[i + 2:] IN (b[i + 2:], b[i + 1:]) OR a[i + 1:] = b[i + 2:])
         FOR i IN range(length(a) + 1)])),
reach(state, origin, city) AS (
    SELECT state, city, city FROM places
    UNION SELECT reach.state, origin, b FROM reach JOIN links ON links.state = reach.state AND a = city),
clusters AS (
    SELECT state, origin, first(city ORDER BY row_count DESC, city) AS canonical_city, count(*) AS cluster_size
    FROM reach JOIN places USING (state, city) GROUP BY state, origin)
SELECT places.*, canonical_city, cluster_size
FROM places JOIN clusters ON clusters.state = places.state AND origin = city"""

SUGGESTED_ALIASES = f"""
SELECT (SELECT coalesce(max(line_no), 0) FROM city_aliases) + row_number() OVER (ORDER BY city) AS line_no,
       city AS spelling, {canonical_city("titled")} AS canonical, total::BIGINT AS row_count
FROM (
    SELECT *, {title_case("target")} AS titled
    FROM (
        SELECT city, first(canonical_city ORDER BY share DESC, canonical_city) AS target, sum(share) AS total
        FROM (SELECT city, canonical_city, sum(row_count) AS share FROM ({SPELLING_CLUSTERS}) GROUP BY ALL)
        GROUP BY city HAVING bool_and(city <> canonical_city)))
WHERE city NOT IN (SELECT lower({trim("spelling")}) FROM city_aliases)"""

NORMALIZED_ORDER_DATES = f"""
SELECT order_id, {format_per_column(f"({parse_mixed_timestamp('@')})::VARCHAR AS @", m.ORDER_TIME_COLUMNS)},
       {format_per_column(f"(raw_orders.@ IS NOT NULL AND {parse_mixed_timestamp('raw_orders.@')} IS NULL)::INT", m.ORDER_TIME_COLUMNS, " + ")}
       AS failed_count
FROM raw_orders"""

REPAIRED_CHRONOLOGY = f"""
SELECT order_id, {", ".join(f"{REPAIRED_TIMES.get(column, column)} AS {column}" for column in m.ORDER_TIME_COLUMNS)},
       {" + ".join(f"({repair_expr} IS DISTINCT FROM {column})::INT" for column, repair_expr in REPAIRED_TIMES.items())}
       AS repair_count
FROM {TYPED_ORDERS}"""

_FILLED_FLAG_TEMPLATE = "(raw.@ IS NULL AND @_fill IS NOT NULL)::INT"
_PRODUCT_FILL_COLUMNS = ("product_length_cm", "product_weight_g", "product_photos_qty")
_ITEM_FILL_COLUMNS = ("seller_id", "price", "freight_value")

PRODUCTS_FILLED_GLOBALLY = f"""
SELECT product_id, {format_per_column("coalesce(@, @_fill) AS @", _PRODUCT_FILL_COLUMNS)},
       {format_per_column(_FILLED_FLAG_TEMPLATE, _PRODUCT_FILL_COLUMNS, " + ")} AS filled_count
FROM (
    SELECT *, avg(product_length_cm) OVER () AS product_length_cm_fill,
           median(product_weight_g::DOUBLE) OVER () AS product_weight_g_fill,
           (SELECT product_photos_qty AS x FROM raw_products GROUP BY x ORDER BY count(x) DESC, x LIMIT 1)
           AS product_photos_qty_fill
    FROM raw_products) raw"""

ITEMS_FILLED_BY_GROUP = f"""
SELECT order_id, order_item_id, product_id, {format_per_column("coalesce(raw.@, @_fill) AS @", _ITEM_FILL_COLUMNS)},
       {format_per_column(_FILLED_FLAG_TEMPLATE, _ITEM_FILL_COLUMNS, " + ")} AS filled_count
FROM {ITEMS} raw
LEFT JOIN (SELECT product_id, avg(price) AS price_fill FROM {ITEMS} GROUP BY 1) USING (product_id)
LEFT JOIN (SELECT seller_id, median(freight_value) AS freight_value_fill FROM {ITEMS} GROUP BY 1) USING (seller_id)
LEFT JOIN (SELECT product_id, first(seller_id ORDER BY sales DESC, seller_id) AS seller_id_fill
           FROM (SELECT product_id, seller_id, count(seller_id) AS sales FROM raw_order_items GROUP BY ALL)
           GROUP BY 1) USING (product_id)"""

PRODUCTS_FILLED_WITH_CONSTANTS = """
SELECT product_id, coalesce(product_category_name, 'unknown') AS product_category_name,
       coalesce(product_photos_qty, 0) AS product_photos_qty, product_weight_g,
       (product_weight_g IS NULL)::INT AS product_weight_g_missing_flag
FROM raw_products"""

ORDERS_WITH_FILLED_TIMES = f"""
SELECT order_id, order_status, {", ".join(m.PROGRESS_TIME_COLUMNS)}, gaps - ({_MISSING_TIME_COUNT}) AS filled_count
FROM {with_filled_times(TYPED_ORDERS)}"""

MISSING_BEFORE_AND_AFTER = f"""
WITH plausible AS (
    SELECT * FROM {TYPED_ORDERS}
    WHERE order_id NOT IN (SELECT order_id FROM {TYPED_ORDERS} WHERE {m.CARRIER_TIME} < {m.PURCHASE_TIME})),
kept AS (SELECT * FROM plausible WHERE order_status IS DISTINCT FROM 'canceled'),
filled AS {with_filled_times("kept")}
""" + format_per_column(
    """SELECT '@' AS column_name, (SELECT count(*) FROM plausible) AS rows_before, count(*) AS rows_after,
              (SELECT 100 * avg((@ IS NULL)::INT) FROM plausible) AS pct_before,
              100 * avg((@ IS NULL)::INT) AS pct_after
       FROM filled""",
    m.PROGRESS_TIME_COLUMNS,
    " UNION ALL ",
)

# Ratcliff/Obershelp similarity: find the longest common substring, then recurse on the text to its left and right.
CATEGORY_CORRECTIONS = """
WITH RECURSIVE parts(value, name, a, b, matched) AS (
    SELECT value, name, name, value, 0::BIGINT
    FROM (SELECT value, unnest((SELECT list(DISTINCT product_category_name) FROM raw_categories)) AS name
          FROM (SELECT product_category_name AS value FROM raw_products
                EXCEPT SELECT product_category_name FROM raw_categories))
    WHERE 5 * least(length(value), length(name)) >= 2 * (length(value) + length(name))
    UNION ALL
    SELECT value, name, unnest([a[:strpos(a, block) - 1], a[strpos(a, block) + length(block):]]),
           unnest([b[:strpos(b, block) - 1], b[strpos(b, block) + length(block):]]), unnest([length(block), 0])
    FROM (SELECT *, list_min(flatten([[{'shortness': i - j, 'start': i, 'text': a[i:j]}
                                       FOR j IN range(i, length(a) + 1) IF contains(b, a[i:j])]
                                      FOR i IN range(1, length(a) + 1)])).text AS block
          FROM parts)
    WHERE block IS NOT NULL)
SELECT value, name, 2 * sum(matched) / (length(value) + length(name)) AS similarity
FROM parts GROUP BY value, name HAVING similarity >= 0.8
QUALIFY row_number() OVER (PARTITION BY value ORDER BY similarity DESC, name DESC) = 1"""

CORRECTED_CATEGORIES = f"""
SELECT product_id, product_category_name AS category_before, coalesce(name, product_category_name) AS category_after,
       similarity
FROM raw_products LEFT JOIN ({CATEGORY_CORRECTIONS}) ON value = product_category_name
WHERE product_category_name NOT IN (SELECT product_category_name FROM raw_categories)"""

NORMALIZED_LABELS = union_all(
    f"""SELECT '{name}' AS table_name, {key}::VARCHAR AS row_key, '{column}' AS column_name, {column} AS label_before,
               {label(column)} AS label_after FROM {RAW_TABLES[name]}"""
    for name, key, column in (
        (m.PRODUCT, "product_id", m.CATEGORY_NAME),
        (m.CATEGORY, "line_no", m.CATEGORY_NAME),
        (m.CATEGORY, "line_no", m.CATEGORY_TRANSLATION),
    )
)

DEDUPLICATED_CATEGORIES = f"""
SELECT *, count(*) OVER same_name - 1 AS removed_count
FROM (SELECT {format_per_column(label("@") + " AS @", m.RECONCILED_SCHEMAS[m.CATEGORY].columns)}, line_no FROM raw_categories)
WINDOW same_name AS (PARTITION BY product_category_name) QUALIFY line_no = min(line_no) OVER same_name"""

DEDUPLICATED_ITEMS = f"""
SELECT *, count(*) OVER same_key - 1 AS removed_count
FROM {ITEMS} WINDOW same_key AS (PARTITION BY order_id, order_item_id)
QUALIFY row_number() OVER (same_key ORDER BY shipping_limit_date, price, freight_value, product_id, seller_id) = 1"""


def _build_cell_changes_sql(
    step: str, table_name: str, column: str, before_expr: str, after_expr: str
) -> str:
    return f"""
    SELECT * FROM (
        SELECT '{step}' AS step, '{table_name}' AS table_name, {m.RECONCILED_SCHEMAS[table_name].primary_key[0]} AS row_key,
               '{column}' AS column_name, ({before_expr})::VARCHAR AS value_before, ({after_expr})::VARCHAR AS value_after
        FROM {TYPED_ORDERS if table_name == m.ORDER else RAW_TABLES[table_name]})
    WHERE value_before <> value_after"""


def _iter_repair_queries() -> Iterator[str]:
    lowercase_expr = f"lower({trim(m.CATEGORY_NAME)})"
    yield _build_cell_changes_sql(
        "standardize_strings",
        m.PRODUCT,
        m.CATEGORY_NAME,
        m.CATEGORY_NAME,
        lowercase_expr,
    )
    for name, city_column in m.CITY_COLUMNS.items():
        title_case_expr = title_case(trim(city_column))
        yield _build_cell_changes_sql(
            "standardize_strings", name, city_column, city_column, title_case_expr
        )
        yield _build_cell_changes_sql(
            "canonicalize_enum",
            name,
            city_column,
            title_case_expr,
            canonical_city(title_case_expr),
        )
    for column, repair_expr in REPAIRED_TIMES.items():
        yield _build_cell_changes_sql(
            "fix_temporal_inconsistency", m.ORDER, column, column, repair_expr
        )


CELL_CHANGES = union_all(_iter_repair_queries())

CHANGES_PER_STEP = f"""
SELECT step, count(*) AS changes, string_agg(DISTINCT column_name, ', ' ORDER BY column_name) AS columns_affected
FROM ({CELL_CHANGES}) GROUP BY step"""
