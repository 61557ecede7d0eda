"""DuckDB SQL reference queries for the missing value jobs."""

from starwright.plans import marketplace as m
from starwright.plans.marketplace_sql import (
    ITEMS,
    RAW_TABLES,
    format_per_column,
    count_where,
    union_all,
)

MISSING_PER_COLUMN = union_all(
    f"""SELECT '{name}' AS table_name, '{column}' AS column_name, count(*) - count({column}) AS missing_count,
               count({column}) AS present_count, round_even(10000 * missing_count / count(*), 0) / 100 AS missing_pct,
               CASE WHEN missing_pct = 0 THEN 'OK' WHEN missing_pct < 10 THEN 'Moderate' ELSE 'High' END AS status
        FROM {RAW_TABLES[name]} HAVING missing_count > 0"""
    for name, schema in m.RECONCILED_SCHEMAS.items()
    for column in schema.columns
    if column != m.CATEGORY_TRANSLATION
)

_MISSING_FLAGS = union_all(
    f"SELECT '{column}' AS column_name, order_status, {column} IS NULL AS missing FROM raw_orders"
    for column in m.PROGRESS_TIME_COLUMNS
)

MISSING_PER_STATUS = f"""
SELECT column_name, order_status, {count_where("missing")} AS missing_count, {count_where("NOT missing")} AS present_count,
       100 * missing_count / count(*) AS missing_pct,
       100 * sum(missing_count) OVER same_column / sum(count(*)) OVER same_column AS overall_pct,
       missing_pct > 10 AS is_high
FROM ({_MISSING_FLAGS}) GROUP BY column_name, order_status
WINDOW same_column AS (PARTITION BY column_name) QUALIFY order_status IS NOT NULL"""

INCOMPLETE_ROWS = union_all(f"""SELECT '{name}' AS table_name, count(*) AS row_count,
               {count_where(format_per_column("@ IS NULL", schema.columns, " OR "))} AS incomplete_rows,
               100 * incomplete_rows / nullif(row_count, 0) AS incomplete_pct
        FROM {RAW_TABLES[name]}""" for name, schema in m.RECONCILED_SCHEMAS.items())

_NAME_IF_NULL = "CASE WHEN @ IS NULL THEN '@' END"

MISSING_COMBINATIONS = union_all(
    f"""SELECT '{name}' AS table_name,
               concat_ws(',', {format_per_column(_NAME_IF_NULL, m.RECONCILED_SCHEMAS[name].columns)}) AS missing_columns,
               count(*) AS row_count, 100 * row_count / sum(row_count) OVER () AS row_pct
        FROM {RAW_TABLES[name]} GROUP BY missing_columns"""
    for name in (m.ORDER, m.ITEM)
)

# The p-value is computed from the power series of the incomplete gamma function.
CHI_SQUARE_TESTS = f"""
WITH gaps AS ({_MISSING_FLAGS}),
statuses AS (SELECT column_name, order_status, count(*) AS size, {count_where("missing")} AS lacking FROM gaps GROUP BY ALL),
sides AS (SELECT column_name, missing, count(*) / (SELECT count(*) FROM raw_orders) AS share FROM gaps GROUP BY 1, 2),
cells AS (
    SELECT column_name, if(missing, lacking, size - lacking) AS observed, size * share AS expected,
           (count(*) OVER (PARTITION BY column_name, missing) - 1)
           * (count(*) OVER (PARTITION BY column_name, order_status) - 1) AS dof
    FROM statuses JOIN sides USING (column_name)),
tests AS (
    SELECT column_name, dof, sum(greatest(abs(observed - expected) - if(dof = 1, 0.5, 0), 0) ^ 2 / expected) AS x
    FROM cells GROUP BY ALL),
tails AS (
    SELECT *, CASE WHEN dof = 0 OR x = 0 THEN 1 ELSE greatest(0, 1 - list_sum(
        [exp((dof / 2 + n) * ln(x / 2) - x / 2 - lgamma(dof / 2 + n + 1)) FOR n IN range((x + 500)::BIGINT)])) END AS p
    FROM tests)
SELECT column_name, round(x, 4) AS chi2, dof, round(p, 6) AS p_value, if(p < 0.05, 'mar', 'mcar') AS verdict,
       CASE WHEN p < 0.001 THEN '***' WHEN p < 0.01 THEN '**' WHEN p < 0.05 THEN '*' ELSE 'ns' END AS significance
FROM tails"""

STATUS_LOGITS = f"""
WITH coded AS (SELECT *, nullif(order_status, min(order_status) OVER ()) AS level FROM ({_MISSING_FLAGS})),
fitted AS (
    SELECT *,
           count(*) OVER (PARTITION BY column_name, level, missing)
           / count(*) OVER (PARTITION BY column_name, level) AS fit,
           count(*) OVER (PARTITION BY column_name, missing) / count(*) OVER (PARTITION BY column_name) AS base
    FROM coded),
tests AS (
    SELECT column_name, count(*) AS row_count, {count_where("missing")} AS missing_count,
           count(DISTINCT level) AS predictor_count, 1 - sum(ln(fit)) / nullif(sum(ln(base)), 0) AS r2
    FROM fitted GROUP BY column_name)
SELECT * EXCLUDE (r2), round(r2, 4) AS pseudo_r2,
       CASE WHEN r2 IS NULL THEN 'failed' WHEN r2 > 0.1 THEN 'strong_mar' WHEN r2 > 0.02 THEN 'weak_mar' ELSE 'mcar' END
       AS verdict
FROM tests"""

CATEGORY_OBSERVATIONS = f"""
WITH observations AS (
    SELECT product_id, seller_id, category IS NULL AS category_missing,
           CASE WHEN price > -1 THEN ln(1 + price) END AS log_price,
           CASE WHEN freight > -1 THEN ln(1 + freight) END AS log_freight, seller_state
    FROM (SELECT DISTINCT product_id, seller_id FROM raw_order_items)
    JOIN (SELECT product_id, avg(price) AS price, avg(freight_value) AS freight FROM {ITEMS} GROUP BY 1)
    USING (product_id)
    JOIN (SELECT product_id, min(product_category_name) AS category FROM raw_products GROUP BY 1) USING (product_id)
    JOIN (SELECT seller_id, min(seller_state) AS seller_state FROM raw_sellers GROUP BY 1) USING (seller_id))
SELECT *, if(seller_state IS NULL, 0, dense_rank() OVER (ORDER BY seller_state NULLS LAST) - 1)::INT AS state_index,
       greatest(count(DISTINCT seller_state) OVER () - 1, 0)::INT AS indicator_count
FROM observations"""

# The p-value is computed by integrating the t density with the midpoint rule, over the angle atan(t / sqrt(dof)).
WELCH_TESTS = f"""
WITH seen AS ({CATEGORY_OBSERVATIONS}),
states AS (SELECT *, unnest((SELECT list(DISTINCT seller_state) FROM seen WHERE state_index > 0)) AS state FROM seen),
cells AS (
    SELECT 'log_price' AS predictor, category_missing, log_price AS x FROM seen
    UNION ALL SELECT 'log_freight', category_missing, log_freight FROM seen
    UNION ALL SELECT 'state_' || state, category_missing, (seller_state IS NOT DISTINCT FROM state)::INT FROM states),
sides AS (
    SELECT predictor, category_missing, count(x) AS n, avg(x) AS mean, var_samp(x) / count(x) AS error
    FROM cells WHERE x IS NOT NULL GROUP BY 1, 2),
tests AS (
    SELECT predictor, a.mean AS mean_present, b.mean AS mean_missing,
           (a.mean - b.mean) / sqrt(nullif(a.error + b.error, 0)) AS t_value,
           nullif(a.error + b.error, 0) ^ 2 / (a.error ^ 2 / (a.n - 1) + b.error ^ 2 / (b.n - 1)) AS dof,
           atan(abs(t_value) / sqrt(dof)) / 20000 AS step
    FROM sides a JOIN sides b USING (predictor) WHERE NOT a.category_missing AND b.category_missing),
tails AS (
    SELECT *, 1 - 2 * exp(lgamma((dof + 1) / 2) - lgamma(dof / 2)) / sqrt(pi())
                    * step * list_sum([cos((i + 0.5) * step) ^ (dof - 1) FOR i IN range(20000)]) AS p
    FROM tests)
SELECT * EXCLUDE (step, p), abs(round(p, 4)) AS p_value, coalesce(p < 0.05, false) AS significant FROM tails"""
