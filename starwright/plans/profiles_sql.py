"""DuckDB SQL reference queries for the exact profiling jobs."""

from starwright.plans import marketplace as m
from starwright.plans.marketplace_sql import ITEMS, union_all

_PRODUCT_MEASURES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

COLUMN_PROFILES = union_all(
    f"""WITH cells AS (SELECT {column}::DOUBLE AS x FROM {table})
        SELECT '{column}' AS column_name, count(*) AS row_count, count(*) - count(x) AS null_count,
               count(DISTINCT x) AS distinct_count, avg(x) AS mean_value, stddev_samp(x) AS stddev_value,
               min(x) AS min_value, quantile_cont(x, 0.25) AS q1, median(x) AS median_value,
               quantile_cont(x, 0.75) AS q3, max(x) AS max_value,
               (SELECT x FROM cells GROUP BY x ORDER BY count(x) DESC, x LIMIT 1) AS mode_value
        FROM cells"""
    for table, columns in {
        ITEMS: m.AMOUNT_COLUMNS,
        "raw_products": _PRODUCT_MEASURES,
    }.items()
    for column in columns
)

AMOUNT_SKEW = union_all(
    f"""SELECT '{amount}' AS column_name, avg({amount}) AS mean_value, median({amount}) AS median_value,
               CASE WHEN count({amount}) < 3 THEN NULL WHEN min({amount}) = max({amount}) THEN 0
                    ELSE skewness({amount}) END AS skewness,
               CASE WHEN mean_value > median_value THEN mean_value / nullif(median_value, 0) END AS mean_to_median,
               CASE WHEN skewness > 1 THEN 'highly_skewed' WHEN skewness > 0 THEN 'positive' ELSE 'not_positive' END
               AS verdict
        FROM {ITEMS}"""
    for amount in m.AMOUNT_COLUMNS
)

SCALED_AMOUNTS = f"""
SELECT order_id, order_item_id,
       (price - avg(price) OVER ()) / coalesce(nullif(stddev_pop(price) OVER (), 0), 1) AS price_scaled,
       (freight - avg(freight) OVER ()) / coalesce(nullif(stddev_pop(freight) OVER (), 0), 1) AS freight_scaled
FROM (SELECT order_id, order_item_id, coalesce(price, median(price) OVER ()) AS price,
             coalesce(freight_value, median(freight_value) OVER ()) AS freight
      FROM {ITEMS})"""
