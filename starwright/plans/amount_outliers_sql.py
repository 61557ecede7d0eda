"""DuckDB SQL equivalents of the univariate outlier jobs."""

from starwright.plans import marketplace as m
from starwright.plans.marketplace_sql import (
    ITEMS,
    format_per_column,
    count_where,
    union_all,
)


def iqr_bounds_sql(column: str, multiplier: float, window: str = "") -> tuple[str, str]:
    """Return SQL for the lower and upper IQR bounds of a column, as aggregates or window expressions."""
    q1, q3 = (f"quantile_cont({column}, {p}) {window}" for p in (0.25, 0.75))
    return (
        f"({q1} - {multiplier} * ({q3} - {q1}))",
        f"({q3} + {multiplier} * ({q3} - {q1}))",
    )


def out_of_bounds_sql(value: str, lower: str, upper: str) -> str:
    """Return a non-null predicate for values outside the bounds, allowing for floating-point error."""
    return f"coalesce({value} < {lower} - 1e-9 OR {value} > {upper} + 1e-9, false)"


_SCORED = f"""(
    SELECT *,
           {format_per_column("(@ - @_mean) / nullif(stddev_pop(coalesce(@, @_mean)) OVER (), 0) AS @_z", m.AMOUNT_COLUMNS)},
           {format_per_column("0.6745 * (@ - @_median) / nullif(median(abs(@ - @_median)) OVER (), 0) AS @_modified_z", m.AMOUNT_COLUMNS)}
    FROM (SELECT *, {format_per_column("avg(@) OVER () AS @_mean, median(@) OVER () AS @_median", m.AMOUNT_COLUMNS)} FROM {ITEMS}))"""

_CELL_SELECT = "SELECT order_id, order_item_id, '@' AS column_name, @ AS amount"
_LOWER, _UPPER = iqr_bounds_sql("@", 3, "OVER ()")

IQR_OUTLIER_CELLS = format_per_column(
    f"""({_CELL_SELECT}, {_LOWER} AS lower_fence, {_UPPER} AS upper_fence
         FROM {ITEMS} QUALIFY {out_of_bounds_sql("amount", "lower_fence", "upper_fence")})""",
    m.AMOUNT_COLUMNS,
    " UNION ALL ",
)

Z_SCORE_OUTLIER_CELLS = format_per_column(
    f"{_CELL_SELECT}, @_z AS z_score FROM {_SCORED} WHERE abs(@_z) > 3 + 1e-9",
    m.AMOUNT_COLUMNS,
    " UNION ALL ",
)

MODIFIED_Z_OUTLIER_CELLS = format_per_column(
    f"{_CELL_SELECT}, @_modified_z AS modified_z FROM {_SCORED} WHERE abs(@_modified_z) > 3.5 + 1e-9",
    m.AMOUNT_COLUMNS,
    " UNION ALL ",
)


def _outlier_flags_sql(multiplier: float) -> str:
    return f"""
    SELECT order_id, order_item_id, price, freight_value,
           {format_per_column(out_of_bounds_sql("@", *iqr_bounds_sql("@", multiplier, "OVER ()")), m.AMOUNT_COLUMNS, " OR ")} AS by_iqr,
           {format_per_column(out_of_bounds_sql("@_z", "-3", "3"), m.AMOUNT_COLUMNS, " OR ")} AS by_zscore,
           {format_per_column(out_of_bounds_sql("@_modified_z", "-3.5", "3.5"), m.AMOUNT_COLUMNS, " OR ")} AS by_modified_z
    FROM {_SCORED}"""


UNIVARIATE_VOTES = f"SELECT * EXCLUDE (by_zscore) FROM ({_outlier_flags_sql(3)})"

OUTLIER_COUNTS_BY_METHOD = f"WITH flags AS MATERIALIZED ({_outlier_flags_sql(1.5)}) " + union_all(
    f"""SELECT '{method}' AS method, {count_where(flag)} AS flagged,
               round_even(10000 * flagged / nullif(count(*), 0), 0) / 100 AS flagged_pct, '{kind}' AS kind
        FROM flags"""
    for method, flag, kind in (
        ("iqr", "by_iqr", "Univariate"),
        ("zscore", "by_zscore", "Univariate"),
        ("modified_z", "by_modified_z", "Univariate"),
        (
            "consensus",
            "by_iqr::INT + by_zscore::INT + by_modified_z::INT >= 2",
            "Combined",
        ),
    )
)

_OWN_LOWER, _OWN_UPPER = iqr_bounds_sql(
    "price", 3, "OVER (PARTITION BY product_category_name)"
)

PRICE_OUTLIERS_PER_CATEGORY = f"""
SELECT product_category_name, count(*) AS item_rows, lower_fence, upper_fence,
       {count_where(out_of_bounds_sql("price", "lower_fence", "upper_fence"))} AS outlier_rows,
       {count_where("overall")} AS global_outlier_rows
FROM (
    SELECT product_category_name, price, {_OWN_LOWER} AS lower_fence, {_OWN_UPPER} AS upper_fence,
           {out_of_bounds_sql("price", *iqr_bounds_sql("price", 3, "OVER ()"))} AS overall
    FROM {ITEMS}
    LEFT JOIN (SELECT product_id, min(product_category_name) AS product_category_name FROM raw_products GROUP BY 1)
    USING (product_id)
    WHERE price IS NOT NULL)
GROUP BY product_category_name, lower_fence, upper_fence"""
