"""DuckDB SQL reference query for three versions of the star schema: initial, refreshed and rolled back."""

from starwright.plans.marketplace_sql import count_where, union_all
from starwright.plans.refresh_sql import REFRESHED_FACTS
from starwright.plans.sales_star import DIM_CATEGORY, SALES_STAR
from starwright.plans.warehouse_sql import FACTS


def _sizes(version: int, fact_table: str) -> str:
    dimension_stats_sql = union_all(
        f"""SELECT {version} AS version, '{dimension.name}' AS table_name, count(*) AS row_count,
                   min({dimension.first_id})::BIGINT AS min_id, min_id + row_count - 1 AS max_id,
                   {count_where("NOT is_used")} AS unused_rows, NULL::DOUBLE AS price_total, NULL::DOUBLE AS freight_total
            FROM (SELECT bool_or(is_used) AS is_used
                  FROM (SELECT *, true AS is_used FROM {fact_table} UNION ALL BY NAME
                        SELECT *, false AS is_used FROM {"raw_categories" if dimension is DIM_CATEGORY else "earlier"})
                  GROUP BY {", ".join(dimension.key_columns)})"""
        for dimension in SALES_STAR.dimensions
    )
    return f"""{dimension_stats_sql} UNION ALL
        SELECT {version}, 'FactTable', count(*), NULL, NULL, NULL, sum(price), sum(freight_value) FROM {fact_table}"""


TABLE_STATS_PER_VERSION = f"""
WITH earlier AS MATERIALIZED ({FACTS}), later AS MATERIALIZED ({REFRESHED_FACTS})
{union_all(_sizes(version, fact_table) for version, fact_table in enumerate(("earlier", "later", "earlier"), start=1))}"""
