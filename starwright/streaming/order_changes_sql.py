"""DuckDB reference queries for the final results of the order change streams."""

from starwright.plans import marketplace as m
from starwright.plans.incremental_sql import LATEST_CHANGES
from starwright.plans.marketplace_sql import (
    CHRONOLOGY_VIOLATION,
    format_per_column,
    count_where,
    time,
)

ORDER_STATES = LATEST_CHANGES

QUALITY_PER_DAY = f"""
SELECT changed_at::DATE AS change_day, count(*) AS update_count,
       sum({format_per_column("(@ IS NULL)::INT", m.ORDER_COLUMNS, " + ")})::BIGINT AS null_cells,
       {count_where(format_per_column(f"(@ IS NOT NULL AND {time('@')} IS NULL)", m.ORDER_TIME_COLUMNS, " OR "))} AS invalid_rows,
       {count_where(CHRONOLOGY_VIOLATION)} AS inconsistent_rows, {count_where("sent_at > changed_at + INTERVAL 24 HOUR")} AS late_rows
FROM (SELECT DISTINCT * FROM order_updates) GROUP BY change_day"""
