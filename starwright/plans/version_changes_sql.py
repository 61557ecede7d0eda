"""DuckDB reference query for the rows added and removed by an initial load, an incremental load and its rollback."""

from starwright.plans.publishing_sql import TABLE_STATS_PER_VERSION
from starwright.plans.refresh_sql import CHANGED_FACTS

CHANGES_PER_VERSION = f"""
WITH sizes AS MATERIALIZED (
    SELECT *, row_count - lag(row_count, 1, 0) OVER (PARTITION BY table_name ORDER BY version) AS gain
    FROM ({TABLE_STATS_PER_VERSION})),
delivered AS MATERIALIZED (
    SELECT change, count(*), sum(price), sum(freight_value) FROM ({CHANGED_FACTS}) GROUP BY change)
SELECT version, table_name, if(gain > 0, 'added', 'removed') AS change, abs(gain) AS row_count,
       price_total, freight_total
FROM sizes WHERE gain <> 0 AND (version = 1 OR table_name <> 'FactTable')
UNION ALL SELECT 2, 'FactTable', * FROM delivered
UNION ALL SELECT 3, 'FactTable', * REPLACE (if(change = 'added', 'removed', 'added') AS change) FROM delivered"""
