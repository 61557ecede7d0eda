"""DuckDB SQL equivalents of the metrics reported by the audit jobs."""

from starwright.plans import marketplace as m
from starwright.plans.assessment_sql import OVERALL_SCORES, scorecards_sql
from starwright.plans.marketplace_sql import RAW_TABLES, union_all

RANKED_FINDINGS = f"""
SELECT table_name, dimension, rows_affected,
       (row_number() OVER (PARTITION BY table_name ORDER BY rows_affected DESC, dimension))::INT AS priority
FROM ({scorecards_sql(RAW_TABLES, *m.TABLES)}) WHERE issues > 0"""

_ROW_COUNTS = union_all(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {table}"
    for name, table in RAW_TABLES.items()
)

ROW_COUNTS_AND_SCORES = (
    f"SELECT * FROM ({_ROW_COUNTS}) JOIN ({OVERALL_SCORES}) USING (table_name)"
)
