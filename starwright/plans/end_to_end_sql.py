"""DuckDB SQL equivalent of the end-to-end pipeline from raw exports to the warehouse."""

from starwright.plans.cleaning_sql import CLEANED_TABLES, WITH_CLEANING_STEPS
from starwright.plans.warehouse_sql import build_star_stats_sql

CLEANED_STAR_ROW_COUNTS = f"{WITH_CLEANING_STEPS} SELECT table_name, row_count, min_id, max_id FROM ({build_star_stats_sql(CLEANED_TABLES)})"
