"""DuckDB reference query for the final result of the CSV landing stream."""

from starwright.plans.ingestion_sql import PARSED_LINES
from starwright.plans.marketplace_sql import count_where

LINES_PER_FILE = f"""
SELECT feed, file_name, {count_where("sound")} AS loaded_lines, {count_where("NOT sound")} AS quarantined_lines
FROM {PARSED_LINES} GROUP BY feed, file_name"""
