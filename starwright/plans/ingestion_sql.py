"""DuckDB SQL equivalents of the ingestion jobs."""

from starwright.plans.marketplace_sql import time
from starwright.sources.csv_files import NULL_TOKENS

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*),'

PARSED_LINES = rf"""(
    SELECT feed, file_name, line_no, line[:-2] AS text,
           regexp_full_match(line, '(?:{_CSV_FIELD_PATTERN})+') AND len(quoted) = if(feed = 'order_items', 7, 4) AS sound,
           [if(field IN {NULL_TOKENS}, NULL, field)
            FOR field IN [if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell) FOR cell IN quoted]] AS fields
    FROM (SELECT *, regexp_replace(line_text, '\r$', '') || ',' AS line,
                 regexp_extract_all(line, '{_CSV_FIELD_PATTERN}', 1) AS quoted
          FROM csv_lines)
    WHERE line_no <> 1 AND line <> ',')"""


def _build_item_records_sql(shipping_limit_expr: str) -> str:
    return rf"""
SELECT file_name, fields[1] AS order_id,
       CASE WHEN regexp_full_match(fields[2], '\d+') THEN try_cast(fields[2] AS BIGINT) END AS order_item_id,
       fields[3] AS product_id, fields[4] AS seller_id, {shipping_limit_expr} AS shipping_limit_date,
       CASE WHEN regexp_full_match(fields[6], '-?\d+(\.\d+)?') THEN try_cast(fields[6] AS DOUBLE) END AS price,
       CASE WHEN regexp_full_match(fields[7], '-?\d+(\.\d+)?') THEN try_cast(fields[7] AS DOUBLE) END AS freight_value,
       (fields[2] IS NOT NULL AND order_item_id IS NULL)::INT
       + (fields[5] IS NOT NULL AND shipping_limit_date IS NULL)::INT
       + (fields[6] IS NOT NULL AND price IS NULL)::INT + (fields[7] IS NOT NULL AND freight_value IS NULL)::INT
       AS failed_casts
FROM {PARSED_LINES} WHERE feed = 'order_items' AND sound"""


ITEM_RECORDS = _build_item_records_sql(time("fields[5]"))
ITEM_RECORDS_WITH_TEXT_LIMIT = _build_item_records_sql("fields[5]")

SELLER_RECORDS = f"""
SELECT fields[1] AS seller_id, fields[2] AS seller_zip_code_prefix, fields[3] AS seller_city, fields[4] AS seller_state
FROM {PARSED_LINES} WHERE feed = 'sellers' AND sound"""
