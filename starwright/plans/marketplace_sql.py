"""DuckDB SQL fragments shared by the jobs' SQL equivalents."""

from __future__ import annotations

from collections.abc import Iterable

from starwright.plans import marketplace as m

WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"


def union_all(queries: Iterable[str]) -> str:
    """Combine the queries with ``UNION ALL``."""
    return " UNION ALL ".join(f"({query})" for query in queries)


def format_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render the template for each column, replacing ``@`` with the column name, and join the results."""
    return separator.join(template.replace("@", column) for column in columns)


def trim(text: str) -> str:
    """Build an expression that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def is_valid_name(text: str) -> str:
    """Build a predicate that checks the text contains only Latin letters, whitespace, apostrophes and hyphens."""
    return f"regexp_full_match({text}, '[A-Za-zÀ-ÿ{WHITESPACE_CHARS}''-]+')"


def title_case(text: str) -> str:
    """Build an expression that capitalises each sequence of cased letters."""
    cased_chars = r"\p{Lu}\p{Ll}\p{Lt}"
    tokens = f"regexp_extract_all({text}, '[{cased_chars}]+|[^{cased_chars}]+')"
    return f"array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {tokens}], '')"


def label(text: str) -> str:
    """Build an expression that removes digits, replaces underscores with spaces, trims and lowercases."""
    return (
        "lower("
        + trim(rf"replace(regexp_replace({text}, '\p{{Nd}}', '', 'g'), '_', ' ')")
        + ")"
    )


def time(text: str) -> str:
    """Build an expression that strictly parses a ``yyyy-MM-dd HH:mm:ss`` timestamp; invalid values become null."""
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN length({text}) = 19 AND CAST({parsed} AS VARCHAR) = {text} THEN {parsed} END"


def parse_mixed_timestamp(text: str) -> str:
    """Build an expression that parses a timestamp in any of the accepted formats."""
    formats = [
        f"{date_fmt}{time_fmt}"
        for date_fmt in ("%Y-%m-%d", "%m/%d/%Y")
        for time_fmt in (" %H:%M:%S", "T%H:%M:%S", "")
    ]
    pattern = r"(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})([ T]\d\d:\d\d:\d\d)?"
    is_parseable = (
        f"regexp_full_match({trim(text)}, '{pattern}') AND NOT contains({text}, '0000')"
    )
    return f"CASE WHEN {is_parseable} THEN try_strptime({trim(text)}, {formats}) END"


def is_orphan(column: str, parent_table: str) -> str:
    """Build a predicate that checks whether a foreign key is empty or has no parent row; false for null."""
    parent_keys = f"SELECT {column} FROM {parent_table} WHERE {column} IS NOT NULL"
    return (
        f"({column} IS NOT NULL AND ({column} = '' OR {column} NOT IN ({parent_keys})))"
    )


def count_where(condition: str) -> str:
    """Build an aggregate that counts the rows matching the condition."""
    return f"count(*) FILTER ({condition})"


def with_parsed_times(table: str, columns: Iterable[str] = m.ORDER_TIME_COLUMNS) -> str:
    """Build a subquery that parses the given string columns as timestamps."""
    return f"(SELECT * REPLACE ({format_per_column(time('@') + ' AS @', columns)}) FROM {table})"


def with_nan_as_null(table: str, columns: Iterable[str]) -> str:
    """Build a subquery that replaces NaN with null.

    Avoids DuckDB's ``isnan``, which relies on Parquet statistics that exclude NaN.
    """
    replacements = format_per_column(
        "CASE WHEN @::VARCHAR NOT LIKE '%nan' THEN @ END AS @", columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


ITEMS = with_nan_as_null("raw_order_items", m.AMOUNT_COLUMNS)
TYPED_ITEMS = with_parsed_times(ITEMS, [m.SHIPPING_LIMIT])
TYPED_ORDERS = with_parsed_times("raw_orders")

RAW_TABLES = {table: f"raw_{name}" for table, name in m.STORAGE_NAMES.items()} | {
    m.ITEM: ITEMS
}
TYPED_TABLES = RAW_TABLES | {m.ORDER: TYPED_ORDERS, m.ITEM: TYPED_ITEMS}

CHRONOLOGY_VIOLATION = f"""coalesce(
    {time(m.APPROVAL_TIME)} < {time(m.PURCHASE_TIME)} OR {time(m.CARRIER_TIME)} <= {time(m.PURCHASE_TIME)}
    OR {time(m.DELIVERY_TIME)} <= {time(m.PURCHASE_TIME)} OR {time(m.ESTIMATED_DELIVERY_TIME)} <= {time(m.PURCHASE_TIME)}
    OR {time(m.APPROVAL_TIME)} >= {time(m.CARRIER_TIME)} OR {time(m.CARRIER_TIME)} >= {time(m.DELIVERY_TIME)}
    OR {time(m.CARRIER_TIME)} >= {time(m.ESTIMATED_DELIVERY_TIME)}, false)"""
