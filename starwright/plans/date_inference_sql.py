"""DuckDB reference SQL for parsing order timestamps with inferred formats."""

from starwright.plans import marketplace as m
from starwright.plans.marketplace_sql import format_per_column, trim

_TIME_REGEX = r"(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d)(?:(:[0-5]\d)(?:\.\d+)?)?)?"


def _read(pattern: str) -> str:
    parsed = f"try_strptime(@_parts.day, '{pattern}')"
    return f"CASE WHEN strftime({parsed}, '{pattern}') = @_parts.day AND year({parsed}) > 0 THEN {parsed}::DATE END"


def inferred_times_sql(orders_table: str, *extra_formats: str) -> str:
    """Build the query that normalizes the timestamps in ``orders_table``. ``extra_formats`` use ``strptime`` syntax."""
    parts = f"regexp_extract({trim('@')}, '^(.{{10}}){_TIME_REGEX}$', ['day', 'minutes', 'seconds']) AS @_parts"
    day_month_candidates = f"{_read('%d/%m/%Y')} AS @_dm, {_read('%m/%d/%Y')} AS @_md"
    other_candidates = ", ".join(map(_read, ("%Y-%m-%d", "%Y/%m/%d", *extra_formats)))
    normalized_time = f"""coalesce({other_candidates}, if(count(@_dm) OVER () > count(@_md) OVER (), @_dm, @_md)) || ' '
        || coalesce(nullif(@_parts.minutes, ''), '00:00') || coalesce(nullif(@_parts.seconds, ''), ':00') AS @_read"""
    return f"""
    SELECT order_id, {format_per_column("@_read AS @", m.ORDER_TIME_COLUMNS)},
           {format_per_column("(@ IS NOT NULL AND @_read IS NULL)::INT", m.ORDER_TIME_COLUMNS, " + ")} AS failed_count,
           {format_per_column("coalesce(@_dm <> @_md, false)::INT", m.ORDER_TIME_COLUMNS, " + ")} AS ambiguous_count
    FROM (SELECT *, {format_per_column(normalized_time, m.ORDER_TIME_COLUMNS)}
          FROM (SELECT *, {format_per_column(day_month_candidates, m.ORDER_TIME_COLUMNS)} FROM (SELECT *, {format_per_column(parts, m.ORDER_TIME_COLUMNS)} FROM {orders_table})))"""


INFERRED_ORDER_TIMES = inferred_times_sql("raw_orders")
