"""DuckDB SQL equivalent of the line item scorecard."""

from starwright.plans.assessment_sql import is_duplicate_sql, scorecard
from starwright.plans.marketplace_sql import with_nan_as_null

_KEY_COLUMNS = ("l_orderkey", "l_partkey", "l_suppkey", "l_linenumber")
_NUMERIC_COLUMNS = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")

_LINE_ITEMS_WITH_ORDERS = with_nan_as_null(
    "lineitem LEFT JOIN orders ON l_orderkey = o_orderkey", _NUMERIC_COLUMNS
)

_SCORECARD = scorecard(
    "lineitem",
    _LINE_ITEMS_WITH_ORDERS,
    (*_KEY_COLUMNS, *_NUMERIC_COLUMNS, "l_returnflag", "l_linestatus", "l_shipdate"),
    Uniqueness=is_duplicate_sql("l_orderkey", "l_linenumber"),
    Validity="o_orderkey IS NULL OR l_quantity <= 0 OR l_extendedprice <= 0",
    Consistency="l_shipdate < o_orderdate",
    Timeliness="year(l_shipdate) < 1996",
)

LINE_ITEM_SCORES = f"SELECT * EXCLUDE (rows_affected) FROM ({_SCORECARD})"
