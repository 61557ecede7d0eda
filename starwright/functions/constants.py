"""Build literal columns and small DataFrames from Python values."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, get, inline, lit
from pyspark.sql.types import StructType


def pick(values: Sequence, element_type: str, index: Column | str) -> Column:
    """Return the element of ``values`` at each row's zero-based ``index``, or null if it is out of range.

    The values are embedded in the query plan as one JSON literal, since ``lit`` would build an expression per element.
    """
    return get(from_json(lit(json.dumps(values)), f"array<{element_type}>"), index)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from JSON-serializable rows.

    Unlike with ``createDataFrame``, evaluating the result does not start a Python worker.
    """
    column_names = StructType.fromDDL(schema).names
    rows_json = json.dumps([dict(zip(column_names, row, strict=True)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), f"array<struct<{schema}>>"))
    )
