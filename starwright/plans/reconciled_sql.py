"""DuckDB SQL reference queries for the reconciled layer jobs."""

from __future__ import annotations

from collections.abc import Iterator

from starwright.operators.constraints import TableSchema
from starwright.plans import marketplace as m
from starwright.plans.assessment_sql import is_duplicate_sql
from starwright.plans.marketplace_sql import (
    RAW_TABLES,
    TYPED_TABLES,
    count_where,
    time,
    union_all,
)


def _iter_constraint_checks(schema: TableSchema) -> Iterator[tuple[str, str, str]]:
    """Yield the column, kind and violation condition of each constraint."""
    yield schema.primary_key[-1], "primary_key", is_duplicate_sql(*schema.primary_key)
    for field in schema.fields:
        if field.required:
            yield field.name, "not_null", f"{field.name} IS NULL"
        if field.max_length:
            yield field.name, "max_length", f"length({field.name}) > {field.max_length}"
    for key in schema.foreign_keys:
        yield key.column, "foreign_key", f"{key.column} NOT IN (SELECT {key.column} FROM {RAW_TABLES[key.parent]})"


def _build_outcome_cte(schema: TableSchema) -> str:
    """Build a CTE that labels each row with its load outcome."""

    def build_violation_condition(kind: str) -> str:
        return " OR ".join(
            condition
            for _, check_kind, condition in _iter_constraint_checks(schema)
            if check_kind == kind
        )

    columns = ", ".join(schema.columns)
    orphan_conditions = [
        f"{key.column} NOT IN (SELECT {key.column} FROM judged_{key.parent} WHERE outcome = 'loaded')"
        for key in schema.foreign_keys
    ]
    return f"""judged_{schema.name} AS MATERIALIZED (
        SELECT *, CASE WHEN early IS NOT NULL THEN early
                       WHEN {is_duplicate_sql("early", *schema.primary_key)} THEN 'duplicate_key'
                       WHEN {" OR ".join(orphan_conditions) or "false"} THEN 'no_parent' ELSE 'loaded' END AS outcome
        FROM (SELECT {columns}, CASE WHEN row_number() OVER (PARTITION BY {columns}) > 1 THEN 'repeated'
                                     WHEN {build_violation_condition("not_null")} THEN 'null_value'
                                     WHEN {build_violation_condition("max_length")} THEN 'too_long' END AS early
              FROM {TYPED_TABLES[schema.name]}))"""


CONSTRAINT_VIOLATIONS = union_all(
    f"""SELECT '{name}' AS table_name, '{column}' AS column_name, '{kind}' AS constraint_kind,
               {count_where("broken")} AS violations
        FROM (SELECT {condition} AS broken FROM {TYPED_TABLES[name]}) HAVING violations > 0"""
    for name, schema in m.RECONCILED_SCHEMAS.items()
    for column, kind, condition in _iter_constraint_checks(schema)
)

FAILED_CASTS = union_all(
    f"""SELECT '{name}' AS table_name, '{column}' AS column_name,
               count({column}) - count({time(column)}) AS failed_casts
        FROM {RAW_TABLES[name]}"""
    for name, columns in {
        m.ORDER: m.ORDER_TIME_COLUMNS,
        m.ITEM: [m.SHIPPING_LIMIT],
    }.items()
    for column in columns
)

LOAD_OUTCOMES = (
    f"WITH {', '.join(map(_build_outcome_cte, m.RECONCILED_SCHEMAS.values()))} "
    + union_all(
        f"SELECT '{name}' AS table_name, outcome, count(*) AS row_count FROM judged_{name} GROUP BY outcome"
        for name in m.TABLES
    )
)
