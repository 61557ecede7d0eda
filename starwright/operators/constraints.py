"""Table schemas with key, foreign key, not-null and length constraints, plus casting and validation against them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
)

from starwright.functions.constants import pick
from starwright.functions.logic import any_null, any_of, first_matching_label
from starwright.functions.numbers import nan_as_null
from starwright.functions.times import parse_time
from starwright.operators.duplicates import count_row_occurrences, find_duplicate_keys
from starwright.operators.joins import (
    find_unmatched_keys,
    count_unmatched_keys,
    add_sparse_membership_flags,
    is_duplicate_candidate,
    stack,
)
from starwright.sources.parquet import ZSTD_OPTIONS
from starwright.sources.workspace import materialize

LOADED = "loaded"


class ConstraintError(Exception):
    """Raised when a table violates a required constraint."""


@dataclass(frozen=True)
class Field:
    """A column with its Spark SQL type and its constraints."""

    name: str
    type: str
    required: bool = True
    max_length: int | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``column`` in ``child`` to ``parent_column`` in ``parent``, which defaults to the same name."""

    child: str
    column: str
    parent: str
    parent_column: str = ""

    def __post_init__(self) -> None:
        object.__setattr__(self, "parent_column", self.parent_column or self.column)

    def parent_keys(self, parent_df: DataFrame) -> DataFrame:
        """Select the referenced column of ``parent_df``, aliased to the child's column name."""
        return parent_df.select(col(self.parent_column).alias(self.column))


@dataclass(frozen=True)
class TableSchema:
    """A table's columns and constraints."""

    name: str
    fields: Sequence[Field]
    primary_key: Sequence[str]
    foreign_keys: Sequence[ForeignKey] = ()
    unique: Sequence[Sequence[str]] = ()

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        """The columns and types as a Spark DDL string."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


def _build_casts(df: DataFrame, schema: TableSchema) -> dict[str, Column]:
    """Build a cast expression for each column whose type differs from the declared type."""
    actual_types = dict(df.dtypes)
    return {
        field.name: (
            parse_time(col(field.name))
            if (actual_types[field.name], field.type) == ("string", "timestamp_ntz")
            else col(field.name).try_cast(field.type)
        )
        for field in schema.fields
        if actual_types[field.name] != field.type
    }


def cast_to_schema(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Select the schema's columns and cast them to their declared types; NaN and failed casts become null."""
    return nan_as_null(df.select(*schema.columns).withColumns(_build_casts(df, schema)))


def failed_casts(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Count the non-null values that fail to cast, for each column that :func:`cast_to_schema` converts."""
    counts = [
        struct(lit(schema.name), lit(column), count(column) - count(cast_expr))
        for column, cast_expr in _build_casts(df, schema).items()
    ]
    counts_type = (
        "array<struct<table_name: string, column_name: string, failed_casts: long>>"
    )
    return df.agg(array(*counts).cast(counts_type).alias("counts")).select(
        inline("counts")
    )


def _build_length_checks(schema: TableSchema) -> dict[str, Column]:
    return {
        field.name: length(field.name) > field.max_length
        for field in schema.fields
        if field.max_length
    }


def find_orphan_values(
    child_df: DataFrame, parent_df: DataFrame, foreign_key: ForeignKey
) -> DataFrame:
    """Return ``(orphan_value, row_count)`` for each non-null foreign key value with no matching parent row."""
    orphans_df = count_unmatched_keys(
        child_df.dropna(subset=foreign_key.column),
        foreign_key.parent_keys(parent_df),
        [foreign_key.column],
    )
    return orphans_df.withColumnRenamed(foreign_key.column, "orphan_value")


class _Constraint(NamedTuple):
    """Identifies a constraint in a report. A composite key is listed under its last column."""

    table_name: str
    column_name: str
    constraint_kind: str


class _KeyUsage(NamedTuple):
    """Columns that hold a key's values: the key itself, which need not be declared unique, or a foreign key to it."""

    table: str
    columns: Sequence[str]
    constraint: _Constraint | None


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def _build_cell_checks(schema: TableSchema) -> Iterator[tuple[_Constraint, str]]:
    """Yield each not-null and length constraint with the SQL predicate that matches violating rows."""
    for field in schema.fields:
        column = _quote_identifier(field.name)
        if field.required:
            yield _Constraint(schema.name, field.name, "not_null"), f"{column} IS NULL"
        if field.max_length:
            yield _Constraint(
                schema.name, field.name, "max_length"
            ), f"length({column}) > {field.max_length}"


def _keys(
    schema: TableSchema, foreign_keys: Sequence[ForeignKey]
) -> Iterator[list[_KeyUsage]]:
    """Yield the usages of each key of a table: the key itself first, then the foreign keys that reference it."""
    constraint_kinds = {tuple(columns): "unique" for columns in schema.unique} | {
        tuple(schema.primary_key): "primary_key"
    }
    references = defaultdict(list)
    for fk in foreign_keys:
        if fk.parent == schema.name:
            usage = _KeyUsage(
                fk.child, [fk.column], _Constraint(fk.child, fk.column, "foreign_key")
            )
            references[(fk.parent_column,)].append(usage)
    for columns in constraint_kinds | references:
        constraint = (
            _Constraint(schema.name, columns[-1], constraint_kinds[columns])
            if columns in constraint_kinds
            else None
        )
        yield [_KeyUsage(schema.name, columns, constraint), *references[columns]]


def _count_cell_violations(df: DataFrame, checks: Mapping[int, str]) -> DataFrame:
    """Return ``(number, violations)`` for the rows that fail any of ``checks``, which is keyed by constraint ID."""
    stack_args = ", ".join(
        f"{constraint_id}, if({predicate}, 1L, 0L)"
        for constraint_id, predicate in checks.items()
    )
    invalid_df = df.filter(" OR ".join(checks.values()))
    return invalid_df.selectExpr(
        f"stack({len(checks)}, {stack_args}) AS (number, violations)"
    )


def _count_key_violations(
    tables: Mapping[str, DataFrame], usages_by_id: Mapping[int, Sequence[_KeyUsage]]
) -> DataFrame:
    """Return ``(number, violations)`` for keys of the same types, each indexed by its first usage's constraint ID.

    Key values and the foreign keys that reference them are counted together: one scan per table, one shuffle, no join.
    """
    structs_by_table = defaultdict(list)
    for first_id, usages in usages_by_id.items():
        for side, usage in enumerate(usages):
            value_exprs = ", ".join(
                f"{_quote_identifier(column)} AS value_{index}"
                for index, column in enumerate(usage.columns)
            )
            structs_by_table[usage.table].append(
                f"struct({side} AS side, {first_id} AS first_number, {value_exprs})"
            )
    key_values_df = stack(
        tables[table].selectExpr(f"inline(array({', '.join(structs)}))")
        for table, structs in structs_by_table.items()
    )
    sides = range(max(map(len, usages_by_id.values())))
    key_counts_df = key_values_df.groupBy(*key_values_df.columns[1:]).agg(
        *(expr(f"count_if(side = {side}) AS n_{side}") for side in sides)
    )
    count_exprs = [
        "n_0",
        *(f"if(n_0 = 0 AND value_0 IS NOT NULL, n_{side}, 0L)" for side in sides[1:]),
    ]
    stack_args = ", ".join(
        f"first_number + {side}, {count_expr}"
        for side, count_expr in enumerate(count_exprs)
    )
    return key_counts_df.filter("n_0 != 1").selectExpr(
        f"stack({len(count_exprs)}, {stack_args}) AS (number, violations)"
    )


def count_violations(
    tables: Mapping[str, DataFrame], schemas: Collection[TableSchema]
) -> DataFrame:
    """Return ``(table_name, column_name, constraint_kind, violations)`` for each violated constraint.

    Violating rows are counted independently for each constraint. ``schemas`` must include every parent table.
    """
    foreign_keys = [fk for schema in schemas for fk in schema.foreign_keys]
    if missing_parents := {fk.parent for fk in foreign_keys} - {
        schema.name for schema in schemas
    }:
        raise ValueError(
            f"No schema is given for the parent tables {sorted(missing_parents)}"
        )
    constraints = []
    violation_dfs = []
    keys_by_types = defaultdict(dict)

    def register_constraints(new_constraints: Iterable[_Constraint | None]) -> int:
        first_id = len(constraints)
        constraints.extend(new_constraints)
        return first_id

    def get_key_types(usage: _KeyUsage) -> tuple[str, ...]:
        return tuple(
            tables[usage.table].schema[column].dataType.simpleString()
            for column in usage.columns
        )

    for schema in schemas:
        if checks := {
            register_constraints([constraint]): predicate
            for constraint, predicate in _build_cell_checks(schema)
        }:
            violation_dfs.append(_count_cell_violations(tables[schema.name], checks))
        for usages in _keys(schema, foreign_keys):
            keys_by_types[frozenset(map(get_key_types, usages))][
                register_constraints(usage.constraint for usage in usages)
            ] = usages
    violation_dfs += (
        _count_key_violations(tables, usages_by_id)
        for usages_by_id in keys_by_types.values()
    )

    totals_df = (
        stack(violation_dfs)
        .groupBy("number")
        .agg(F.sum("violations").alias("violations"))
    )
    constraint_info = pick(constraints, "array<string>", "number")
    violated_df = totals_df.filter(isnotnull(constraint_info) & (col("violations") > 0))
    return violated_df.select(
        *(
            constraint_info[index].alias(name)
            for index, name in enumerate(_Constraint._fields)
        ),
        "violations",
    )


def validate_rows(
    df: DataFrame, schema: TableSchema, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Validate rows against ``schema``, checking foreign keys against the loaded rows in ``parents``.

    Returns the cast rows with their ``outcome`` and the number of input rows each represents in ``copies``. The
    outcome is the first match among ``repeated`` (exact duplicates beyond the first), ``null_value``,
    ``too_long``, ``duplicate_key`` (all remaining rows that share a primary key), ``no_parent`` and ``loaded``.
    """
    required_columns = [field.name for field in schema.fields if field.required]
    row_error = first_matching_label(
        {
            "null_value": any_null(required_columns),
            "too_long": any_of(_build_length_checks(schema).values()),
        }
    )
    distinct_df = count_row_occurrences(
        cast_to_schema(df, schema), schema.primary_key, "copies"
    )
    distinct_df = materialize(
        distinct_df.withColumn("outcome", row_error), schema.name, **ZSTD_OPTIONS
    )

    primary_key = schema.primary_key
    valid_df = distinct_df.filter(isnull("outcome"))
    duplicate_keys_df = find_duplicate_keys(
        valid_df.filter(is_duplicate_candidate(valid_df, primary_key)), primary_key
    )
    key_violations = {
        "_contested": (
            list(map(col, primary_key)),
            duplicate_keys_df.select(*primary_key).dropna(),
        )
    }
    for fk in schema.foreign_keys:
        orphan_keys_df = find_unmatched_keys(
            valid_df, fk.parent_keys(parents[fk.parent]), [fk.column]
        )
        key_violations[f"_lacks_{fk.column}"] = [col(fk.column)], orphan_keys_df
    flagged_df = add_sparse_membership_flags(distinct_df, key_violations)
    is_orphan = any_of(col(f"_lacks_{fk.column}") for fk in schema.foreign_keys)
    outcome = coalesce(
        "outcome",
        first_matching_label(
            {"duplicate_key": col("_contested"), "no_parent": is_orphan}, LOADED
        ),
    )

    outcome_counts = array(
        struct(outcome.alias("outcome"), lit(1).cast("long").alias("copies")),
        struct(lit("repeated").alias("outcome"), (col("copies") - 1).alias("copies")),
    )
    return flagged_df.select(*schema.columns, inline(outcome_counts)).filter(
        col("copies") > 0
    )
