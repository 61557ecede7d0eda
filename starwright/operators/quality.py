"""Data quality scoring for completeness, uniqueness, validity, consistency and timeliness.

A table's rules are evaluated as boolean columns in one query plan, and a single aggregation produces its scorecard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bround,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from starwright.functions.logic import all_of, any_of, first_matching_label, is_true
from starwright.functions.numbers import nan_as_null
from starwright.operators.duplicates import find_duplicate_keys
from starwright.operators.joins import (
    find_unmatched_keys,
    add_sparse_membership_flags,
    is_duplicate_candidate,
)
from starwright.session import map_concurrently
from starwright.sources.workspace import materialize

COMPLETENESS = "Completeness"
UNIQUENESS = "Uniqueness"
VALIDITY = "Validity"
CONSISTENCY = "Consistency"
TIMELINESS = "Timeliness"
DIMENSIONS = (COMPLETENESS, UNIQUENESS, VALIDITY, CONSISTENCY, TIMELINESS)

# Name of the row-level failure flag column for each dimension.
ROW_FLAGS = dict(
    zip(DIMENSIONS, ("incomplete", "duplicated", "invalid", "inconsistent", "untimely"))
)

# Minimum score for each status.
STATUS_THRESHOLDS = {"green": 0.95, "yellow": 0.80, "red": 0.0}

SCORE_COLUMNS = ("table_name", "dimension", "score", "issues", "status")

_METRIC_FIELDS = "dimension string, rows_affected long, checks array<struct<name string, failures long>>"
METRICS_SCHEMA = f"table_name string, row_count long, {_METRIC_FIELDS}"

_CELL_TYPE = "struct<column_name: string, text_value: string, number_value: double>"


@dataclass(frozen=True)
class AllowedValuesRule:
    """Validity rule requiring a value to exist in ``allowed``, a single-column DataFrame of any size.

    If given, ``normalize`` is applied to the checked value before the lookup.
    """

    allowed: DataFrame
    normalize: Callable[[Column], Column] | None = None
    is_distinct: bool = False

    def probe(self, column: str) -> Column:
        """Return the lookup key expression for ``column``."""
        return self.normalize(col(column)) if self.normalize else col(column)

    def values(self) -> DataFrame:
        """Return the distinct allowed values."""
        return self.allowed if self.is_distinct else self.allowed.distinct()

    def stored(self) -> AllowedValuesRule:
        """Return a copy of this rule with its distinct allowed values materialized."""
        return replace(
            self,
            allowed=materialize(self.values().toDF("value"), "allowed-values"),
            is_distinct=True,
        )


@dataclass(frozen=True)
class UniqueRule:
    """Consistency rule requiring ``columns`` to form a unique key."""

    columns: Sequence[str]


@dataclass(frozen=True)
class YearRangeRule:
    """Timeliness rule requiring ``time`` to fall in an inclusive year range, open-ended without ``last_year``."""

    time: Column
    first_year: int
    last_year: int | None = None


ValueRule = Callable[[Column], Column] | AllowedValuesRule


@dataclass(frozen=True)
class QualityRules:
    """The data quality rules for one table.

    Attributes:
        required: Columns that must not be null. Defaults to all columns.
        unique: Columns that form the unique key, using null-safe equality. Defaults to all columns.
        validity: Rules that every non-null value must satisfy, keyed by column name.
        consistency: Named conditions that must be true for every row. A null result counts as a failure.
        timeliness: The expected year range. Null timestamps pass. If omitted, timeliness is not scored.
    """

    required: Sequence[str] | None = None
    unique: Sequence[str] | None = None
    validity: Mapping[str, Sequence[ValueRule]] = field(default_factory=dict)
    consistency: Mapping[str, Column | UniqueRule] = field(default_factory=dict)
    timeliness: YearRangeRule | None = None

    def row_failures(
        self, columns: Sequence[str], dimensions: Sequence[str] = DIMENSIONS
    ) -> dict[str, dict[str, Column]]:
        """Return a non-null failure condition for each row-level check, grouped by scored dimension."""
        scored_dimensions = [
            dimension
            for dimension in dimensions
            if dimension != TIMELINESS or self.timeliness
        ]
        return {
            dimension: self._row_failures(columns, dimension)
            for dimension in scored_dimensions
        }

    def unique_checks(
        self, columns: Sequence[str]
    ) -> Iterator[tuple[str, str, tuple[str, ...]]]:
        """Yield the dimension, check name and key columns of each unique key check."""
        yield UNIQUENESS, "unique_key", tuple(self.unique or columns)
        for name, rule in self.consistency.items():
            if isinstance(rule, UniqueRule):
                yield CONSISTENCY, name, tuple(rule.columns)

    def reference_checks(self) -> list[tuple[str, AllowedValuesRule]]:
        """Return a ``(column, rule)`` pair for each validity rule that requires a lookup."""
        return [
            (column, rule)
            for column, rules in self.validity.items()
            for rule in rules
            if isinstance(rule, AllowedValuesRule)
        ]

    def with_stored_values(self, spark: SparkSession) -> QualityRules:
        """Return a copy with the values of each :class:`AllowedValuesRule` materialized for reuse across batches."""

        def materialize_rules(rules: Sequence[ValueRule]) -> list[ValueRule]:
            return [
                rule.stored() if isinstance(rule, AllowedValuesRule) else rule
                for rule in rules
            ]

        return replace(
            self,
            validity=dict(
                zip(
                    self.validity,
                    map_concurrently(spark, materialize_rules, self.validity.values()),
                )
            ),
        )

    def _row_failures(
        self, columns: Sequence[str], dimension: str
    ) -> dict[str, Column]:
        if dimension == COMPLETENESS:
            return {column: isnull(column) for column in self.required or columns}
        if dimension == VALIDITY:
            return {
                column: _is_invalid(col(column), rules)
                for column, rules in self.validity.items()
            }
        if dimension == CONSISTENCY:
            return {
                name: ~is_true(rule)
                for name, rule in self.consistency.items()
                if not isinstance(rule, UniqueRule)
            }
        if dimension == TIMELINESS:
            year_range = self.timeliness
            year = F.year(self.timeliness.time)
            return {
                "stale": is_true(year < year_range.first_year),
                "future": is_true(year > lit(year_range.last_year)),
            }
        return {}


class QualityAssessment:
    """Evaluates a table against its quality rules for the selected ``dimensions``. NaN is treated as null.

    Attributes:
        flagged: The input table with an additional boolean failure flag column per check.
        checks: Flag column names, keyed by dimension and then by check name.
    """

    def __init__(
        self,
        df: DataFrame,
        table_name: str,
        rules: QualityRules,
        dimensions: Sequence[str] = DIMENSIONS,
    ):
        self.table_name = table_name
        self._table = nan_as_null(df)
        row_failures = rules.row_failures(df.columns, dimensions)
        self.checks: dict[str, dict[str, str]] = {
            dimension: {} for dimension in row_failures
        }
        # Evaluate row-level checks first so that the later joins carry flags instead of full rows.
        self.flagged = self._table.withColumns(
            {
                self._flag(dimension, name): conditions[name]
                for dimension, conditions in row_failures.items()
                for name in conditions
            }
        )
        self._check_across_rows(rules)

    def fails(self, dimension: str, *check_names: str) -> Column:
        """Return whether a row of :attr:`flagged` fails any named check (default: all checks in the dimension)."""
        flags = self.checks[dimension]
        return any_of(col(flags[name]) for name in check_names or flags)

    def row_flags(self, *columns: str) -> DataFrame:
        """Select the given columns plus one non-null failure flag per dimension."""
        flags = [
            self.fails(dimension).alias(ROW_FLAGS[dimension])
            for dimension in self.checks
        ]
        return self.flagged.select(*columns, *flags)

    def invalid_cells(self, *id_columns: Column) -> DataFrame:
        """Return one row per invalid cell, with its ``id_columns``, column name, and text or numeric value."""
        cells = []
        for column, flag in self.checks[VALIDITY].items():
            is_numeric = isinstance(self._table.schema[column].dataType, NumericType)
            values = (
                (lit(None), col(column)) if is_numeric else (col(column), lit(None))
            )
            cell = struct(lit(column), *values)
            cells.append(when(col(flag), cell.cast(_CELL_TYPE)))
        invalid_df = self.flagged.filter(self.fails(VALIDITY))
        return invalid_df.select(
            lit(self.table_name).alias("table_name"),
            *id_columns,
            inline(array_compact(array(*cells))),
        )

    def scorecard(self) -> DataFrame:
        """Return one row per dimension with its score and check results.

        The columns are :data:`SCORE_COLUMNS`, ``details``, ``row_count``, ``rows_affected`` and ``checks``.
        ``issues`` counts null cells for completeness and failing rows for the other dimensions. ``checks``
        holds the failure count of each check. Score and status are null for an empty table.
        """
        dimension_metrics = [
            struct(
                lit(dimension),
                count_if(self.fails(dimension)),
                array(
                    *(struct(lit(name), count_if(flag)) for name, flag in flags.items())
                ),
            ).cast(f"struct<{_METRIC_FIELDS}>")
            for dimension, flags in self.checks.items()
        ]
        metrics_df = self.flagged.agg(
            count("*").alias("row_count"), array(*dimension_metrics).alias("tallies")
        )
        table_name_col = lit(self.table_name).alias("table_name")
        return build_scorecard(
            metrics_df.select(table_name_col, "row_count", inline("tallies"))
        )

    def _flag(self, dimension: str, check_name: str) -> str:
        flags = self.checks[dimension]
        return flags.setdefault(check_name, f"_fails_{dimension}_{len(flags)}")

    def _check_across_rows(self, rules: QualityRules) -> None:
        """Flag rows with duplicate keys or disallowed values, reading only the checked columns to find them."""
        violations, flag_by_key, merged_flags = {}, {}, {}
        for dimension, name, key in rules.unique_checks(self._table.columns):
            if dimension in self.checks:
                self.checks[dimension][name] = flag_by_key.setdefault(
                    key, self._flag(dimension, name)
                )
        for key, flag in flag_by_key.items():
            duplicate_keys_df = find_duplicate_keys(
                self._table.filter(is_duplicate_candidate(self._table, key)), key
            )
            violations[flag] = list(map(col, key)), duplicate_keys_df.select(*key)
        reference_checks = rules.reference_checks() if VALIDITY in self.checks else []
        unmatched_flags = [
            f"_refused_{index}" for index in range(len(reference_checks))
        ]
        for unmatched_flag, (column, rule) in zip(unmatched_flags, reference_checks):
            lookup_key = rule.probe(column)
            flag = self._flag(VALIDITY, column)
            lookup_keys_df = self._table.select(lookup_key.alias("_probe")).filter(
                isnotnull("_probe")
            )
            violations[unmatched_flag] = [lookup_key], find_unmatched_keys(
                lookup_keys_df, rule.allowed.toDF("_probe"), ["_probe"]
            )
            merged_flags[flag] = merged_flags.get(flag, col(flag)) | col(unmatched_flag)
        self.flagged = (
            add_sparse_membership_flags(self.flagged, violations)
            .withColumns(merged_flags)
            .drop(*unmatched_flags)
        )


def _is_invalid(value: Column, rules: Sequence[ValueRule]) -> Column:
    is_valid = all_of(
        rule(value) for rule in rules if not isinstance(rule, AllowedValuesRule)
    )
    return isnotnull(value) & ~is_true(is_valid)


def build_scorecard(metrics_df: DataFrame) -> DataFrame:
    """Convert rows in :data:`METRICS_SCHEMA` to the format returned by :meth:`QualityAssessment.scorecard`."""
    is_cell_level = col("dimension") == COMPLETENESS
    row_count = col("row_count")
    null_cell_count = expr(
        "aggregate(checks.failures, 0L, (total, failures) -> total + failures)"
    )
    issue_count = when(is_cell_level, null_cell_count).otherwise(col("rows_affected"))
    checked_count = when(is_cell_level, row_count * size("checks")).otherwise(row_count)
    score = bround(1 - try_divide(issue_count, checked_count), 6)
    return metrics_df.select(
        "table_name",
        "dimension",
        score.alias("score"),
        issue_count.alias("issues"),
        first_matching_label(
            {
                status: score >= threshold
                for status, threshold in STATUS_THRESHOLDS.items()
            }
        ).alias("status"),
        expr(
            "array_join(transform(checks, c -> concat(c.name, ': ', c.failures)), ', ')"
        ).alias("details"),
        "row_count",
        "rows_affected",
        "checks",
    )


def get_check_failure_counts(scorecards_df: DataFrame, dimension: str) -> DataFrame:
    """Return ``(table_name, row_count, name, failures)`` for each check in the given dimension."""
    return scorecards_df.filter(col("dimension") == dimension).select(
        "table_name", "row_count", inline("checks")
    )
