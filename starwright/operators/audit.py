"""Row-level change tracking for cleaning steps, and the audit log built from it."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    equal_null,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    to_json,
    when,
)

from starwright.functions.constants import pick
from starwright.functions.logic import count_true
from starwright.operators.joins import lookup, stack
from starwright.sources.parquet import ZSTD_OPTIONS
from starwright.sources.workspace import materialize

_AUDIT_PREFIX = "_audit_"
_REMOVAL_COLUMN = f"{_AUDIT_PREFIX}removal"
_LOG_COLUMNS = (
    "step",
    "table_name",
    "row_key",
    "action",
    "column_name",
    "value_before",
    "value_after",
    "reason",
)

CHANGED = "changed"
ADDED = "added"
REMOVED = "removed"
NOTED = "noted"


class _AuditEvent(NamedTuple):
    """An update or insert, recorded in the struct column named by ``slot``, which is null for unaffected rows."""

    slot: str
    step: str
    action: str
    column: str | None


class _Removal(NamedTuple):
    """A deletion. While ``keys`` is set, it is deferred and the matching rows have not been marked yet."""

    step: str
    reason: str
    keys: DataFrame | None = None


@dataclass(frozen=True)
class AuditedTable:
    """An immutable table that tracks the change history of each row.

    Changes are recorded in audit columns, and rows are soft-deleted rather than dropped. After any sequence
    of steps, a single pass therefore yields the cleaned rows, the audit log and the counts per step.

    Deletions by key are deferred until the rows are needed and then cost one join per key column, regardless
    of how many steps requested them. A deleted row is attributed to the first deletion that matches it.
    """

    name: str
    key: tuple[str, ...]
    _frame: DataFrame
    _events: tuple[_AuditEvent, ...] = ()
    _removals: tuple[_Removal, ...] = ()
    _notes: tuple[tuple[str, str, str], ...] = ()

    @classmethod
    def of(cls, df: DataFrame, name: str, key: Sequence[str]) -> AuditedTable:
        """Start tracking ``df``; ``key`` is the business key that identifies its rows in the audit log."""
        return cls(
            name, tuple(key), df.withColumn(_REMOVAL_COLUMN, lit(None).cast("int"))
        )

    @property
    def columns(self) -> list[str]:
        """The names of the data columns."""
        return [
            column
            for column in self._frame.columns
            if not column.startswith(_AUDIT_PREFIX)
        ]

    @cached_property
    def rows(self) -> DataFrame:
        """The active (non-deleted) rows with their current values."""
        return self._surviving().select(*self.columns)

    @property
    def all_rows(self) -> DataFrame:
        """All rows, including deleted ones; reading them does not trigger the deferred joins."""
        return self._frame.select(*self.columns)

    def rows_with_change_count(self, count_column: str) -> DataFrame:
        """Return :attr:`rows` with the number of logged changes per row in ``count_column``."""
        change_count = count_true(isnotnull(event.slot) for event in self._events)
        return self._surviving().select(*self.columns, change_count.alias(count_column))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> AuditedTable:
        """Apply an unlogged transformation, such as a lookup. It must preserve all rows and pass through other columns."""
        return replace(self, _frame=func(self._frame))

    def with_columns(self, columns: Mapping[str, Column]) -> AuditedTable:
        """Add helper columns, or change the type of data columns, without logging it."""
        return self.transform(lambda df: df.withColumns(dict(columns)))

    def drop(self, *columns: str) -> AuditedTable:
        """Drop helper columns."""
        return self.transform(lambda df: df.drop(*columns))

    def update(
        self, step: str, values: Mapping[str, Column], reason: str | Mapping[str, str]
    ) -> AuditedTable:
        """Update columns of the active rows, logging each value that changes.

        ``reason`` is a single string for all columns, or one per column. Each value must keep its column's type.
        """
        table = self.with_removals_marked()
        is_active = is_not_deleted()
        events = [
            _AuditEvent(f"{_AUDIT_PREFIX}{index}", step, CHANGED, column)
            for index, column in enumerate(values, start=len(self._events))
        ]
        # Stage the new values in the audit columns so that each is computed only once.
        staged_df = table._frame.withColumns(
            {event.slot: values[event.column] for event in events}
        )
        updates = {}
        for event in events:
            before = col(event.column)
            after = when(is_active, col(event.slot)).otherwise(before)
            reason_col = lit(
                reason if isinstance(reason, str) else reason[event.column]
            )
            updates[event.column] = after
            updates[event.slot] = when(
                ~equal_null(before, after),
                _build_details_struct(before, after, reason_col),
            )
        return replace(
            table,
            _frame=staged_df.withColumns(updates),
            _events=(*self._events, *events),
        )

    def append(self, step: str, new_rows_df: DataFrame, reason: Column) -> AuditedTable:
        """Append and log each row of ``new_rows_df``; ``reason`` may reference its extra columns."""
        table = self.with_removals_marked()
        event = _AuditEvent(f"{_AUDIT_PREFIX}{len(self._events)}", step, ADDED, None)
        added_df = new_rows_df.select(
            *self.columns,
            _build_details_struct(lit(None), self._as_json(), reason).alias(event.slot),
        )
        combined_df = table._frame.unionByName(added_df, allowMissingColumns=True)
        return replace(table, _frame=combined_df, _events=(*self._events, event))

    def note(self, step: str, column: str, reason: str) -> AuditedTable:
        """Log a single column-level entry."""
        return replace(self, _notes=(*self._notes, (step, column, reason)))

    def remove_where(self, step: str, condition: Column, reason: str) -> AuditedTable:
        """Delete the rows for which ``condition`` is true."""
        marker = coalesce(_REMOVAL_COLUMN, when(condition, len(self._removals)))
        removals = (*self._removals, _Removal(step, reason))
        return replace(
            self,
            _frame=self._frame.withColumn(_REMOVAL_COLUMN, marker),
            _removals=removals,
        )

    def remove_keys(self, step: str, keys_df: DataFrame, reason: str) -> AuditedTable:
        """Delete the rows that match ``keys_df`` on its columns. Null keys never match.

        ``keys_df`` is read every time the table is, so it should be materialized.
        """
        return replace(
            self, _removals=(*self._removals, _Removal(step, reason, keys_df))
        )

    def with_removals_marked(self) -> AuditedTable:
        """Apply all deferred deletions by joining on their keys and marking the matching rows."""
        df = self._frame
        for key_columns, keys_df in self._deferred_keys().items():
            first_deletion_df = keys_df.groupBy(*key_columns).agg(
                F.min("_deletion").alias("_deletion")
            )
            df = lookup(df, first_deletion_df, key_columns)
            df = df.withColumn(
                _REMOVAL_COLUMN, least(_REMOVAL_COLUMN, "_deletion")
            ).drop("_deletion")
        applied_removals = tuple(
            removal._replace(keys=None) for removal in self._removals
        )
        return replace(self, _frame=df, _removals=applied_removals)

    def materialized(self) -> AuditedTable:
        """Materialize the table and its history to avoid recomputation."""
        table = self.with_removals_marked()
        return replace(
            table, _frame=materialize(table._frame, self.name, **ZSTD_OPTIONS)
        )

    def touched(self) -> AuditedTable:
        """Filter to the changed, added or deleted rows; the result has the same audit log as the full table."""
        table = self.with_removals_marked()
        return replace(table, _frame=table._frame.filter(self._has_history()))

    def with_removal_causes(self) -> DataFrame:
        """Return all rows with ``removed_in`` (the step) and ``removed_for`` (the reason), both null for active rows."""
        step, reason = self._removal_cause()
        marked_df = self.with_removals_marked()._frame
        return marked_df.select(
            *self.columns, step.alias("removed_in"), reason.alias("removed_for")
        )

    def removed(self) -> DataFrame:
        """Return the deleted rows of :meth:`with_removal_causes`, with their values at the time of deletion."""
        return self.with_removal_causes().dropna(subset="removed_in")

    def lost_rows_in(self, step: str) -> bool:
        """Return whether ``step`` deleted at least one row."""
        return not self.removed().filter(col("removed_in") == step).isEmpty()

    def fates(self) -> DataFrame:
        """Return ``row_count`` grouped by the ``added_in`` and ``removed_in`` steps, each null if not applicable."""
        added_steps = [
            when(isnotnull(event.slot), event.step)
            for event in self._events
            if event.action == ADDED
        ]
        return (
            self.with_removals_marked()
            ._frame.groupBy(
                lit(self.name).alias("table_name"),
                coalesce(*added_steps, _null_string()).alias("added_in"),
                self._removal_cause()[0].alias("removed_in"),
            )
            .agg(count("*").alias("row_count"))
        )

    def log(self) -> DataFrame:
        """Return one entry per changed value, added row, deleted row and note; whole rows are serialized as JSON."""
        step, reason = self._removal_cause()
        removal_details = when(
            ~is_not_deleted(), _build_details_struct(self._as_json(), lit(None), reason)
        )
        # Avoid a filter on affected rows: predicate pushdown would move it below the updates and recompute each one.
        event_details = when(
            self._has_history(),
            array(removal_details, *(event.slot for event in self._events)),
        )
        entries_df = self.with_removals_marked()._frame.select(
            concat_ws("/", *self.key).alias("row_key"),
            _REMOVAL_COLUMN,
            posexplode(event_details).alias("event", "details"),
        )
        labels = [
            (None, REMOVED, None),
            *((event.step, event.action, event.column) for event in self._events),
        ]
        label = pick(labels, "array<string>", "event")
        log_dfs = [
            entries_df.dropna(subset="details").select(
                coalesce(label[0], step),
                lit(self.name),
                "row_key",
                label[1],
                label[2],
                "details.*",
            )
        ]
        if notes := [
            (step, self.name, None, NOTED, column, None, None, note_reason)
            for step, column, note_reason in self._notes
        ]:
            note = pick(notes, "array<string>", col("id").cast("int"))
            note_ids_df = self._frame.sparkSession.range(len(notes), numPartitions=1)
            log_dfs.append(
                note_ids_df.select(*(note[index] for index in range(len(_LOG_COLUMNS))))
            )
        return stack(log_df.toDF(*_LOG_COLUMNS) for log_df in log_dfs)

    def _has_history(self) -> Column:
        audit_columns = (_REMOVAL_COLUMN, *(event.slot for event in self._events))
        return expr(" OR ".join(f"{column} IS NOT NULL" for column in audit_columns))

    def _as_json(self) -> Column:
        return to_json(struct(*self.columns), {"ignoreNullFields": "false"})

    def _removal_cause(self) -> tuple[Column, Column]:
        """Resolve each row's removal marker to its step and reason."""
        cause = pick(
            [(removal.step, removal.reason) for removal in self._removals],
            "array<string>",
            _REMOVAL_COLUMN,
        )
        return cause[0], cause[1]

    def _deferred_keys(self) -> dict[tuple[str, ...], DataFrame]:
        """Group the keys of all deferred deletions by key columns, tagging each key with its deletion index."""
        keys_by_columns: dict[tuple[str, ...], list[DataFrame]] = {}
        for index, removal in enumerate(self._removals):
            if removal.keys is not None:
                indexed_keys_df = removal.keys.withColumn("_deletion", lit(index))
                keys_by_columns.setdefault(tuple(removal.keys.columns), []).append(
                    indexed_keys_df
                )
        return {
            key_columns: stack(key_dfs)
            for key_columns, key_dfs in keys_by_columns.items()
        }

    def _surviving(self) -> DataFrame:
        df = self._frame.filter(is_not_deleted())
        for key_columns, keys_df in self._deferred_keys().items():
            df = lookup(df, keys_df, key_columns, "left_anti")
        return df


def is_not_deleted() -> Column:
    """Return a predicate for rows not marked as deleted, for use inside :meth:`AuditedTable.transform`."""
    return isnull(_REMOVAL_COLUMN)


def _null_string() -> Column:
    return lit(None).cast("string")


def _build_details_struct(before: Column, after: Column, reason: Column) -> Column:
    return struct(before, after, reason).cast(
        "struct<value_before: string, value_after: string, reason: string>"
    )


def audit_log(
    tables: Iterable[AuditedTable], run_time: datetime | None = None
) -> DataFrame:
    """Union the audit logs of ``tables`` and add ``run_time``, which defaults to the current time."""
    run_timestamp = lit(run_time or datetime.now(timezone.utc))
    return stack(table.log() for table in tables).withColumn("run_time", run_timestamp)


def collect_affected_columns() -> Column:
    """Aggregate log entries into a sorted, comma-separated list of the affected columns."""
    return array_join(array_sort(collect_set("column_name")), ", ")


def summarize_steps(log_df: DataFrame) -> DataFrame:
    """Return the number of log entries and the affected columns for each step."""
    return log_df.groupBy("step").agg(
        count("*").alias("changes"),
        collect_affected_columns().alias("columns_affected"),
    )


def count_removals(log_df: DataFrame) -> DataFrame:
    """Count the removed rows by step, table and reason."""
    removals_df = log_df.filter(col("action") == REMOVED)
    return removals_df.groupBy("step", "table_name", "reason").agg(
        count("*").alias("rows_removed")
    )
