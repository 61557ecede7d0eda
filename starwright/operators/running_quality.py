"""Incremental data quality scorecards, updated as deliveries insert and upsert rows without rescanning earlier ones.

Every score derives from *counters*: a table's row count, its failing rows per dimension, and its failing rows per check.
Each incoming row is reduced to a *check result* (``marks``): the counters it ``failed`` on its own, its unique ``keys``,
and the ``probes`` to look up in a parent table. A replaced row is retracted by its check result with a negative weight.
Cross-row checks are evaluated against small state tables, of which a delivery reads only the affected buckets:

- ``key_counts``: the row count per key, used to detect when a key becomes or stops being a duplicate.
- ``allowed_values``: the parent values seen so far. Values are never removed.
- ``open_references``: the check results with unresolved references to a parent table.
- ``<table>_versions``: the check results of the rows that an upsert can replace.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    col,
    concat,
    explode,
    get,
    isnotnull,
    lag,
    lit,
    split,
    struct,
    substring_index,
    to_json,
    transform,
    when,
    zeroifnull,
)

from starwright.functions.constants import create_literal_df
from starwright.functions.logic import all_matching_labels, any_of
from starwright.functions.numbers import nan_as_null
from starwright.operators.joins import (
    find_unmatched_keys,
    add_sparse_membership_flags,
    split_by_key_match,
    stack,
)
from starwright.operators.quality import (
    METRICS_SCHEMA,
    VALIDITY,
    AllowedValuesRule,
    QualityRules,
    build_scorecard,
)
from starwright.session import map_concurrently, run_concurrently
from starwright.sources.buckets import bucket_count_for
from starwright.sources.parquet import ZSTD_OPTIONS
from starwright.sources.snapshots import Draft, Layout, VersionedTables
from starwright.sources.workspace import materialize, scratch_scope

KEY_COUNTS = "key_counts"
ALLOWED_VALUES = "allowed_values"
OPEN_REFERENCES = "open_references"
HISTORY = "scorecards"

_CHECK_RESULT_COLUMNS = ("failed", "keys", "probes")
_LAYOUTS = {
    KEY_COUNTS: Layout("key string, failed string, weight bigint", bucket_by="key"),
    ALLOWED_VALUES: Layout("probe string", bucket_by="probe"),
    OPEN_REFERENCES: Layout("failed string, probes array<string>, weight bigint"),
    HISTORY: Layout(
        f"delivery int, delivery_name string, {METRICS_SCHEMA}, score double, issues long, status string, details string"
    ),
}


@dataclass(frozen=True)
class UpsertSpec:
    """Upsert settings for a table: keep only the latest version of each ``key``, ranked by the typed ``order`` columns.

    A row whose ``order`` columns are all null is unversioned, and counts only while its key has no versioned row.
    """

    key: Sequence[str]
    order: Mapping[str, str]


def _serialize_columns(columns: Sequence[str]) -> Column:
    return to_json(array(*(col(column).cast("string") for column in columns)))


def _extract_counter_ids(text: Column) -> Column:
    """Extract the comma-separated counter ids that prefix a key or probe."""
    return substring_index(text, "|", 1)


def _consolidate_weights(weighted: DataFrame) -> DataFrame:
    """Sum ``weight`` over otherwise identical rows, and drop the rows that net to zero."""
    columns = [column for column in weighted.columns if column != "weight"]
    return (
        weighted.groupBy(*columns)
        .agg(F.sum("weight").alias("weight"))
        .filter(col("weight") != 0)
    )


def _count(findings: DataFrame) -> dict[int, int]:
    """Sum ``weight`` per counter id listed in a row's ``found`` but not already in its ``failed``."""
    new_ids = array_except(split("found", ","), split("failed", ",")).cast("array<int>")
    return dict(
        findings.select(explode(new_ids).alias("counter"), "weight")
        .groupBy("counter")
        .sum("weight")
        .collect()
    )


class _CounterRegistry:
    """Assigns ids to the quality counters of a set of tables, and builds the expressions that reference them."""

    def __init__(
        self, columns: Mapping[str, Sequence[str]], rules: Mapping[str, QualityRules]
    ) -> None:
        self._rules = rules
        self._own = {
            table: rules[table].row_failures(columns[table]) for table in rules
        }
        self._unique = {
            table: list(rules[table].unique_checks(columns[table])) for table in rules
        }
        self.checks = {
            (table, dimension): list(row_checks)
            for table in rules
            for dimension, row_checks in self._own[table].items()
        }
        for table, checks in self._unique.items():
            if len({(dimension, key) for dimension, _, key in checks}) > len(
                {check[0] for check in checks}
            ):
                raise ValueError(
                    f"{table}: a running assessment supports one unique key per dimension"
                )
            for dimension, name, _ in checks:
                self.checks[table, dimension].append(name)
        check_counters = [
            (*dimension, name)
            for dimension, names in self.checks.items()
            for name in names
        ]
        self.counters = [*((table,) for table in rules), *self.checks, *check_counters]
        self.max_probes = max(len(list(self._probes(table))) for table in rules)

    def _label(self, table: str, dimension: str, name: str) -> str:
        return f"{self.counters.index((table, dimension))},{self.counters.index((table, dimension, name))}"

    def _probes(self, table: str) -> Iterator[tuple[Column, str, AllowedValuesRule]]:
        """Yield ``(prefix, column, rule)`` for each reference check. The prefix namespaces the rule's values."""
        for index, (column, rule) in enumerate(self._rules[table].reference_checks()):
            yield lit(f"{self._label(table, VALIDITY, column)}|{index}|"), column, rule

    def mark(self, table: str) -> list[Column]:
        """Build the expressions for a row's :data:`_CHECK_RESULT_COLUMNS` and its ``weight``."""
        failures = {str(self.counters.index((table,))): lit(True)}
        labels_by_key = defaultdict(list)
        for dimension, row_checks in self._own[table].items():
            failures |= {
                self._label(table, dimension, name): condition
                for name, condition in row_checks.items()
            }
        for dimension, name, key in self._unique[table]:
            labels_by_key[key].append(self._label(table, dimension, name))
        keys = [
            concat(lit(",".join(labels) + "|"), _serialize_columns(key))
            for key, labels in labels_by_key.items()
        ]
        probes = [
            concat(prefix, rule.probe(column).cast("string"))
            for prefix, column, rule in self._probes(table)
        ]
        values = (
            all_matching_labels(failures),
            *(array(*exprs).cast("array<string>") for exprs in (keys, probes)),
        )
        return [
            *(value.alias(name) for name, value in zip(_CHECK_RESULT_COLUMNS, values)),
            lit(1).cast("long").alias("weight"),
        ]

    def offered_values(self) -> Iterator[DataFrame]:
        """Yield the allowed values of each reference rule, encoded as probes."""
        for table in self._rules:
            for prefix, _, rule in self._probes(table):
                yield rule.allowed.select(
                    concat(prefix, rule.allowed[0].cast("string")).alias("probe")
                ).dropna()

    def tallies(self, counts: Sequence[int]) -> Iterator[tuple]:
        """Convert the counter values to rows matching ``METRICS_SCHEMA``."""
        totals = dict(zip(self.counters, counts, strict=True))
        for (table, dimension), names in self.checks.items():
            checks = [
                {"name": name, "failures": totals[table, dimension, name]}
                for name in names
            ]
            yield table, totals[(table,)], dimension, totals[table, dimension], checks


def _upsert_rows(draft: Draft, state_table: str, incoming: DataFrame) -> DataFrame:
    """Upsert ``(identity, version, *_CHECK_RESULT_COLUMNS, weight)`` rows, storing and returning the weighted changes."""
    existing = materialize(
        _consolidate_weights(draft.matching(state_table, incoming)), "earlier-marks"
    )
    candidates = existing.unionByName(incoming)
    latest = (
        candidates.dropna(subset="version")
        .groupBy("identity")
        .agg(F.max(struct("version", *_CHECK_RESULT_COLUMNS)).alias("mark"))
    )
    latest = materialize(latest, "latest-marks", **ZSTD_OPTIONS)
    _, unversioned = split_by_key_match(candidates, latest, ["identity"])
    current = unversioned.union(latest.select("identity", "mark.*", lit(1)))
    return draft.append(
        state_table,
        _consolidate_weights(
            current.unionByName(existing.withColumn("weight", -col("weight")))
        ),
    )


def _update_key_counts(draft: Draft, marks: DataFrame) -> dict[int, int]:
    """Update the key counts, and return counter deltas for old and new rows that become or stop being duplicates."""
    changes = draft.append(
        KEY_COUNTS,
        _consolidate_weights(
            marks.select(explode("keys").alias("key"), "failed", "weight")
        ),
    )
    stored = (
        draft.store.snapshot()
        .matching(KEY_COUNTS, changes)
        .withColumn("before", col("weight"))
    )
    sums = (zeroifnull(F.sum(column)).alias(column) for column in ("before", "weight"))
    # This leaves one row per key and set of failed counters, regardless of how many source rows share the key.
    totals = (
        stored.unionByName(changes, allowMissingColumns=True)
        .groupBy("key", "failed")
        .agg(*sums)
    )

    def weight_if_duplicate(column: str) -> Column:
        return when(
            F.sum(column).over(Window.partitionBy("key")) > 1, col(column)
        ).otherwise(0)

    findings = {
        "found": _extract_counter_ids(col("key")),
        "weight": weight_if_duplicate("weight") - weight_if_duplicate("before"),
    }
    return _count(totals.withColumns(findings))


def _update_references(
    draft: Draft, marks: DataFrame, checklist: _CounterRegistry
) -> dict[int, int]:
    """Store the new parent values, and return counter deltas: newly orphaned rows minus newly resolved rows."""
    previous_orphans = draft.read(OPEN_REFERENCES)
    incoming = stack([draft.read(ALLOWED_VALUES, []), *checklist.offered_values()])
    incoming, probe = materialize(
        incoming.distinct(), "offered-values", **ZSTD_OPTIONS
    ), explode("probes").alias("probe")
    existing = materialize(
        draft.matching(ALLOWED_VALUES, marks.select(probe).union(incoming)),
        "known-values",
    )
    pending = previous_orphans.unionByName(marks.select(*previous_orphans.columns))
    missing, _ = run_concurrently(
        draft.store.spark,
        lambda: materialize(
            find_unmatched_keys(
                pending.select(probe).dropna(), existing.union(incoming), ["probe"]
            ),
            "missing",
        ),
        lambda: draft.append(
            ALLOWED_VALUES, split_by_key_match(incoming, existing, ["probe"])[1]
        ),
    )
    probes_by_flag = {
        f"lacks_{index}": get("probes", index) for index in range(checklist.max_probes)
    }
    pending = add_sparse_membership_flags(
        pending, {flag: ([value], missing) for flag, value in probes_by_flag.items()}
    )
    unresolved = array_compact(
        array(*(when(col(flag), value) for flag, value in probes_by_flag.items()))
    )
    pending = pending.filter(any_of(map(col, probes_by_flag))).withColumn(
        "probes", unresolved.cast("array<string>")
    )
    current_orphans = draft.replace(
        OPEN_REFERENCES, _consolidate_weights(pending.select(*previous_orphans.columns))
    )
    changes = current_orphans.union(
        previous_orphans.withColumn("weight", -col("weight"))
    )
    return _count(
        changes.withColumn(
            "found", array_join(transform("probes", _extract_counter_ids), ",")
        )
    )


class IncrementalAssessment:
    """A quality assessment persisted in ``folder``. Tables in ``upsert_specs`` are upserted; the rest are append-only."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        upsert_specs: Mapping[str, UpsertSpec] | None = None,
    ) -> None:
        self._replacements = upsert_specs or {}
        layouts = dict(_LAYOUTS)
        for table, spec in self._replacements.items():
            version_fields = ", ".join(map(" ".join, spec.order.items()))
            schema = f"""identity string, version struct<{version_fields}>,
                failed string, keys array<string>, probes array<string>, weight bigint"""
            layouts[f"{table}_versions"] = Layout(schema, bucket_by="identity")
        self.store = VersionedTables(spark, folder, layouts)

    def history(self) -> DataFrame:
        """Return the scorecards after every ``delivery``, with the ``issue_change`` since the previous one."""
        previous_issues = lag("issues").over(
            Window.partitionBy("table_name", "dimension").orderBy("delivery")
        )
        return (
            self.store.snapshot()
            .read(HISTORY)
            .withColumn("issue_change", col("issues") - previous_issues)
        )

    def apply(
        self, name: str, dfs: Mapping[str, DataFrame], rules: Mapping[str, QualityRules]
    ) -> DataFrame:
        """Apply a delivery, and return the scorecards that ``QualityAssessment`` would compute for the full tables.

        ``dfs`` needs a DataFrame for every table, empty if it has no new rows. ``rules`` must be the same on every call,
        except that an ``AllowedValuesRule`` lists only this delivery's values. The new state and scorecards are committed
        atomically, and reapplying a delivery with the same ``name`` is a no-op.
        """
        with scratch_scope(self.store.spark):
            snapshot = self.store.apply_once(name, partial(self._take_in, dfs, rules))
        return snapshot.read(HISTORY).filter(
            col("delivery") == snapshot.manifest.version
        )

    def _marks(
        self, draft: Draft, checklist: _CounterRegistry, table: str, df: DataFrame
    ) -> DataFrame:
        df = nan_as_null(df)
        check_exprs = checklist.mark(table)
        if table not in self._replacements:
            return materialize(df.select(*check_exprs), "marks", **ZSTD_OPTIONS)
        key = self._replacements[table].key
        order = self._replacements[table].order
        version = when(any_of(map(isnotnull, order)), struct(*order)).alias("version")
        incoming = materialize(
            df.select(_serialize_columns(key).alias("identity"), version, *check_exprs),
            "marks",
            **ZSTD_OPTIONS,
        )
        return _upsert_rows(draft, f"{table}_versions", incoming).select(
            *_CHECK_RESULT_COLUMNS, "weight"
        )

    def _take_in(
        self,
        dfs: Mapping[str, DataFrame],
        rules: Mapping[str, QualityRules],
        draft: Draft,
    ) -> None:
        spark, manifest = self.store.spark, draft.manifest
        version_columns = {
            table: spec.order for table, spec in self._replacements.items()
        }
        registry = _CounterRegistry(
            {
                table: dfs[table].drop(*version_columns.get(table, ())).columns
                for table in rules
            },
            rules,
        )
        counter_names = ["/".join(counter) for counter in registry.counters]
        saved_counts = manifest.notes.get("counters", dict.fromkeys(counter_names, 0))
        if list(saved_counts) != counter_names:
            raise ValueError("The checks differ from those of the saved assessment")
        if not manifest.tables:
            manifest.buckets = max(map(bucket_count_for, dfs.values()))

        check_results = stack(
            map_concurrently(
                spark,
                lambda table: self._marks(draft, registry, table, dfs[table]),
                rules,
            )
        )
        counts = Counter(dict(enumerate(saved_counts.values())))
        for deltas in run_concurrently(
            spark,
            partial(
                _count,
                check_results.select(
                    lit("").alias("failed"), col("failed").alias("found"), "weight"
                ),
            ),
            partial(_update_key_counts, draft, check_results),
            partial(_update_references, draft, check_results, registry),
        ):
            counts.update(deltas)
        manifest.notes["counters"] = {
            name: counts[counter_id] for counter_id, name in enumerate(counter_names)
        }

        scorecards = build_scorecard(
            create_literal_df(
                spark, registry.tallies(list(counts.values())), METRICS_SCHEMA
            )
        )
        delivery_columns = {
            "delivery": lit(manifest.version),
            "delivery_name": lit(manifest.action),
        }
        draft.append(HISTORY, scorecards.withColumns(delivery_columns))
        for table in manifest.tables:
            draft.limit_segments(
                table,
                None if table in (ALLOWED_VALUES, HISTORY) else _consolidate_weights,
            )
