"""Audited deletes along foreign keys. Keys are matched exactly and never collected to the driver."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull

from starwright.operators.audit import AuditedTable
from starwright.operators.constraints import ForeignKey
from starwright.operators.joins import find_unmatched_keys, lookup
from starwright.session import map_concurrently
from starwright.sources.workspace import materialize

Tables = Mapping[str, AuditedTable]


def cascade_delete_reason(parent: str) -> str:
    """Return the audit reason for a row deleted together with its parent."""
    return f"its {parent} was deleted"


def lacks(related_table: str) -> str:
    """Return the audit reason for a row deleted because it has no match in ``related_table``."""
    return f"has no {related_table}"


def delete_descendants(
    tables: Tables, step: str, deleted_df: DataFrame, path: Sequence[ForeignKey]
) -> Tables:
    """Cascade the deletion of ``deleted_df`` to its descendants along a chain of foreign keys.

    A child is deleted if any parent row with its key is deleted, even if another parent row with that key remains.
    """
    result = dict(tables)
    for fk in path:
        keys_df = materialize(fk.parent_keys(deleted_df).distinct(), "deleted-keys")
        deleted_df = lookup(result[fk.child].rows, keys_df, [fk.column], "left_semi")
        result[fk.child] = result[fk.child].remove_keys(
            step, keys_df, cascade_delete_reason(fk.parent)
        )
    return result


def delete_cascading(
    tables: Tables,
    step: str,
    condition: Column,
    reason: str,
    path: Sequence[ForeignKey],
) -> Tables:
    """Delete the rows of the root table of ``path`` that match ``condition``, with all their descendants."""
    root = tables[path[0].parent]
    without_descendants = delete_descendants(
        tables, step, root.rows.filter(condition), path
    )
    return {
        **without_descendants,
        path[0].parent: root.remove_where(step, condition, reason),
    }


def delete_by_parent_keys(
    tables: Tables,
    step: str,
    invalid_parents_df: DataFrame,
    reason: str,
    foreign_key: ForeignKey,
) -> Tables:
    """Delete every parent and child row whose key appears in ``invalid_parents_df``."""
    keys_df = materialize(
        foreign_key.parent_keys(invalid_parents_df).distinct(), "deleted-keys"
    )
    return {
        **tables,
        foreign_key.parent: tables[foreign_key.parent].remove_keys(
            step, keys_df.toDF(foreign_key.parent_column), reason
        ),
        foreign_key.child: tables[foreign_key.child].remove_keys(
            step, keys_df, cascade_delete_reason(foreign_key.parent)
        ),
    }


class _ReferentialConstraint(NamedTuple):
    """Requires every row of ``table`` to have an active row with the same key in the ``partner`` table."""

    table: str
    column: str
    partner: str
    partner_column: str

    @classmethod
    def of_child(cls, foreign_key: ForeignKey) -> _ReferentialConstraint:
        return cls(
            foreign_key.child,
            foreign_key.column,
            foreign_key.parent,
            foreign_key.parent_column,
        )

    def mirrored(self) -> _ReferentialConstraint:
        return _ReferentialConstraint(
            self.partner, self.partner_column, self.table, self.column
        )

    def unmet_keys(self, df: DataFrame, tables: Tables) -> DataFrame:
        referenced_keys_df = tables[self.partner].rows.select(
            col(self.partner_column).alias(self.column)
        )
        return materialize(
            find_unmatched_keys(df, referenced_keys_df, [self.column]), "deleted-keys"
        )

    def remove(self, tables: Tables, step: str, keys_df: DataFrame) -> Tables:
        reason = lacks(self.partner)
        table = (
            tables[self.table]
            .remove_where(step, isnull(self.column), reason)
            .remove_keys(step, keys_df, reason)
        )
        return {**tables, self.table: table}

    def enforce(self, tables: Tables, step: str) -> Tables:
        # Including the keys of already deleted rows is harmless and avoids the joins needed to exclude them.
        return self.remove(
            tables, step, self.unmet_keys(tables[self.table].all_rows, tables)
        )


def delete_orphan_rows(tables: Tables, step: str, foreign_key: ForeignKey) -> Tables:
    """Delete the child rows that have no active parent row, including those that never had one."""
    return _ReferentialConstraint.of_child(foreign_key).enforce(tables, step)


def delete_childless_parents(
    tables: Tables, step: str, foreign_key: ForeignKey
) -> Tables:
    """Delete the parent rows that have no active child row, including those that never had one."""
    return _ReferentialConstraint.of_child(foreign_key).mirrored().enforce(tables, step)


def enforce_referential_integrity(
    tables: Tables,
    step: str,
    foreign_keys: Sequence[ForeignKey],
    need_children: Sequence[ForeignKey] = (),
) -> Tables:
    """Delete only the rows necessary for every child to have its parents and selected parents to have children.

    ``need_children`` lists the foreign keys whose childless parents are deleted. A null foreign key counts as an
    orphan. A constraint is rechecked only after rows are deleted from the table it references, so foreign keys
    in topological order (parents first) take one pass.
    """
    constraints = [
        *map(_ReferentialConstraint.of_child, foreign_keys),
        *(_ReferentialConstraint.of_child(fk).mirrored() for fk in need_children),
    ]
    pending = list(constraints)
    while pending:
        ready = [
            constraint
            for i, constraint in enumerate(pending)
            if all(prior.table != constraint.partner for prior in pending[:i])
        ]
        pending = [constraint for constraint in pending if constraint not in ready]
        for constraint, unmatched_keys_df in _find_constraint_violations(
            tables, ready
        ).items():
            tables = constraint.remove(tables, step, unmatched_keys_df)
            # The deleted rows matched nothing in the other table, so the reverse constraint needs no recheck.
            excluded = [*pending, constraint.mirrored()]
            pending += [
                other
                for other in constraints
                if other.partner == constraint.table and other not in excluded
            ]
    return tables


def _find_constraint_violations(
    tables: Tables, constraints: Sequence[_ReferentialConstraint]
) -> dict[_ReferentialConstraint, DataFrame]:
    """Check constraints concurrently and return the unmatched keys for each one that active rows violate."""

    def find_violating_keys(constraint: _ReferentialConstraint) -> DataFrame | None:
        keys_df = constraint.unmet_keys(tables[constraint.table].rows, tables)
        return None if keys_df.isEmpty() else keys_df

    results = map_concurrently(
        tables[constraints[0].table].rows.sparkSession, find_violating_keys, constraints
    )
    return {
        constraint: keys_df
        for constraint, keys_df in zip(constraints, results)
        if keys_df is not None
    }


def preview_cascade_delete(
    tables: Mapping[str, DataFrame], root_df: DataFrame, path: Sequence[ForeignKey]
) -> list[DataFrame]:
    """Return the rows that :func:`delete_descendants` would delete at each level of ``path`` (a dry run)."""
    levels = [root_df]
    for fk in path:
        levels.append(
            lookup(
                tables[fk.child],
                fk.parent_keys(levels[-1]).distinct(),
                [fk.column],
                "left_semi",
            )
        )
    return levels[1:]
