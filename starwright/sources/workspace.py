"""Scratch space for intermediate tables, in the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starwright.session import is_local
from starwright.sources import files
from starwright.sources.parquet import create_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Environment variable with the fallback directory for local sessions without that setting. Ignored on a cluster.
LOCAL_FOLDER_VARIABLE = "STARWRIGHT_LOCAL_SCRATCH"

# Unique per process to avoid collisions between applications that share the directory.
_RUN_FOLDER = f"starwright-{uuid.uuid4().hex}"

_scoped_tables: ContextVar[list[str] | None] = ContextVar("scoped_tables", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    base_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
            )
        base_dir = os.environ.get(LOCAL_FOLDER_VARIABLE) or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    return f"{base_dir.rstrip('/')}/{_RUN_FOLDER}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique scratch path."""
    return f"{_get_scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def _store(
    scope: list[str] | None, frame: DataFrame, label: str, **options: str
) -> DataFrame:
    path = new_scratch_path(frame.sparkSession, label)
    if scope is not None:
        scope.append(path)
    table = create_table(frame, path, **options)
    if scope is None:
        file_system, hadoop_path = files.locate(frame.sparkSession, path)
        file_system.deleteOnExit(hadoop_path)
    return table


def _delete_scratch_path(spark: SparkSession, own_path: str) -> None:
    file_system, hadoop_path = files.locate(spark, own_path)
    file_system.delete(hadoop_path, True)


def materialize(frame: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``frame`` to a scratch table with the given Parquet ``options`` and return that table.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, it also lets downstream
    plans prune columns and choose a join strategy based on the table's actual size.
    The table is deleted when the enclosing :func:`scratch_scope` exits, or on application exit if there is none.
    """
    return _store(_scoped_tables.get(), frame, label, **options)


def materialize_and_measure(
    frame: DataFrame,
    label: str,
    options: Mapping[str, str] | None = None,
    **aggregates: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and also return global ``aggregates`` computed in the same pass."""
    observation = Observation()
    observed_df = frame.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return materialize(observed_df, label, **(options or {})), observation.get


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """On exit, delete the tables that :func:`materialize` created inside the block.

    Yields a variant of :func:`materialize` for results that must outlive the block.
    """
    parent_scope = _scoped_tables.get()
    table_paths = []
    token = _scoped_tables.set(table_paths)
    try:
        yield partial(_store, parent_scope)
    finally:
        _scoped_tables.reset(token)
        for path in table_paths:
            _delete_scratch_path(spark, path)


def discard_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory. DataFrames backed by it become unreadable."""
    _delete_scratch_path(spark, _get_scratch_root(spark))
