"""Helpers for counting shuffled rows with automatic broadcast joins disabled."""

from __future__ import annotations

from collections.abc import Callable
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

from starwright.sources import workspace
from starwright.sources.parquet import create_table
from tests.support import settings

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def _count_shuffled_rows(plan, column: str) -> int:
    shuffles_column = (
        plan.nodeName() == "Exchange" and f"{column}#" in plan.output().toString()
    )
    row_count = (
        plan.metrics().apply("shuffleRecordsWritten").value() if shuffles_column else 0
    )
    return row_count + sum(
        _count_shuffled_rows(plan.children().apply(n), column)
        for n in range(plan.children().size())
    )


def run_and_count_shuffled_rows(
    spark: SparkSession, column: str, build_df: Callable[[], DataFrame]
) -> tuple[DataFrame, int]:
    """Return the result of ``build_df`` and the number of shuffled rows with ``column``, scratch tables included."""
    counts = []

    def create_table_spy(df: DataFrame, path: str, **options: str) -> DataFrame:
        checkpointed_df = df.localCheckpoint()
        counts.append(
            _count_shuffled_rows(df._jdf.queryExecution().executedPlan(), column)
        )
        return create_table(checkpointed_df, path, **options)

    with settings(spark, NO_BROADCAST_CONF), patch.object(
        workspace, "create_table", create_table_spy
    ):
        return workspace.materialize(build_df(), "result"), sum(counts)
