"""Read and write scorecards, stored as one CSV file per table."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from starwright.session import map_concurrently
from starwright.sources import files
from starwright.sources.csv_files import read_text_columns, cast_to_schema, write_report

logger = logging.getLogger(__name__)

SCORECARD_SCHEMA = "table_name string, dimension string, score double, issues bigint, status string, details string"


def write_scorecards(scorecards_df: DataFrame, directory: str) -> None:
    """Overwrite ``directory`` with one ``table_name=<table>`` partition per table, each holding one CSV file."""
    output_df = scorecards_df.select(*StructType.fromDDL(SCORECARD_SCHEMA).names)
    write_report(output_df, directory, "dimension", split_by="table_name")


def read_scorecards(
    spark: SparkSession, directory: str, tables: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Return the saved scorecards of ``tables``, tagged by table name, and the reason for each skipped table.

    A scorecard is skipped with a warning if it is missing or lacks a ``dimension`` or ``score`` column.
    """
    schema = StructType.fromDDL(SCORECARD_SCHEMA)
    combined_df = spark.range(0).select(
        *(lit(None).cast("string").alias(name) for name in schema.names)
    )
    skip_reasons = {}
    scorecard_dfs = map_concurrently(
        spark,
        lambda table: _try_read_scorecard(spark, f"{directory}/table_name={table}"),
        tables,
    )
    for table, scorecard_df in zip(tables, scorecard_dfs):
        if scorecard_df is None:
            skip_reasons[table] = "no scorecard file"
        elif not {"dimension", "score"} <= set(scorecard_df.columns):
            skip_reasons[table] = "no dimension and score columns"
        else:
            combined_df = combined_df.unionByName(
                scorecard_df.withColumn("table_name", lit(table)),
                allowMissingColumns=True,
            )
    for table, reason in skip_reasons.items():
        logger.warning(
            "Skipped the scorecard of %s in %s: %s", table, directory, reason
        )
    return cast_to_schema(combined_df, schema), skip_reasons


def _try_read_scorecard(spark: SparkSession, path: str) -> DataFrame | None:
    if not files.exists(spark, path):
        return None
    try:
        return read_text_columns(spark, path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise
