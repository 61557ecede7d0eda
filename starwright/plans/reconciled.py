"""The reconciled layer: the six tables cast to their schemas, with key and length constraints enforced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starwright.operators.constraints import (
    LOADED,
    validate_rows,
    cast_to_schema,
    count_violations,
    failed_casts,
)
from starwright.operators.joins import stack
from starwright.plans import marketplace as m
from starwright.session import map_concurrently, run_concurrently
from starwright.sources.csv_files import write_report
from starwright.sources.parquet import ZSTD_OPTIONS, write_table
from starwright.sources.workspace import materialize, new_scratch_path

# Tables in dependency order: each group's foreign keys reference only earlier groups.
LOAD_ORDER = ((m.CUSTOMER, m.SELLER, m.CATEGORY), (m.PRODUCT, m.ORDER), (m.ITEM,))


def constraint_violations(spark: SparkSession, source: str) -> DataFrame:
    """Count the violations of each constraint in the reconciled schema, without loading any tables."""
    typed_dfs = {
        table: cast_to_schema(df, m.RECONCILED_SCHEMAS[table])
        for table, df in m.read_tables(spark, source).items()
    }
    return count_violations(typed_dfs, m.RECONCILED_SCHEMAS.values())


def reconciled_failed_casts(spark: SparkSession, source: str) -> DataFrame:
    """Count, for each column cast during the load, the values that would be lost to a failed cast."""
    tables = m.read_tables(spark, source, [m.ORDER, m.ITEM])
    return stack(
        failed_casts(df, m.RECONCILED_SCHEMAS[table]) for table, df in tables.items()
    )


def load_reconciled_layer(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the rows that satisfy every constraint, quarantine the rest, and return row counts per outcome.

    Writes ``tables/<table>``, ``quarantine/<table>`` and ``failed_casts``. Each quarantined row includes its
    ``outcome`` and the number of identical rows it represents in ``copies``.
    """
    output = output or new_scratch_path(spark, "reconciled")
    loaded_dfs: dict[str, DataFrame] = {}

    def load_table(table: str) -> DataFrame:
        validated_df = materialize(
            validate_rows(
                m.read_table(spark, source, table),
                m.RECONCILED_SCHEMAS[table],
                loaded_dfs,
            ),
            table,
            **ZSTD_OPTIONS,
        )
        is_valid = col("outcome") == LOADED
        loaded_dfs[table], _ = run_concurrently(
            spark,
            lambda: write_table(
                validated_df.filter(is_valid).drop("outcome", "copies"),
                f"{output}/tables/{table}",
            ),
            lambda: write_table(
                validated_df.filter(~is_valid), f"{output}/quarantine/{table}"
            ),
        )
        return m.prepend_table_name(validated_df.select("outcome", "copies"), table)

    outcomes_df = stack(
        df for group in LOAD_ORDER for df in map_concurrently(spark, load_table, group)
    )
    write_report(reconciled_failed_casts(spark, source), f"{output}/failed_casts")
    return outcomes_df.groupBy("table_name", "outcome").agg(
        F.sum("copies").alias("row_count")
    )
