"""Jobs that apply a single deletion rule to the raw tables and return the deleted rows.

Each job writes the remaining rows to ``tables/<table>``, the ``audit_log``, and ``rows_removed`` per table and reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, isnull, lit

from starwright.operators.audit import ADDED, count_removals
from starwright.operators.constraints import ForeignKey
from starwright.operators.deletion import (
    Tables,
    preview_cascade_delete,
    enforce_referential_integrity,
)
from starwright.operators.joins import stack
from starwright.plans import cleaning_steps as steps
from starwright.plans import marketplace as m
from starwright.plans.cleaning import save_audit_log
from starwright.session import map_concurrently, run_concurrently
from starwright.sources.csv_files import write_report
from starwright.sources.parquet import write_table
from starwright.sources.workspace import new_scratch_path


def _save_tables_and_log(
    spark: SparkSession, tables: Tables, output: str | None
) -> Tables:
    """Write the remaining rows and the audit log, and return only the affected rows of each table."""
    output = output or new_scratch_path(spark, "deletion")

    def save_log() -> Tables:
        affected = map_concurrently(
            spark, lambda table: table.touched().materialized(), tables.values()
        )
        write_report(
            count_removals(save_audit_log(affected, output)),
            f"{output}/rows_removed",
            "table_name",
        )
        return dict(zip(tables, affected))

    def save_tables() -> None:
        map_concurrently(
            spark,
            lambda name: write_table(tables[name].rows, f"{output}/tables/{name}"),
            tables,
        )

    return run_concurrently(spark, save_log, save_tables)[0]


def _deleted_rows(tables: Tables) -> DataFrame:
    return stack(
        m.prepend_table_name(table.removed().select(*m.row_key_columns(name)), name)
        for name, table in tables.items()
    )


def category_promote_or_drop(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Add recurring unknown categories to the lookup table, and delete products whose unknown category occurs once."""
    raw_tables = m.read_audited(spark, source, [m.CATEGORY, m.PRODUCT, m.ITEM, m.ORDER])
    tables = _save_tables_and_log(
        spark, steps.promote_or_drop_categories(raw_tables), output
    )
    added_df = tables[m.CATEGORY].log().filter(col("action") == ADDED)
    promoted_df = added_df.select(
        "table_name", lit("promoted").alias("outcome"), "row_key"
    )
    return promoted_df.unionByName(
        _deleted_rows(tables).withColumn("outcome", lit("deleted")),
        allowMissingColumns=True,
    )


def delete_invalid_customers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Delete customers without a valid city, cascading to their orders and order items."""
    raw_tables = m.read_audited(spark, source, [m.CUSTOMER, m.ORDER, m.ITEM])
    return _deleted_rows(
        _save_tables_and_log(spark, steps.delete_invalid_customers(raw_tables), output)
    )


def delete_blocked_sellers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Delete sellers whose city is in ``blocked_cities``, cascading to their items and any orders left empty."""
    raw_tables = m.read_audited(spark, source, [m.SELLER, m.ITEM, m.ORDER])
    tables = steps.delete_blocked_sellers(
        raw_tables, m.read_input(spark, source, "blocked_cities")
    )
    return _deleted_rows(_save_tables_and_log(spark, tables, output))


def delete_shipped_before_purchase(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Delete orders whose carrier timestamp precedes their purchase timestamp, cascading to their items."""
    raw_tables = m.read_audited(spark, source, [m.ORDER, m.ITEM])
    return _deleted_rows(
        _save_tables_and_log(
            spark, steps.delete_shipped_before_purchase(raw_tables), output
        )
    )


def delete_canceled_orders(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Delete canceled orders, and keep only the items of the remaining orders."""
    raw_tables = m.read_audited(spark, source, [m.ORDER, m.ITEM])
    return _deleted_rows(
        _save_tables_and_log(spark, steps.delete_canceled_orders(raw_tables), output)
    )


def delete_incomplete_orders(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Delete orders with a missing value or unparseable timestamp, and keep only the items of the remaining orders."""
    raw_tables = m.read_audited(spark, source, [m.ORDER, m.ITEM])
    return _deleted_rows(
        _save_tables_and_log(spark, steps.delete_incomplete_orders(raw_tables), output)
    )


def delete_uncategorized_products(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Delete products without a category, cascading to their items and any orders left empty."""
    raw_tables = m.read_audited(spark, source, [m.PRODUCT, m.ITEM, m.ORDER])
    return _deleted_rows(
        _save_tables_and_log(
            spark, steps.delete_uncategorized_products(raw_tables), output
        )
    )


def delete_orphans(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    foreign_keys: Sequence[ForeignKey] = m.FOREIGN_KEYS,
    need_children: Sequence[ForeignKey] = (m.ITEM_ORDER_FK,),
) -> DataFrame:
    """Cascade deletes along the foreign keys until no orphaned rows or orders without items remain."""
    tables = enforce_referential_integrity(
        m.read_audited(spark, source), "delete_orphans", foreign_keys, need_children
    )
    constrained_tables = {fk.child for fk in foreign_keys} | {
        fk.parent for fk in need_children
    }
    return _deleted_rows(
        _save_tables_and_log(
            spark,
            {
                name: table
                for name, table in tables.items()
                if name in constrained_tables
            },
            output,
        )
    )


def delete_impact(spark: SparkSession, source: str) -> DataFrame:
    """Count the root IDs, items and orders that each deletion scenario would affect, as a dry run."""
    tables = m.read_tables(
        spark, source, [m.CUSTOMER, m.SELLER, m.PRODUCT, m.ORDER, m.ITEM]
    )
    blocked_sellers_df = steps.find_blocked_sellers(
        tables[m.SELLER], m.read_input(spark, source, "blocked_cities")
    )
    scenarios = {
        "invalid_customers": (
            tables[m.CUSTOMER].filter(steps.has_invalid_city()),
            [m.ORDER_CUSTOMER_FK, m.ITEM_ORDER_FK],
        ),
        "blocked_sellers": (blocked_sellers_df, [m.ITEM_SELLER_FK]),
        "uncategorized_products": (
            tables[m.PRODUCT].filter(isnull(m.CATEGORY_NAME)),
            [m.ITEM_PRODUCT_FK],
        ),
    }

    def compute_impact(
        scenario: str, root_df: DataFrame, fk_path: Sequence[ForeignKey]
    ) -> DataFrame:
        cascade_levels = preview_cascade_delete(tables, root_df, fk_path)
        return root_df.agg(
            count_distinct(fk_path[0].parent_column).alias("root_count")
        ).select(
            lit(scenario).alias("scenario"),
            "root_count",
            cascade_levels[-1].agg(count("*")).scalar().alias("item_rows"),
            cascade_levels[0]
            .agg(count_distinct("order_id"))
            .scalar()
            .alias("order_count"),
        )

    return stack(
        compute_impact(scenario, *deletion) for scenario, deletion in scenarios.items()
    )
