"""Cascading deletes of orders and items for the cleaning job, resolved together.

Running the delete steps sequentially would join orders and items five times. This module combines the two tables
only twice: one aggregation finds the step at which each order loses its last item, and another finds the deletion
status of each item's order. Every row is still attributed to the first step that deletes it, with that step's reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count_if,
    greatest,
    isnull,
    some,
)

from starwright.functions.logic import is_true
from starwright.functions.times import normalize_time, parse_time
from starwright.operators.audit import AuditedTable
from starwright.operators.constraints import ForeignKey
from starwright.operators.deletion import Tables, lacks, cascade_delete_reason
from starwright.operators.joins import sparse_lookup, stack
from starwright.plans import cleaning_steps as steps
from starwright.plans import marketplace as m
from starwright.sources.workspace import materialize, materialize_and_measure

# Steps that delete from a parent table. Child rows of a deleted parent get a flag column named after the step.
_CASCADE_STEPS_BY_FOREIGN_KEY = {
    m.ITEM_PRODUCT_FK: (steps.PROMOTE_OR_DROP, steps.UNCATEGORIZED_PRODUCTS),
    m.ITEM_SELLER_FK: (steps.BLOCKED_SELLERS,),
    m.ORDER_CUSTOMER_FK: (steps.INVALID_CUSTOMERS,),
}


def _find_deleted_parents(tables: Tables) -> tuple[DataFrame, bool]:
    """Return ``(id, steps)`` for every deleted product, seller and customer, and whether any seller was deleted.

    Each step deletes from only one of the three tables, so id collisions across tables are harmless.
    """
    deleted_keys = stack(
        tables[fk.parent]
        .removed()
        .select(col(fk.parent_column).alias("id"), "removed_in")
        for fk in _CASCADE_STEPS_BY_FOREIGN_KEY
    )
    steps_by_id = deleted_keys.groupBy("id").agg(
        collect_set("removed_in").alias("steps")
    )
    deleted_seller_count = count_if(array_contains("steps", steps.BLOCKED_SELLERS))
    materialized_df, metrics = materialize_and_measure(
        steps_by_id, "deleted-keys", sellers=deleted_seller_count
    )
    return materialized_df, bool(metrics["sellers"])


def _propagate_deletion_flags(
    table: AuditedTable, deleted_parents: DataFrame, *foreign_keys: ForeignKey
) -> AuditedTable:
    step_columns = {fk: f"{fk.column}_steps" for fk in foreign_keys}
    lookups = [
        (deleted_parents.toDF(fk.column, name), [fk.column])
        for fk, name in step_columns.items()
    ]
    flags = {
        step: array_contains(name, step)
        for fk, name in step_columns.items()
        for step in _CASCADE_STEPS_BY_FOREIGN_KEY[fk]
    }
    return (
        table.transform(lambda df: sparse_lookup(df, *lookups))
        .with_columns(flags)
        .drop(*step_columns.values())
    )


def _flag(name: str) -> Column:
    return is_true(col(name))


def _compute_order_deletion_flags(
    orders: DataFrame, items: DataFrame
) -> tuple[DataFrame, bool]:
    """Flag the order ids that lose all their items or were shipped before purchase.

    Also returns whether the first step, which drops products in singleton categories, deletes any item.
    """
    in_singleton_category = _flag(steps.PROMOTE_OR_DROP)
    has_invalid_customer = _flag(steps.INVALID_CUSTOMERS)
    passes_seller_step = ~in_singleton_category & ~_flag(steps.BLOCKED_SELLERS)
    carrier_time, purchase_time = (
        parse_time(normalize_time(col(time_col)))
        for time_col in (m.CARRIER_TIME, m.PURCHASE_TIME)
    )
    item_flags = {
        "one_off_item": in_singleton_category,
        "listed_item": ~in_singleton_category,
        "unblocked_item": passes_seller_step,
        "lasting_item": passes_seller_step & ~_flag(steps.UNCATEGORIZED_PRODUCTS),
    }
    order_flags = {
        "homeless": has_invalid_customer,
        "shipped_early": ~has_invalid_customer & (carrier_time < purchase_time),
    }
    combined_df = items.withColumns(item_flags).unionByName(
        orders.withColumns(order_flags), allowMissingColumns=True
    )
    flags_by_order = combined_df.groupBy("order_id").agg(
        *(is_true(some(name)).alias(name) for name in item_flags | order_flags)
    )
    # Items with a null order id match no order. If any row of an order has an invalid customer ("homeless"),
    # all items of that order are deleted.
    has_null_order_id = isnull("order_id")
    deletion_flags = {
        "no_listed_item": has_null_order_id | ~col("listed_item"),
        "no_unblocked_item": has_null_order_id
        | col("homeless")
        | ~col("unblocked_item"),
        "no_lasting_item": has_null_order_id | col("homeless") | ~col("lasting_item"),
        "shipped_early": col("shipped_early"),
        "one_off_item": col("one_off_item"),
    }
    flagged_orders = (
        flags_by_order.withColumns(deletion_flags)
        .select("order_id", *deletion_flags)
        .filter(greatest(*deletion_flags))
    )
    materialized_df, metrics = materialize_and_measure(
        flagged_orders, "order-outlook", one_offs=count_if("one_off_item")
    )
    return materialized_df.drop("one_off_item"), bool(metrics["one_offs"])


def _delete_orders(
    orders: AuditedTable,
    deletion_flags: DataFrame,
    has_singleton_items: bool,
    has_deleted_sellers: bool,
) -> AuditedTable:
    """Apply the order deletions up to and including the shipped-before-purchase step.

    Returns the materialized orders with parsed timestamps and the ``no_lasting_item`` flag.
    """

    def has_no_items(flag_column: str) -> Column:
        return isnull("order_id") | _flag(flag_column)

    orders = (
        orders.transform(lambda df: sparse_lookup(df, (deletion_flags, ["order_id"])))
        .remove_where(
            steps.PROMOTE_OR_DROP,
            has_no_items("no_listed_item") & has_singleton_items,
            lacks(m.ITEM),
        )
        .remove_where(
            steps.INVALID_CUSTOMERS,
            col(steps.INVALID_CUSTOMERS),
            cascade_delete_reason(m.CUSTOMER),
        )
        .remove_where(
            steps.BLOCKED_SELLERS,
            has_no_items("no_unblocked_item") & has_deleted_sellers,
            lacks(m.ITEM),
        )
    )
    return (
        steps.parse_order_times(steps.normalize_order_dates({m.ORDER: orders}))[m.ORDER]
        .remove_where(
            steps.SHIPPED_BEFORE_PURCHASE,
            col("shipped_early"),
            steps.SHIPPED_EARLY_REASON,
        )
        .drop(
            steps.INVALID_CUSTOMERS,
            "no_listed_item",
            "no_unblocked_item",
            "shipped_early",
        )
        .materialized()
    )


def _flag_deleted_orders(orders: AuditedTable, items: DataFrame) -> DataFrame:
    """Flag the order ids whose items must be deleted. All order deletions must already be applied."""
    removal_step = col("removed_in")
    is_complete = isnull(removal_step) | (removal_step == steps.UNCATEGORIZED_PRODUCTS)
    status_flags = {
        "homeless_order": removal_step == steps.INVALID_CUSTOMERS,
        "early_order": removal_step == steps.SHIPPED_BEFORE_PURCHASE,
        "uncanceled_order": is_complete | (removal_step == steps.INCOMPLETE_ORDERS),
        "complete_order": is_complete,
    }
    flagged_orders = (
        orders.with_removal_causes()
        .withColumns(status_flags)
        .select("order_id", *status_flags)
    )
    flag_aggs = [is_true(some(name)).alias(name) for name in status_flags]
    flags_by_order = (
        stack([flagged_orders, items.select("order_id")], fill=True)
        .groupBy("order_id")
        .agg(*flag_aggs)
    )
    return materialize(
        flags_by_order.filter("homeless_order OR early_order OR NOT complete_order"),
        "lost-orders",
    )


def _delete_items(items: AuditedTable, deleted_orders: DataFrame) -> AuditedTable:
    """Apply all item deletions in step order."""

    def has_no_order(flag_column: str) -> Column:
        return isnull("order_id") | is_true(~col(flag_column))

    return (
        items.transform(lambda df: sparse_lookup(df, (deleted_orders, ["order_id"])))
        .remove_where(
            steps.PROMOTE_OR_DROP,
            col(steps.PROMOTE_OR_DROP),
            cascade_delete_reason(m.PRODUCT),
        )
        .remove_where(
            steps.INVALID_CUSTOMERS,
            col("homeless_order"),
            cascade_delete_reason(m.ORDER),
        )
        .remove_where(
            steps.BLOCKED_SELLERS,
            col(steps.BLOCKED_SELLERS),
            cascade_delete_reason(m.SELLER),
        )
        .remove_where(
            steps.SHIPPED_BEFORE_PURCHASE,
            col("early_order"),
            cascade_delete_reason(m.ORDER),
        )
        .remove_where(
            steps.CANCELED_ORDERS, has_no_order("uncanceled_order"), lacks(m.ORDER)
        )
        .remove_where(
            steps.INCOMPLETE_ORDERS, has_no_order("complete_order"), lacks(m.ORDER)
        )
        .remove_where(
            steps.UNCATEGORIZED_PRODUCTS,
            col(steps.UNCATEGORIZED_PRODUCTS),
            cascade_delete_reason(m.PRODUCT),
        )
        .drop(
            *deleted_orders.drop("order_id").columns,
            *_CASCADE_STEPS_BY_FOREIGN_KEY[m.ITEM_PRODUCT_FK],
            *_CASCADE_STEPS_BY_FOREIGN_KEY[m.ITEM_SELLER_FK],
        )
    )


def cascade_to_orders_and_items(tables: Tables) -> tuple[Tables, DataFrame]:
    """Apply all order and item deletions, along with the order timestamp repairs that run between them.

    Deletions from products, sellers and customers must already be applied. Returns the updated tables and a snapshot
    of the orders taken before canceled orders are deleted and missing timestamps are imputed.
    """
    deleted_parents, has_deleted_sellers = _find_deleted_parents(tables)
    orders = _propagate_deletion_flags(
        tables[m.ORDER], deleted_parents, m.ORDER_CUSTOMER_FK
    )
    items = _propagate_deletion_flags(
        tables[m.ITEM], deleted_parents, m.ITEM_PRODUCT_FK, m.ITEM_SELLER_FK
    )
    orders = _delete_orders(
        orders,
        *_compute_order_deletion_flags(orders.all_rows, items.all_rows),
        has_deleted_sellers,
    )
    orders_before_imputation = orders.rows
    orders = steps.drop_incomplete_orders(
        steps.impute_order_times({m.ORDER: steps.drop_canceled_orders(orders)})[m.ORDER]
    )
    orders = orders.remove_where(
        steps.UNCATEGORIZED_PRODUCTS, col("no_lasting_item"), lacks(m.ITEM)
    )
    orders = steps.repair_chronology({m.ORDER: orders.drop("no_lasting_item")})[
        m.ORDER
    ].materialized()
    items = _delete_items(items, _flag_deleted_orders(orders, tables[m.ITEM].all_rows))
    return {**tables, m.ORDER: orders, m.ITEM: items}, orders_before_imputation
