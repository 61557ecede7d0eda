"""Tests that cascading deletes on large tables do not shuffle the retained rows."""

from starwright.plans import marketplace as m
from starwright.plans.cascade import cascade_to_orders_and_items
from tests.plans.regular_sales import ORDER_COUNT, build_regular_tables
from tests.shuffles import run_and_count_shuffled_rows
from tests.support import assert_same_rows


def test_cascade_shuffles_only_items_of_deleted_parents(spark):
    tables = {
        name: m.start_audit_trail(df, name)
        for name, df in build_regular_tables(spark).items()
    }
    items, shuffled_count = run_and_count_shuffled_rows(
        spark, "price", lambda: cascade_to_orders_and_items(tables)[0][m.ITEM].rows
    )
    assert_same_rows(
        items.select("order_id"),
        [(str(order),) for order in range(ORDER_COUNT) if order != 2],
    )
    assert 0 < shuffled_count < ORDER_COUNT / 10
