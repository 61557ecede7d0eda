"""Test cascading deletes and referential integrity enforcement."""

import pytest
from pyspark.sql.functions import col

from starwright.operators import deletion
from starwright.operators.constraints import ForeignKey
from tests.support import assert_same_rows

ITEM_ORDER_FK = ForeignKey("Item", "order", "Order", "id")
ITEM_PRODUCT_FK = ForeignKey("Item", "product", "Product", "id")


@pytest.fixture
def shop(audited):
    items = [("A", "x"), ("A", "y"), ("B", "x"), ("gone", "y"), (None, None)]
    return {
        "Product": audited(
            "id string, sound boolean",
            [("x", False), ("x", True), ("y", None)],
            "Product",
        ),
        "Order": audited("id string", ["A", "B", "C"], "Order"),
        "Item": audited("order string, product string", items, "Item"),
    }


def test_deleting_any_parent_row_cascades_and_childless_parents_are_removed(shop):
    tables = deletion.delete_cascading(
        shop, "step", ~col("sound"), "unsound", [ITEM_PRODUCT_FK]
    )
    tables = deletion.delete_childless_parents(tables, "step", ITEM_ORDER_FK)
    assert_same_rows(tables["Product"].rows, [("x", True), ("y", None)])
    assert_same_rows(tables["Item"].rows, [("A", "y"), ("gone", "y"), (None, None)])
    assert_same_rows(tables["Order"].rows, [("A",)])
    for name, table in tables.items():
        assert_same_rows(
            table.rows.union(table.removed().select(*table.columns)), shop[name].rows
        )


def test_delete_by_parent_keys_also_removes_valid_rows_with_same_key(shop):
    invalid_df = shop["Product"].rows.filter(~col("sound"))
    tables = deletion.delete_by_parent_keys(
        shop, "step", invalid_df, "unsound", ITEM_PRODUCT_FK
    )
    assert_same_rows(tables["Product"].rows, [("y", None)])
    assert tables["Item"].removed().count() == 2


def test_rows_with_null_or_unmatched_foreign_keys_are_orphans(shop):
    removed_df = deletion.delete_orphan_rows(shop, "step", ITEM_ORDER_FK)[
        "Item"
    ].removed()
    assert_same_rows(
        removed_df.select("order", "removed_for"),
        [("gone", "has no Order"), (None, "has no Order")],
    )


def test_cascade_preview_returns_affected_rows_without_duplicating_them(shop):
    dfs = {name: table.rows for name, table in shop.items()}
    [items_df] = deletion.preview_cascade_delete(
        dfs, dfs["Product"].filter("id = 'x'"), [ITEM_PRODUCT_FK]
    )
    assert_same_rows(items_df, [("A", "x"), ("B", "x")])


def test_referential_integrity_is_enforced_regardless_of_foreign_key_order(audited):
    tables = {
        "Top": audited("id int", [1], "Top"),
        "Middle": audited("id int, up int", [(1, 1), (2, 2), (3, 1)], "Middle"),
        "Bottom": audited("id int, up int", [(1, 1), (2, 2)], "Bottom"),
    }
    foreign_keys = [
        ForeignKey("Bottom", "up", "Middle", "id"),
        ForeignKey("Middle", "up", "Top", "id"),
    ]
    result = deletion.enforce_referential_integrity(
        tables, "step", foreign_keys, need_children=foreign_keys[:1]
    )
    assert_same_rows(result["Middle"].rows, [(1, 1)])
    assert_same_rows(result["Bottom"].rows, [(1, 1)])


def test_orphans_in_self_referencing_table_are_deleted_transitively(audited):
    staff = audited(
        "id int, boss int", [(1, 1), (2, 1), (3, None), (4, 3), (5, 4)], "Staff"
    )
    result = deletion.enforce_referential_integrity(
        {"Staff": staff}, "step", [ForeignKey("Staff", "boss", "Staff", "id")]
    )
    assert_same_rows(result["Staff"].rows, [(1, 1), (2, 1)])
