"""Loading a large table shuffles full rows only for potential violations, and only keys for the rest."""

from starwright.operators.constraints import (
    Field,
    ForeignKey,
    TableSchema,
    validate_rows,
)
from tests.shuffles import run_and_count_shuffled_rows
from tests.support import assert_same_rows


def test_only_duplicate_and_orphaned_rows_are_shuffled(spark, frame):
    fields = [Field(name, "bigint") for name in ("key", "parent", "payload")]
    schema = TableSchema("T", fields, ["key"], [ForeignKey("T", "parent", "P", "id")])
    invalid_df = frame(schema.ddl, [(1, 1, 1), (2, 2, -2), (3, None, 3)])
    df = (
        spark.range(2000)
        .selectExpr("id AS key", "id AS parent", "id AS payload")
        .union(invalid_df)
    )
    validated_df, shuffled_count = run_and_count_shuffled_rows(
        spark, "payload", lambda: validate_rows(df, schema, {"P": spark.range(1999)})
    )
    expected = [
        ("loaded", 1998),
        ("repeated", 1),
        ("duplicate_key", 2),
        ("null_value", 1),
        ("no_parent", 1),
    ]
    assert_same_rows(validated_df.groupBy("outcome").sum("copies"), expected)
    assert 0 < shuffled_count < 100
