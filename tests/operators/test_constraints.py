"""Test validating and loading tables against declared schemas."""

import math

from starwright.operators.constraints import (
    Field,
    ForeignKey,
    TableSchema,
    validate_rows,
    cast_to_schema,
    count_violations,
    failed_casts,
)
from tests.support import assert_same_rows, get_executed_plan

PARENT = TableSchema(
    "Parent",
    [Field("id", "string"), Field("code", "string", max_length=2)],
    ["id"],
    unique=[["code"]],
)
CHILD = TableSchema(
    "Child",
    [
        Field("owner", "string"),
        Field("line", "int"),
        Field("note", "string", required=False, max_length=3),
    ],
    ["owner", "line"],
    [ForeignKey("Child", "owner", "Parent", "id")],
)


def test_casts_to_schema_and_counts_failed_casts(frame):
    schema = TableSchema(
        "T",
        [Field("n", "int"), Field("at", "timestamp_ntz"), Field("x", "double")],
        ["n"],
    )
    raw_df = frame(
        "x double, extra int, at string, n string",
        [(math.nan, 1, "2017-01-01", "7"), (1.0, 1, None, "many")],
    )
    assert_same_rows(
        cast_to_schema(raw_df, schema), [(7, None, None), (None, None, 1.0)]
    )
    assert_same_rows(failed_casts(raw_df, schema), [("T", "n", 1), ("T", "at", 1)])


def test_violations_are_counted_per_constraint(frame):
    tables = {
        "Parent": frame(
            PARENT.ddl, [("a", "🏠🏠"), ("a", "abc"), ("b", "abc"), (None, None)]
        ),
        "Child": frame(
            CHILD.ddl,
            [
                ("a", 1, None),
                ("a", 1, "long"),
                ("a", 2, ""),
                ("A", 1, ""),
                (None, 1, ""),
            ],
        ),
    }
    assert_same_rows(
        count_violations(tables, [PARENT, CHILD]),
        [
            ("Parent", "id", "primary_key", 2),
            ("Parent", "id", "not_null", 1),
            ("Parent", "code", "not_null", 1),
            ("Parent", "code", "unique", 2),
            ("Parent", "code", "max_length", 2),
            ("Child", "line", "primary_key", 2),
            ("Child", "owner", "not_null", 1),
            ("Child", "owner", "foreign_key", 1),
            ("Child", "note", "max_length", 1),
        ],
    )


def test_keys_of_same_type_share_a_shuffle_but_are_validated_independently(frame):
    endpoint_cols = ("from", "to")
    place_schema = TableSchema(
        "Place", [Field("id", "int"), Field("zone", "int")], ["id"]
    )
    foreign_keys = [
        *(ForeignKey("Trip", column, "Place", "id") for column in endpoint_cols),
        ForeignKey("Trip", "zone", "Place"),
    ]
    trip_schema = TableSchema(
        "Trip",
        [Field(name, "int") for name in ("id", *endpoint_cols, "zone")],
        ["id"],
        foreign_keys,
    )
    tables = {
        "Place": frame(place_schema.ddl, [(1, 7), (2, 7)]),
        "Trip": frame(trip_schema.ddl, [(1, 1, 7, 7), (2, 3, 7, 1), (3, 2, 1, 7)]),
    }
    violations_df = count_violations(tables, [place_schema, trip_schema])
    expected = {"from": 1, "to": 2, "zone": 1}
    assert_same_rows(
        violations_df,
        [("Trip", column, "foreign_key", count) for column, count in expected.items()],
    )
    assert get_executed_plan(violations_df).count("Exchange hashpartitioning") == 2


def test_validate_rows_assigns_first_matching_outcome(frame):
    rows = [("a", 1, "ok")] * 3 + [
        ("a", 1, "long"),
        (None, 1, "long"),
        ("z", 1, "x"),
        ("z", 1, "y"),
        ("z", 2, None),
    ]
    assert_same_rows(
        validate_rows(
            frame(CHILD.ddl, rows), CHILD, {"Parent": frame(PARENT.ddl, [("a", "AA")])}
        ),
        [
            ("a", 1, "ok", "loaded", 1),
            ("a", 1, "ok", "repeated", 2),
            ("a", 1, "long", "too_long", 1),
            (None, 1, "long", "null_value", 1),
            ("z", 1, "x", "duplicate_key", 1),
            ("z", 1, "y", "duplicate_key", 1),
            ("z", 2, None, "no_parent", 1),
        ],
    )
