"""Tests for loading the dimension and fact tables of a small star schema."""

from datetime import datetime

import pytest

from starwright.operators.constraints import ConstraintError, Field, count_violations
from starwright.operators.star import Dimension, StarSchema
from starwright.sources.workspace import materialize
from tests.support import assert_same_rows, collect_column

PLACE_DIMENSION = Dimension(
    "Places", [Field("city", "string"), Field("state", "string")], first_id=10
)
TIME_DIMENSION = Dimension(
    "Times", [Field("at", "timestamp_ntz")], first_id=100, calendar_prefix="sale"
)
STAR_SCHEMA = StarSchema(
    "Facts",
    [PLACE_DIMENSION, TIME_DIMENSION],
    [Field("line", "int")],
    [Field("price", "double")],
)

FACT_SCHEMA = "city string, state string, at timestamp_ntz, line int, price double"
OLD_YEAR = datetime(2017, 12, 31, 23, 59, 59)
NEW_YEAR = datetime(2018, 1, 1)
ROWS = [
    ("zel", "AA", NEW_YEAR, 1, 1.0),
    ("zel", "BB", NEW_YEAR, 1, 2.0),
    ("Zel", "AA", OLD_YEAR, 1, 3.0),
]


def save(name, rows):
    return materialize(rows, name)


def test_joining_facts_to_dimensions_reconstructs_source_rows(frame):
    tables = STAR_SCHEMA.load(frame(FACT_SCHEMA, ROWS), save)
    assert_same_rows(
        STAR_SCHEMA.joined(tables, PLACE_DIMENSION, TIME_DIMENSION).select(
            *STAR_SCHEMA.grain, "price"
        ),
        ROWS,
    )
    assert_same_rows(
        tables["Times"], [(100, OLD_YEAR, 12, 2017), (101, NEW_YEAR, 1, 2018)]
    )
    assert sorted(collect_column(tables["Places"], "id_city")) == [10, 11, 12]
    assert count_violations(tables, STAR_SCHEMA.schemas).isEmpty()


def test_surrogate_keys_ignore_row_order_and_skip_null_natural_keys(frame):
    shuffled_df = frame(
        FACT_SCHEMA, [(None, "AA", None, 1, 0.0), *ROWS[::-1] * 2]
    ).repartition(3)
    assert_same_rows(
        PLACE_DIMENSION.members(shuffled_df),
        PLACE_DIMENSION.members(frame(FACT_SCHEMA, ROWS)),
    )


def test_incremental_load_inserts_only_new_rows_and_continues_key_sequence(frame):
    stored_tables = STAR_SCHEMA.load(frame(FACT_SCHEMA, ROWS[:2]), save)
    inserted_dfs = STAR_SCHEMA.load(
        frame(FACT_SCHEMA, ROWS[1:]), save, stored=stored_tables
    )
    assert_same_rows(inserted_dfs["Places"], [(12, "Zel", "AA")])
    assert_same_rows(inserted_dfs["Times"], [(101, OLD_YEAR, 12, 2017)])
    assert_same_rows(inserted_dfs["Facts"], [(12, 101, 1, 3.0)])


def test_unresolved_foreign_key_raises_with_constraint_and_count(frame):
    with pytest.raises(
        ConstraintError, match="Facts.id_city references Places: 2 unresolved"
    ):
        STAR_SCHEMA.load(
            frame(FACT_SCHEMA, ROWS),
            save,
            catalogs={"Places": frame(FACT_SCHEMA, ROWS[:1])},
        )
