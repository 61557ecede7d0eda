"""Large star schema loads avoid shuffling entire stored dimensions or bundled dimension values for every fact row."""

from starwright.operators.constraints import Field
from starwright.operators.star import Dimension, StarSchema
from starwright.sources.workspace import materialize
from tests.shuffles import run_and_count_shuffled_rows
from tests.support import assert_same_rows

ENDPOINT_DIMENSIONS = [
    Dimension(name, [Field(name, "bigint")], first_id=100)
    for name in ("origin", "target")
]
STAR_SCHEMA = StarSchema(
    "Facts",
    ENDPOINT_DIMENSIONS,
    [Field("line", "bigint")],
    [],
    bundles=[ENDPOINT_DIMENSIONS],
)


def save(name, rows):
    return materialize(rows, name)


def test_bundled_dimension_values_are_not_shuffled_per_fact(spark):
    facts_df = spark.range(2000).selectExpr(
        "id % 5 AS origin", "id % 2 AS target", "id AS line"
    )
    loaded_df, shuffled_count = run_and_count_shuffled_rows(
        spark, "origin", lambda: STAR_SCHEMA.load(facts_df, save)["Facts"]
    )
    assert_same_rows(
        loaded_df, [(100 + line % 5, 100 + line % 2, line) for line in range(2000)]
    )
    assert 0 < shuffled_count < 2000


def test_small_incremental_load_does_not_shuffle_unreferenced_dimension_rows(
    spark, frame
):
    stored_tables = STAR_SCHEMA.load(
        spark.range(2000).selectExpr("id AS origin", "id AS target", "1L AS line"), save
    )
    facts_df = frame(
        "origin bigint, target bigint, line bigint",
        [(0, 0, 1), (0, 1999, 1), (5000, 7, 1)],
    )
    inserted_df, shuffled_count = run_and_count_shuffled_rows(
        spark,
        "origin",
        lambda: STAR_SCHEMA.load(facts_df, save, stored=stored_tables)["Facts"],
    )
    assert_same_rows(inserted_df, [(100, 2099, 1), (2100, 107, 1)])
    assert shuffled_count < stored_tables["Facts"].count() + 100
