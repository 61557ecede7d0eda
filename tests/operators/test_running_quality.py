"""Scorecards updated incrementally per batch match those computed from the full tables."""

import random

import pytest
from pyspark.sql.functions import col, lower

from starwright.operators.joins import stack
from starwright.operators.quality import AllowedValuesRule, QualityRules, UniqueRule
from starwright.operators.running_quality import UpsertSpec, IncrementalAssessment
from tests.shuffles import run_and_count_shuffled_rows
from tests.support import assert_same_rows

SCHEMAS = {
    "shops": "shop string, region int",
    "sales": "id int, shop string, region int, amount double, serial long",
}
COMPARED_COLUMNS = (
    "table_name",
    "dimension",
    "row_count",
    "rows_affected",
    "issues",
    "score",
    "status",
    "details",
)


def build_quality_rules(shops_df):
    reference_rules = {
        "shop": [AllowedValuesRule(shops_df.select("shop"), lower)],
        "region": [AllowedValuesRule(shops_df.select("region"))],
    }
    return {
        "shops": QualityRules(
            consistency={"one_region": UniqueRule(["shop"]), "low": col("region") < 5}
        ),
        "sales": QualityRules(
            unique=["id"],
            validity={**reference_rules, "amount": [lambda amount: amount > 0]},
            consistency={
                "one_per_shop": UniqueRule(["shop", "region"]),
                "cheap": col("amount") < 2,
            },
        ),
    }


def get_latest_sales(sales):
    latest_by_id = {
        row[0]: row
        for row in sorted(
            (row for row in sales if row[-1] is not None), key=lambda row: row[-1]
        )
    }
    return [row for row in sales if row[0] not in latest_by_id] + list(
        latest_by_id.values()
    )


@pytest.fixture
def assessment(spark, tmp_path):
    return IncrementalAssessment(
        spark, str(tmp_path), {"sales": UpsertSpec(["id"], {"serial": "long"})}
    )


@pytest.fixture
def deliver(frame, assessment):
    def apply_batch(batch_name, **rows_by_table):
        batch_dfs = {
            table: frame(schema, rows_by_table.get(table, []))
            for table, schema in SCHEMAS.items()
        }
        return assessment.apply(
            batch_name, batch_dfs, build_quality_rules(batch_dfs["shops"])
        )

    return apply_batch


def test_batch_does_not_shuffle_stored_state_of_unchanged_rows(spark, assessment):
    def apply_batch(batch_name, ids_df, serial):
        return assessment.apply(
            batch_name,
            {"sales": ids_df.selectExpr("id", f"{serial} AS serial")},
            {"sales": QualityRules()},
        )

    apply_batch("first", spark.range(3000), "bigint(NULL)")
    scores_df, shuffled_count = run_and_count_shuffled_rows(
        spark, "probes", lambda: apply_batch("second", spark.range(2980, 3020), "1L")
    )
    assert_same_rows(scores_df.select("row_count", "issues").distinct(), [(3020, 0)])
    assert 0 < shuffled_count < 300


def test_rejects_two_unique_keys_in_one_dimension(frame, assessment):
    rules = QualityRules(
        consistency={"first": UniqueRule(["shop"]), "second": UniqueRule(["region"])}
    )
    with pytest.raises(ValueError, match="one unique key"):
        assessment.apply(
            "any", {"shops": frame(SCHEMAS["shops"], [])}, {"shops": rules}
        )
