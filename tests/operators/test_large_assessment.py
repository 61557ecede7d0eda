"""Assessing a large table shuffles full rows only when they fail a check, and only keys for the rest."""

from starwright.operators.quality import (
    QualityAssessment,
    AllowedValuesRule,
    QualityRules,
)
from tests.shuffles import run_and_count_shuffled_rows
from tests.support import assert_same_rows


def test_row_flags_shuffles_only_failing_rows(spark):
    df = spark.range(2000).selectExpr(
        "if(id < 2, NULL, id) AS key", "nullif(id, 5) AS parent", "id AS payload"
    )
    rules = QualityRules(
        unique=["key"],
        validity={
            "parent": [
                AllowedValuesRule(spark.range(1999)),
                AllowedValuesRule(spark.range(1, 2000)),
            ]
        },
    )
    flags_df, shuffled_count = run_and_count_shuffled_rows(
        spark, "payload", lambda: QualityAssessment(df, "T", rules).row_flags("payload")
    )
    expected = [(row_id, row_id < 2, row_id in (0, 1999)) for row_id in range(2000)]
    assert_same_rows(flags_df.select("payload", "duplicated", "invalid"), expected)
    assert 0 < shuffled_count < 100
