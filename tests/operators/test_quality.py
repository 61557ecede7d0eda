"""Tests for data quality scorecards and the reports built from them."""

import json
import math

import pytest
from pyspark.sql.functions import col, upper

from starwright.functions.logic import is_true_or_null
from starwright.functions.times import parse_time
from starwright.operators import quality_reports as reports
from starwright.operators.quality import (
    QualityAssessment,
    AllowedValuesRule,
    QualityRules,
    UniqueRule,
    YearRangeRule,
)
from starwright.sources.scorecards import SCORECARD_SCHEMA
from tests.support import assert_same_rows, collect_sorted_rows


def score(df, dimension, **rules):
    scorecard_df = QualityAssessment(
        df, "T", QualityRules(**rules), [dimension]
    ).scorecard()
    return collect_sorted_rows(
        scorecard_df.select("score", "issues", "rows_affected", "status")
    )[0]


def test_completeness_counts_cells(frame):
    df = frame("a int, b double", [(1, math.nan), (None, None)])
    assert score(df, "Completeness") == (0.25, 3, 2, "red")
    assert score(df, "Completeness", required=["a"]) == (0.5, 1, 1, "red")


def test_uniqueness_counts_every_row_with_a_duplicate_key(frame):
    assert score(frame("key string", ["a", "a", "b", None, None]), "Uniqueness") == (
        0.2,
        4,
        4,
        "red",
    )


def test_validity_accepts_nulls_and_counts_each_row_once(frame):
    df = frame("x int, code string", [(1, "aa"), (0, "zz"), (-1, "AA"), (None, None)])
    allowed_codes_rule = AllowedValuesRule(
        frame("code string", ["AA", "AA", None]), upper
    )
    rules = {"x": [lambda x: x > 0], "code": [allowed_codes_rule]}
    assert score(df, "Validity", validity=rules) == (0.5, 2, 2, "red")
    assert_same_rows(
        QualityAssessment(df, "T", QualityRules(validity=rules)).invalid_cells(
            col("x").alias("row")
        ),
        [
            ("T", 0, "x", None, 0.0),
            ("T", 0, "code", "zz", None),
            ("T", -1, "x", None, -1.0),
        ],
    )


def test_consistency_null_handling_depends_on_the_rule(frame):
    df = frame("a int, b int", [(1, 2), (3, 2), (None, 2), (4, 5), (5, 6)])
    is_ordered = col("a") < col("b")
    assert score(df, "Consistency", consistency={"order": is_ordered}) == (
        0.6,
        2,
        2,
        "red",
    )
    assert score(
        df, "Consistency", consistency={"order": is_true_or_null(is_ordered)}
    ) == (0.8, 1, 1, "yellow")
    assert score(
        df, "Consistency", consistency={"key": UniqueRule(["b"]), "order": is_ordered}
    ) == (0.4, 3, 3, "red")


@pytest.mark.parametrize(("last_year", "expected"), [(2018, 0.5), (None, 0.75)])
def test_timeliness_accepts_unparseable_timestamps(frame, last_year, expected):
    df = frame(
        "time string",
        [f"{year}-06-01 00:00:00" for year in (2015, 2017, 2019)] + ["junk"],
    )
    assert (
        score(
            df,
            "Timeliness",
            timeliness=YearRangeRule(parse_time(col("time")), 2016, last_year),
        )[0]
        == expected
    )


def test_status_threshold_is_inclusive(frame):
    assert score(frame("x int", [None, *range(19)]), "Completeness") == (
        0.95,
        1,
        1,
        "green",
    )


def test_empty_table_has_no_issues_and_null_scores(frame):
    scorecard_df = QualityAssessment(
        frame("x int", []), "T", QualityRules()
    ).scorecard()
    assert (
        collect_sorted_rows(scorecard_df.select("score", "issues", "status"))
        == [(None, 0, None)] * 4
    )
    assert collect_sorted_rows(reports.overall_scores(scorecard_df)) == [("T", 0.0)]


def test_findings_are_ranked_by_rows_affected_and_list_failing_checks(frame):
    df = frame(
        "key int, a int, b int, c int",
        [(1, None, None, None), (2, 1, 1, 1), (2, 1, 1, 1)],
    )
    findings_df = reports.rank_findings(
        QualityAssessment(df, "T", QualityRules(unique=["key"])).scorecard()
    )
    first, second = findings_df.orderBy("priority").collect()
    assert (first.dimension, first.rows_affected) == ("Uniqueness", 2)
    assert (second.dimension, second.priority) == ("Completeness", 2)
    assert second.task.endswith("(a, b, c).")


def test_json_and_text_reports_match_scorecard(frame):
    scorecards_df = frame(
        SCORECARD_SCHEMA,
        [
            ("Dirty", "Validity", 0.9, 1200, "yellow", 'city: 1200, "x": 0'),
            ("Dirty", "Completeness", 0.5, 2, "red", "city: 2"),
            ("Dirty", "Uniqueness", 1.0, 0, "green", "key: 0"),
            ("Sound", "Validity", 1.0, 0, "green", "city: 0"),
        ],
    )
    df = frame("key int, city string", [(1, "a"), (2, "b")])
    json_reports_df = reports.build_json_reports(
        scorecards_df, {"Dirty": df, "Sound": df, "Void": df.limit(0)}
    )
    reports_by_table = {
        row.table_name: row
        for row in json_reports_df.join(
            reports.build_text_reports(json_reports_df), "table_name"
        ).collect()
    }

    json_report = json.loads(reports_by_table["Dirty"].document)
    assert json_report.pop("dimensions")["Validity"] == {
        "score": 0.9,
        "issues": 1200,
        "details": 'city: 1200, "x": 0',
    }
    assert json_report == {
        "table": "Dirty",
        "rows": 2,
        "columns": ["key", "city"],
        "overall_score": 0.8,
    }
    assert (
        "2 of 3 dimensions; the weakest is completeness, at 50.00%"
        in reports_by_table["Dirty"].summary
    )
    assert [
        line.split()[1] for line in reports_by_table["Dirty"].issues.splitlines()
    ] == ["**Completeness**", "**Validity**"]
    assert reports_by_table["Dirty"].tasks.startswith(
        f"1. {reports.REMEDIATIONS['Completeness']}"
    )
    assert "No cleaning is needed." in reports_by_table["Sound"].report
    assert "It is empty" in reports_by_table["Void"].summary
