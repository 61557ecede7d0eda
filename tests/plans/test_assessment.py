"""Tests for the outputs and supported inputs of the assessment, audit and reconciliation jobs."""

import csv
import json

import pytest

from starwright.operators.constraints import count_violations
from starwright.plans import (
    assessment,
    assessment_sql,
    audit_reports,
    reconciled,
    value_repairs,
)
from starwright.plans import marketplace as m
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_report,
    collect_sorted_rows,
)


def test_assessment_overwrites_previous_scores_and_violation_reports(
    spark, odd, empty, tmp_path
):
    null_scores_df = assessment.assess_raw_tables(spark, empty, str(tmp_path))
    assert (
        collect_sorted_rows(null_scores_df.select("score", "issues", "status"))
        == [(None, 0, None)] * 25
    )

    scores = {
        row[:2]: row
        for row in assessment.assess_raw_tables(spark, odd, str(tmp_path)).collect()
    }

    saved_scores = {
        (table, row["dimension"]): float(row["score"])
        for table in m.TABLES
        for row in read_report(tmp_path / f"scorecards/table_name={table}")
    }
    assert saved_scores == {key: row.score for key, row in scores.items()}
    assert scores[m.ORDER, "Timeliness"].details.startswith("stale: ")
    assert "order_approved_at: " in scores[m.ORDER, "Completeness"].details
    assert [
        row["table_name"] for row in read_report(tmp_path / "overall_scores")
    ] == sorted(m.TABLES)
    assert (
        sum(
            bool(cell)
            for row in read_report(tmp_path / "comparison")
            for cell in row.values()
        )
        == 5 + 25
    )
    assert len(read_report(tmp_path / "consistency_violations")) == 5
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/invalid_cells"),
        odd,
        assessment_sql.INVALID_CELLS,
    )
    breach_count = (
        spark.read.parquet(f"{tmp_path}/deadline_breaches")
        .toPandas()
        .breach_count.sum()
    )
    assert read_report(tmp_path / "deadline_total") == [
        {"breach_count": str(breach_count)}
    ]


def test_audit_writes_json_and_markdown_reports_per_table(spark, odd, tmp_path):
    reports = audit_reports.audit_narrative(spark, odd, str(tmp_path)).collect()
    assert sorted(report.table_name for report in reports) == sorted(m.TABLES)
    for report in reports:
        json_report = json.loads(
            (tmp_path / f"documents/{report.table_name}.json").read_text()
        )
        scorecard = read_report(tmp_path / f"scorecards/table_name={report.table_name}")
        assert json_report["columns"] == m.RECONCILED_SCHEMAS[report.table_name].columns
        assert json_report["dimensions"] == {
            row["dimension"]: {
                "score": float(row["score"]),
                "issues": int(row["issues"]),
                "details": row["details"],
            }
            for row in scorecard
        }
        assert f"{json_report['overall_score']:.2%}" in report.summary
        assert (
            tmp_path / f"reports/{report.table_name}.md"
        ).read_text() == report.report


def test_findings_are_saved_per_table_by_priority(spark, odd, tmp_path):
    audit_reports.quality_findings(spark, odd, str(tmp_path))
    assert [
        row["priority"] for row in read_report(tmp_path / "findings/table_name=Order")
    ] == list("12345")


def test_reconciled_layer_satisfies_constraints_and_loads_or_quarantines_every_row(
    spark, odd, tmp_path
):
    reconciled.load_reconciled_layer(spark, odd, str(tmp_path))
    loaded_tables = {
        table: spark.read.parquet(f"{tmp_path}/tables/{table}") for table in m.TABLES
    }
    assert count_violations(loaded_tables, m.RECONCILED_SCHEMAS.values()).isEmpty()
    for table, raw_df in m.read_tables(spark, odd).items():
        quarantined_count = (
            spark.read.parquet(f"{tmp_path}/quarantine/{table}").toPandas().copies.sum()
        )
        assert loaded_tables[table].count() + quarantined_count == raw_df.count()
        assert loaded_tables[table].dtypes == [
            (field.name, field.type) for field in m.RECONCILED_SCHEMAS[table].fields
        ]
    assert len(read_report(tmp_path / "failed_casts")) == 6


def test_accepts_csv_export_in_place_of_parquet(spark, tmp_path):
    with (tmp_path / "raw_categories.csv").open(
        "w", newline="", encoding="utf-8-sig"
    ) as file:
        header = (m.CATEGORY_NAME, m.CATEGORY_TRANSLATION)
        csv.writer(file).writerows(
            [header, ("toys_2", "first"), ("garden", "NA"), ("toys", "second")]
        )
    deduplicated_df = value_repairs.category_dedupe(spark, str(tmp_path)).drop(
        "line_no"
    )
    assert_same_rows(deduplicated_df, [("toys", "first", 1), ("garden", None, 0)])


def test_missing_table_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_orders.parquet"):
        assessment.scorecard_orders(spark, str(tmp_path))
