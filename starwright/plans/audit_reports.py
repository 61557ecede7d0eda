"""Audit jobs that build cleaning tasks, JSON documents and management reports from the scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwright.operators.quality_reports import (
    build_json_reports,
    rank_findings,
    build_text_reports,
)
from starwright.plans import marketplace as m
from starwright.plans.assessment import save_scorecards, load_scorecards, score_tables
from starwright.plans.quality_rules import QualityRuleSet
from starwright.plans.tuning import DEFAULT_TUNING, TuningConfig
from starwright.sources import files
from starwright.sources.csv_files import write_report
from starwright.sources.workspace import materialize, new_scratch_path


def _write_file_per_table(
    df: DataFrame, text_column: str, output_dir: str, extension: str
) -> None:
    for table, text in df.select("table_name", text_column).collect():
        files.write_text(df.sparkSession, f"{output_dir}/{table}.{extension}", text)


def quality_findings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tuning: TuningConfig = DEFAULT_TUNING,
) -> DataFrame:
    """List each table's issues as cleaning tasks, ranked by rows affected. Writes ``findings`` per table."""
    output = output or new_scratch_path(spark, "findings")
    findings = materialize(
        rank_findings(score_tables(spark, QualityRuleSet.of(spark, source, tuning))),
        "findings",
    )
    write_report(findings, f"{output}/findings", "priority", split_by="table_name")
    return findings


def audit_documents(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tuning: TuningConfig = DEFAULT_TUNING,
) -> DataFrame:
    """Build one JSON quality document per table from its saved scorecard.

    Writes ``scorecards`` and ``documents/<table>.json``.
    """
    output = output or new_scratch_path(spark, "audit")
    rule_set = QualityRuleSet.of(spark, source)
    tables = {table: rule_set.rows(table) for table in m.TABLES}
    save_scorecards(spark, source, output, tuning)
    documents = materialize(
        build_json_reports(load_scorecards(spark, output), tables), "documents"
    )
    _write_file_per_table(documents, "document", f"{output}/documents", "json")
    return documents


def audit_narrative(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tuning: TuningConfig = DEFAULT_TUNING,
) -> DataFrame:
    """Render each table's quality document as a Markdown report with a summary, issues and prioritized cleaning tasks.

    Writes the outputs of :func:`audit_documents`, plus ``reports/<table>.md``.
    """
    output = output or new_scratch_path(spark, "audit")
    reports = build_text_reports(audit_documents(spark, source, output, tuning))
    _write_file_per_table(reports, "report", f"{output}/reports", "md")
    return reports
