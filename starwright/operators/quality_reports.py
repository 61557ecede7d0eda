"""Reports built from quality scorecards: overall scores, a score matrix, ranked findings, JSON and Markdown."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    avg,
    bround,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    expr,
    format_string,
    from_json,
    get,
    isnull,
    lit,
    lower,
    map_from_arrays,
    map_from_entries,
    nullif,
    row_number,
    size,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from starwright.operators.joins import stack
from starwright.operators.quality import (
    COMPLETENESS,
    CONSISTENCY,
    TIMELINESS,
    UNIQUENESS,
    VALIDITY,
)

# Recommended cleaning action for issues in each dimension.
REMEDIATIONS = {
    COMPLETENESS: "Test why values are missing, then impute them or delete the incomplete rows",
    UNIQUENESS: "Keep one row per key, after checking whether the repeated rows conflict",
    VALIDITY: "Repair or canonicalise invalid values, and delete rows that have no parent",
    CONSISTENCY: "Standardise text, repair the order of times and resolve repeated keys",
    TIMELINESS: "Confirm dates outside the expected years with the source, then correct or archive their rows",
}

JSON_REPORT_SCHEMA = (
    "table string, rows bigint, columns array<string>, overall_score double,"
    " dimensions map<string, struct<score: double, issues: bigint, details: string>>"
)


def _overall_score() -> Column:
    """Average the rounded scores, using decimal arithmetic so that summation order cannot affect rounding."""
    mean = avg(col("score").cast("decimal(7, 6)"))
    return coalesce(bround(mean, 4).cast("double"), lit(0.0))


def _get_remediation(dimension: Column) -> Column:
    return try_element_at(
        map_from_arrays(lit(list(REMEDIATIONS)), lit(list(REMEDIATIONS.values()))),
        dimension,
    )


def overall_scores(scorecards_df: DataFrame) -> DataFrame:
    """Return each table's unweighted mean score, rounded to 4 decimal places, or 0 if all its scores are null."""
    return scorecards_df.groupBy("table_name").agg(
        _overall_score().alias("overall_score")
    )


def build_score_matrix(
    scorecards_df: DataFrame, column_names: Mapping[str, str]
) -> DataFrame:
    """Pivot scores into a dimension-by-table matrix; ``column_names`` maps each table to its output column."""
    score_columns = [
        F.max(when(col("table_name") == table_name, col("score"))).alias(column)
        for table_name, column in column_names.items()
    ]
    return scorecards_df.groupBy("dimension").agg(*score_columns)


def rank_findings(scorecards_df: DataFrame) -> DataFrame:
    """Return one cleaning task per table and dimension with issues, ranked within each table by rows affected."""
    failing_checks = expr("array_join(filter(checks, c -> c.failures > 0).name, ', ')")
    priority_window = Window.partitionBy("table_name").orderBy(
        desc("rows_affected"), "dimension"
    )
    return scorecards_df.filter(col("issues") > 0).select(
        "table_name",
        "dimension",
        "rows_affected",
        row_number().over(priority_window).alias("priority"),
        format_string(
            "%s (%s).", _get_remediation(col("dimension")), failing_checks
        ).alias("task"),
    )


def build_json_reports(
    scorecards_df: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each table's row count, overall score and JSON report in :data:`JSON_REPORT_SCHEMA`."""
    metadata_df = stack(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(df.columns).alias("columns"),
        )
        for name, df in tables.items()
    )
    dimension_entries = collect_list(
        struct("dimension", struct("score", "issues", "details"))
    )
    scores_df = scorecards_df.groupBy("table_name").agg(
        _overall_score().alias("overall_score"),
        map_from_entries(array_sort(dimension_entries)).alias("dimensions"),
    )
    report = struct("table_name", "row_count", "columns", "overall_score", "dimensions")
    return (
        metadata_df.join(scores_df, "table_name", "left")
        .fillna({"overall_score": 0.0})
        .select(
            "table_name",
            "row_count",
            "overall_score",
            to_json(
                report.cast(StructType.fromDDL(JSON_REPORT_SCHEMA)),
                {"ignoreNullFields": "false"},
            ).alias("document"),
        )
    )


def build_text_reports(json_reports_df: DataFrame) -> DataFrame:
    """Render each JSON report for managers as a summary, issue list, task list and combined Markdown report.

    The text is generated from fixed templates, so the output is deterministic.
    """
    parsed_df = json_reports_df.select(
        from_json("document", JSON_REPORT_SCHEMA).alias("doc")
    ).select("doc.*")
    problems_by_score = expr(
        "array_sort(transform(filter(map_entries(dimensions), d -> d.value.issues > 0),"
        " d -> struct(d.value.score, d.key AS dimension, d.value.issues, d.value.details)))"
    )
    problems = col("problems")
    sections_df = parsed_df.withColumn("problems", problems_by_score).select(
        col("table").alias("table_name"),
        "overall_score",
        _format_summary(problems).alias("summary"),
        _join_lines(
            transform(problems, _format_issue_line), "No issues were found."
        ).alias("issues"),
        _join_lines(
            transform(problems, _format_task_line), "No cleaning is needed."
        ).alias("tasks"),
    )
    template = "# Data quality audit: %s\n\n## Summary\n\n%s\n\n## Issues\n\n%s\n\n## Cleaning tasks\n\n%s\n"
    return sections_df.withColumn(
        "report", format_string(template, "table_name", "summary", "issues", "tasks")
    )


def _format_summary(problems: Column) -> Column:
    worst_problem = get(problems, 0)
    overview_text = format_string(
        "The %s table has %,d rows and an overall quality score of %.2f%%.",
        "table",
        "rows",
        col("overall_score") * 100,
    )
    issues_text = format_string(
        "It has issues in %d of %d dimensions; the weakest is %s, at %.2f%%.",
        size(problems),
        size("dimensions"),
        lower(worst_problem["dimension"]),
        worst_problem["score"] * 100,
    )
    status_text = (
        when(col("rows") == 0, "It is empty, so nothing could be checked.")
        .when(isnull(worst_problem), "It passes every check.")
        .otherwise(issues_text)
    )
    return concat_ws(" ", overview_text, status_text)


def _format_issue_line(problem: Column) -> Column:
    count_label = when(problem["dimension"] == COMPLETENESS, "Missing cells").otherwise(
        "Failing rows"
    )
    return format_string(
        "- **%s** scores %.2f%%. %s: %,d (%s).",
        problem["dimension"],
        problem["score"] * 100,
        count_label,
        problem["issues"],
        problem["details"],
    )


def _format_task_line(problem: Column, index: Column) -> Column:
    return format_string("%d. %s.", index + 1, _get_remediation(problem["dimension"]))


def _join_lines(lines: Column, default: str) -> Column:
    return coalesce(nullif(array_join(lines, "\n"), lit("")), lit(default))
