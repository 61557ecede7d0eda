"""Job that parses order timestamps by inferring their date formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starwright.operators.date_formats import DateParser, build_format_report
from starwright.plans import marketplace as m
from starwright.plans.cleaning import save_audit_log
from starwright.plans.tuning import DEFAULT_TUNING, TuningConfig
from starwright.session import run_concurrently
from starwright.sources.csv_files import write_report
from starwright.sources.workspace import new_scratch_path


def read_order_times(
    orders: DataFrame, extra_formats: Sequence[str] = (), output: str | None = None
) -> DataFrame:
    """Return each order's id and five timestamps in the standard format, with counts of failed and ambiguous values.

    Writes ``date_formats``, which lists the formats detected in each column, and ``audit_log``.
    """
    spark = orders.sparkSession
    parser = DateParser(extra_formats)
    output, inferred_formats = output or new_scratch_path(spark, "dates"), parser.infer(
        orders, m.ORDER_TIME_COLUMNS
    )
    normalized = parser.rewrite(
        m.start_audit_trail(orders.select("order_id", *m.ORDER_TIME_COLUMNS), m.ORDER),
        inferred_formats,
    ).materialized()
    run_concurrently(
        spark,
        lambda: save_audit_log([normalized], output),
        lambda: write_report(
            build_format_report(spark, inferred_formats),
            f"{output}/date_formats",
            "column_name",
            "format",
        ),
    )
    return normalized.rows


def infer_date_formats(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tuning: TuningConfig = DEFAULT_TUNING,
) -> DataFrame:
    """Infer whether each timestamp column is day-first or month-first, and normalize all of them to one format."""
    return read_order_times(
        m.read_table(spark, source, m.ORDER), tuning.added_date_formats, output
    )
