"""Jobs that convert CSV exports of the input tables to Parquet and report every line as loaded or quarantined."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starwright.operators.joins import stack
from starwright.plans import marketplace as m
from starwright.session import JOIN_SETTINGS, map_concurrently, set_defaults
from starwright.sources import files
from starwright.sources.csv_files import read_csv, write_report
from starwright.sources.exports import ParsedExport, find_export_errors
from starwright.sources.landing import original_file_name, scan_landing
from starwright.sources.parquet import write_table
from starwright.sources.workspace import new_scratch_path, scratch_scope


def _list_exported_tables(spark: SparkSession, source: str) -> list[str]:
    return [
        name for name in m.INPUT_SCHEMAS if files.exists(spark, f"{source}/{name}.csv")
    ]


def read_exports(
    spark: SparkSession, source: str, max_record_lines: int | None = None
) -> dict[str, ParsedExport]:
    """Read every input table that exists in ``source`` as ``<name>.csv``, keyed by table name."""
    table_names = _list_exported_tables(spark, source)
    return dict(
        map_concurrently(
            spark,
            lambda name: (name, m.read_export(spark, source, name, max_record_lines)),
            table_names,
        )
    )


def save_parse_errors(
    spark: SparkSession, exports: Mapping[str, ParsedExport], output: str
) -> DataFrame:
    """Write ``quarantine``, per-column ``failed_casts`` and the ``csv_report`` counts; return the counts."""

    def union_exports(get_df: Callable[[ParsedExport], DataFrame]) -> DataFrame:
        return stack(
            get_df(export).select(lit(name).alias("export_name"), "*")
            for name, export in exports.items()
        )

    counts = union_exports(ParsedExport.counts)
    write_table(union_exports(lambda export: export.quarantine), f"{output}/quarantine")
    write_report(
        union_exports(ParsedExport.failed_casts),
        f"{output}/failed_casts",
        "export_name",
        "column_name",
    )
    write_report(counts, f"{output}/csv_report", "export_name")
    return read_csv(spark, f"{output}/csv_report", counts.schema)


def import_csv_exports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    max_record_lines: int | None = None,
) -> DataFrame:
    """Convert the CSV exports to Parquet; return counts of loaded rows, malformed lines and failed casts per export.

    Writes ``<name>.parquet``, so ``output`` can serve as the source for any other job, along with ``quarantine``,
    ``failed_casts`` and ``csv_report``.
    """
    output = output or new_scratch_path(spark, "import")
    with scratch_scope(spark):
        exports = read_exports(spark, source, max_record_lines)
        if not exports:
            raise FileNotFoundError(f"{source} holds no CSV export")
        map_concurrently(
            spark,
            lambda name: write_table(exports[name].rows, f"{output}/{name}.parquet"),
            exports,
        )
        return save_parse_errors(spark, exports, output)


def csv_faults(
    spark: SparkSession, source: str, max_record_lines: int | None = None
) -> DataFrame:
    """List malformed lines and unparseable values in the CSV exports by file and line, so the producer can fix them.

    Returns ``(export_name, file_name, file_path, line_no, fault, column_name, text)``, with one row per line that
    the import would quarantine and per cast that would fail, including landing zone files. ``line_no`` is relative
    to ``file_path``, which is a single part file if ``file_name`` was delivered in multiple parts.
    """

    def find_table_errors(name: str) -> DataFrame:
        errors = find_export_errors(
            spark, f"{source}/{name}.csv", m.INPUT_SCHEMAS[name], max_record_lines
        )
        feed, landing_path = m.get_landing_feed(source, name)
        if files.exists(spark, landing_path):
            errors = errors.union(feed.faults(scan_landing(spark.read, landing_path)))
        return errors.select(lit(name).alias("export_name"), original_file_name(), "*")

    if not (table_names := _list_exported_tables(spark, source)):
        raise FileNotFoundError(f"{source} holds no CSV export")
    set_defaults(spark, JOIN_SETTINGS)
    return stack(map_concurrently(spark, find_table_errors, table_names))
