"""Data quality assessment jobs: scorecards for the six tables, with row-level and rule-level breakdowns."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, zeroifnull

from starwright.functions.logic import any_of
from starwright.functions.times import extract_year_month
from starwright.operators.constraints import find_orphan_values
from starwright.operators.deadlines import count_late_events
from starwright.operators.duplicates import duplicate_rows, find_duplicate_keys
from starwright.operators.joins import lookup, is_duplicate_candidate, stack
from starwright.operators.quality import (
    COMPLETENESS,
    DIMENSIONS,
    SCORE_COLUMNS,
    UNIQUENESS,
    VALIDITY,
    get_check_failure_counts,
)
from starwright.operators.quality_reports import build_score_matrix, overall_scores
from starwright.plans import marketplace as m
from starwright.plans.csv_import import read_exports, save_parse_errors
from starwright.plans.quality_rules import QualityRuleSet
from starwright.plans.tuning import DEFAULT_TUNING, TuningConfig
from starwright.session import map_concurrently, run_concurrently
from starwright.sources import files
from starwright.sources.csv_files import write_report
from starwright.sources.parquet import write_table
from starwright.sources.scorecards import read_scorecards, write_scorecards
from starwright.sources.workspace import new_scratch_path, scratch_scope

COMPARISON_COLUMNS = {
    m.CUSTOMER: "customer_score",
    m.ORDER: "order_score",
    m.ITEM: "order_item_score",
    m.PRODUCT: "product_score",
    m.CATEGORY: "category_score",
    m.SELLER: "seller_score",
}


def score_tables(
    spark: SparkSession,
    rule_set: QualityRuleSet,
    tables: Sequence[str] = m.TABLES,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Return the union of the full scorecards of the given tables."""
    return stack(
        map_concurrently(
            spark, lambda table: rule_set.assess(table, dimensions).scorecard(), tables
        )
    )


def save_scorecards(
    spark: SparkSession, source: str, output: str, tuning: TuningConfig = DEFAULT_TUNING
) -> None:
    """Score all six tables and write one scorecard per table to ``scorecards`` under ``output``."""
    scorecards = score_tables(spark, QualityRuleSet.of(spark, source, tuning))
    write_scorecards(scorecards, f"{output}/scorecards")


def load_scorecards(spark: SparkSession, output: str) -> DataFrame:
    """Read the scorecards under ``output``, recording missing or invalid ones in ``skipped_scorecards.json``."""
    scorecards, skipped = read_scorecards(spark, f"{output}/scorecards", m.TABLES)
    files.write_text(spark, f"{output}/skipped_scorecards.json", json.dumps(skipped))
    return scorecards


def save_comparison(scorecards: DataFrame, output: str) -> DataFrame:
    """Write and return the dimension-by-table score matrix."""
    comparison = build_score_matrix(scorecards, COMPARISON_COLUMNS)
    write_report(comparison, f"{output}/comparison", "dimension")
    return comparison


def assess_raw_tables(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tuning: TuningConfig = DEFAULT_TUNING,
) -> DataFrame:
    """Score the six tables on five quality dimensions, and write the scorecards and supporting reports.

    Writes ``scorecards``, ``overall_scores``, ``comparison``, ``invalid_cells``, ``consistency_violations``,
    ``deadline_breaches`` and ``deadline_total``, plus ``quarantine`` and ``csv_report`` for CSV exports.
    Returns one row per table and dimension.
    """
    output = output or new_scratch_path(spark, "assessment")

    def save_scores() -> DataFrame:
        save_scorecards(spark, source, output, tuning)
        scorecards = load_scorecards(spark, output)
        write_report(
            overall_scores(scorecards), f"{output}/overall_scores", "table_name"
        )
        save_comparison(scorecards, output)
        return scorecards

    with scratch_scope(spark):
        if exports := read_exports(spark, source):
            save_parse_errors(spark, exports, output)
        return run_concurrently(
            spark,
            save_scores,
            lambda: write_table(
                validity_exceptions(spark, source), f"{output}/invalid_cells"
            ),
            lambda: write_report(
                consistency_breakdown(spark, source), f"{output}/consistency_violations"
            ),
            lambda: shipping_deadline_breaches(spark, source, output),
        )[0]


def assess_csv_exports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tuning: TuningConfig = DEFAULT_TUNING,
) -> DataFrame:
    """Score the six CSV exports, returning the scores with counts of loaded rows, quarantined rows and failed casts.

    Each export is parsed once. Writes ``scorecards``, ``quarantine``, ``failed_casts`` and ``csv_report``.
    """
    output, table_by_export = output or new_scratch_path(spark, "assessment"), {
        f"raw_{m.STORAGE_NAMES[t]}": t for t in m.TABLES
    }
    with scratch_scope(spark):
        exports = dict(
            map_concurrently(
                spark,
                lambda name: (name, m.read_export(spark, source, name)),
                table_by_export,
            )
        )
        rule_set = QualityRuleSet.of(
            spark,
            source,
            tuning,
            {table_by_export[name]: export.rows for name, export in exports.items()},
        )
        counts, _ = run_concurrently(
            spark,
            lambda: save_parse_errors(spark, exports, output),
            lambda: write_scorecards(
                score_tables(spark, rule_set), f"{output}/scorecards"
            ),
        )
    scores = load_scorecards(spark, output).select(
        "table_name", "dimension", "score", "issues"
    )
    return lookup(
        scores,
        counts.replace(table_by_export).withColumnRenamed("export_name", "table_name"),
        ["table_name"],
    )


def _compute_scores(
    spark: SparkSession,
    source: str,
    *tables: str,
    tuning: TuningConfig = DEFAULT_TUNING,
) -> DataFrame:
    return score_tables(spark, QualityRuleSet.of(spark, source, tuning), tables).select(
        *SCORE_COLUMNS
    )


def scorecard_orders(
    spark: SparkSession, source: str, tuning: TuningConfig = DEFAULT_TUNING
) -> DataFrame:
    """Score the orders on all five dimensions."""
    return _compute_scores(spark, source, m.ORDER, tuning=tuning)


def scorecard_order_items(spark: SparkSession, source: str) -> DataFrame:
    """Score the order items, including referential integrity against orders, products and sellers."""
    return _compute_scores(spark, source, m.ITEM)


def scorecard_customers_sellers(spark: SparkSession, source: str) -> DataFrame:
    """Score customers and sellers on their ids, cities and states."""
    return _compute_scores(spark, source, m.CUSTOMER, m.SELLER)


def scorecard_catalog(spark: SparkSession, source: str) -> DataFrame:
    """Score the products and the category lookup table on their labels."""
    return _compute_scores(spark, source, m.PRODUCT, m.CATEGORY)


def quality_overall_scores(
    spark: SparkSession, source: str, tuning: TuningConfig = DEFAULT_TUNING
) -> DataFrame:
    """Compute each table's overall score as the unweighted mean of its dimension scores."""
    return overall_scores(_compute_scores(spark, source, *m.TABLES, tuning=tuning))


def quality_comparison(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tuning: TuningConfig = DEFAULT_TUNING,
) -> DataFrame:
    """Compare the tables' saved scorecards in one matrix, with null where a dimension was not scored."""
    output = output or new_scratch_path(spark, "comparison")
    save_scorecards(spark, source, output, tuning)
    return save_comparison(load_scorecards(spark, output), output)


def quality_row_flags(
    spark: SparkSession, source: str, tuning: TuningConfig = DEFAULT_TUNING
) -> DataFrame:
    """Flag each order row with the quality dimensions it fails."""
    return (
        QualityRuleSet.of(spark, source, tuning)
        .assess(m.ORDER)
        .row_flags("order_id", "order_status")
    )


def validity_exceptions(spark: SparkSession, source: str) -> DataFrame:
    """List every invalid cell in the six tables with its row key and value."""
    rule_set = QualityRuleSet.of(spark, source)

    def find_invalid_cells(table: str) -> DataFrame:
        return rule_set.assess(table, [VALIDITY]).invalid_cells(
            *m.row_key_columns(table)
        )

    return stack(map_concurrently(spark, find_invalid_cells, m.TABLES))


def validity_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count valid and invalid values for each column with at least one invalid value. Nulls count as valid."""
    counts = get_check_failure_counts(
        score_tables(spark, QualityRuleSet.of(spark, source), dimensions=[VALIDITY]),
        VALIDITY,
    )
    return counts.filter(col("failures") > 0).select(
        "table_name",
        col("name").alias("column_name"),
        (col("row_count") - col("failures")).alias("valid_count"),
        col("failures").alias("invalid_count"),
    )


def consistency_breakdown(spark: SparkSession, source: str) -> DataFrame:
    """Count violations per consistency rule: rows with a duplicate key and order timestamps before the purchase."""
    tables = m.read_tables(spark, source, [m.ORDER, m.ITEM])
    stages = {
        "approved": m.APPROVAL_TIME,
        "carrier": m.CARRIER_TIME,
        "delivered": m.DELIVERY_TIME,
    }
    rules = {
        f"{stage}_before_purchase": col(time_col) < col(m.PURCHASE_TIME)
        for stage, time_col in stages.items()
    }
    chronology_counts = m.with_parsed_times(tables[m.ORDER]).agg(
        *(count_if(rules[name]).alias(name) for name in rules)
    )
    counts = [(m.ORDER, chronology_counts)]
    for table, df in tables.items():
        key = m.RECONCILED_SCHEMAS[table].primary_key
        duplicate_keys = find_duplicate_keys(
            df.filter(is_duplicate_candidate(df, key)), key
        )
        counts.append(
            (
                table,
                duplicate_keys.agg(zeroifnull(F.sum("copies")).alias("duplicate_key")),
            )
        )
    return stack(
        m.prepend_table_name(
            wide_df.unpivot([], wide_df.columns, "rule_name", "violations"), table
        )
        for table, wide_df in counts
    )


def shipping_deadline_breaches(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count, per seller, the items that reached the carrier after their shipping limit.

    Counts follow left join semantics: an item counts once per matching order row, or once if it has no match.
    Writes ``deadline_breaches`` and their sum, ``deadline_total``.
    """
    output = output or new_scratch_path(spark, "deadlines")
    items = m.with_parsed_times(
        m.read_table(spark, source, m.ITEM).select(
            "order_id", "seller_id", m.SHIPPING_LIMIT
        )
    )
    orders = m.with_parsed_times(
        m.read_table(spark, source, m.ORDER).select("order_id", m.CARRIER_TIME)
    )
    by_seller = (
        count_late_events(items, orders, "order_id", m.SHIPPING_LIMIT, m.CARRIER_TIME)
        .groupBy("seller_id")
        .agg(
            F.sum(greatest("event_count", lit(1))).alias("pair_count"),
            F.sum("comparable_count").alias("comparable_count"),
            F.sum("late_count").alias("breach_count"),
        )
    )
    breaches = write_table(by_seller, f"{output}/deadline_breaches")
    write_report(
        breaches.agg(zeroifnull(F.sum("breach_count")).alias("breach_count")),
        f"{output}/deadline_total",
    )
    return breaches


def orphan_references(spark: SparkSession, source: str) -> DataFrame:
    """List the foreign key values that are empty or have no parent row, with the row count for each."""
    tables = m.read_tables(spark, source)
    return stack(
        find_orphan_values(
            tables[fk.child], tables[fk.parent].filter(col(fk.parent_column) != ""), fk
        ).select(
            lit(fk.child).alias("table_name"), lit(fk.column).alias("column_name"), "*"
        )
        for fk in m.FOREIGN_KEYS
    )


def duplicate_key_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return the item rows with a duplicate key, distinguishing exact duplicates from conflicting versions."""
    return duplicate_rows(m.read_table(spark, source, m.ITEM), m.ITEM_KEY)


def quality_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Count items that fail quality checks by shipping limit month, to show when bad data arrived."""
    assessment = QualityRuleSet.of(spark, source).assess(
        m.ITEM, [COMPLETENESS, UNIQUENESS, VALIDITY]
    )
    failure_conditions = {
        "incomplete_rows": assessment.fails(COMPLETENESS),
        "duplicate_rows": assessment.fails(UNIQUENESS),
        "orphan_rows": assessment.fails(
            VALIDITY, *(fk.column for fk in m.ITEM_FOREIGN_KEYS)
        ),
        "bad_amount_rows": assessment.fails(VALIDITY, *m.AMOUNT_COLUMNS),
    }
    return assessment.flagged.groupBy(
        extract_year_month(col(m.SHIPPING_LIMIT)).alias("limit_month")
    ).agg(
        count("*").alias("row_count"),
        *(
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
        (count_if(~any_of(failure_conditions.values())) / count("*")).alias(
            "clean_share"
        ),
    )
