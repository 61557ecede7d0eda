"""Cleaning job: applies all repairs and deletions to the six raw tables, producing cleaned tables and an audit log."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    posexplode,
    sequence,
    when,
)

from starwright.functions.times import STANDARD_FORMAT, format_time
from starwright.operators.audit import (
    AuditedTable,
    audit_log,
    count_removals,
    summarize_steps,
)
from starwright.operators.date_formats import DateParser
from starwright.operators.deletion import Tables
from starwright.operators.joins import lookup, stack
from starwright.operators.matching import apply_corrections
from starwright.operators.missingness import compare_missing
from starwright.plans import cleaning_steps as steps
from starwright.plans import marketplace as m
from starwright.plans.assessment import score_tables
from starwright.plans.cascade import cascade_to_orders_and_items
from starwright.plans.quality_rules import QualityRuleSet
from starwright.plans.tuning import DEFAULT_TUNING, TuningConfig
from starwright.session import map_concurrently, run_concurrently
from starwright.sources import files
from starwright.sources.csv_files import write_csv, write_report
from starwright.sources.parquet import write_table
from starwright.sources.workspace import materialize, new_scratch_path, scratch_scope

CleaningStep = Callable[[Tables], Tables]

DELETING_STEPS = (
    steps.PROMOTE_OR_DROP,
    steps.INVALID_CUSTOMERS,
    steps.BLOCKED_SELLERS,
    steps.SHIPPED_BEFORE_PURCHASE,
    steps.CANCELED_ORDERS,
    steps.INCOMPLETE_ORDERS,
    steps.UNCATEGORIZED_PRODUCTS,
    steps.CATEGORY_DEDUPE,
)

ROW_COUNT_COLUMNS = {
    m.ORDER: "order_rows",
    m.ITEM: "item_rows",
    m.CUSTOMER: "customer_rows",
    m.SELLER: "seller_rows",
    m.PRODUCT: "product_rows",
    m.CATEGORY: "category_rows",
}


@dataclass(frozen=True)
class CleaningResult:
    """The result of the cleaning job.

    Attributes:
        tables: The six tables with their audit history.
        orders_with_gaps: The orders before missing timestamps were handled.
        voted_items: The retained items, including the columns added by winsorization if it was run.
        date_format: The format used to write order timestamps.
    """

    tables: Tables
    orders_with_gaps: DataFrame
    voted_items: DataFrame
    date_format: str

    def rows(self, date_format: str = STANDARD_FORMAT) -> dict[str, DataFrame]:
        """Return each table's retained rows in the raw schema, with order timestamps formatted as strings."""
        dfs = {name: table.rows for name, table in self.tables.items()}
        formatted_times = {
            time_col: format_time(col(time_col), date_format)
            for time_col in m.ORDER_TIME_COLUMNS
        }
        return {**dfs, m.ORDER: dfs[m.ORDER].withColumns(formatted_times)}


def _apply_steps(table: AuditedTable, *cleaning_steps: CleaningStep) -> AuditedTable:
    """Apply single-table cleaning steps in order and materialize the result."""
    return reduce(
        lambda tables, step: step(tables), cleaning_steps, {table.name: table}
    )[table.name].materialized()


def _clean_products(
    raw_tables: Tables, tuning: TuningConfig
) -> tuple[AuditedTable, DataFrame]:
    """Return the cleaned products and the categories still missing from the lookup table after correction."""
    corrections = steps.find_category_corrections(raw_tables, tuning)
    unknown_categories = corrections.filter(isnull("name")).select(
        col("value").alias(m.CATEGORY_NAME), "row_count"
    )
    corrected = apply_corrections(raw_tables[m.PRODUCT], m.CATEGORY_NAME, corrections)
    products = steps.drop_uncategorized_products(
        steps.drop_singleton_category_products(corrected, unknown_categories)
    )
    return _apply_steps(products, steps.normalize_category_labels), unknown_categories


def clean(
    spark: SparkSession,
    source: str,
    tuning: TuningConfig = DEFAULT_TUNING,
    winsorize: bool = True,
) -> CleaningResult:
    """Apply all cleaning steps to the tables in ``source``. Winsorization never affects deletions and can be skipped.

    Step order matters: corrections prevent categories from being dropped, city repairs reveal blocked cities, and
    deleting orders changes the means used to impute the remaining timestamps. Parent tables never depend on their
    children, so they are cleaned first, concurrently, and then all deletions are cascaded together.
    """
    blocked_cities, aliases = (
        m.read_input(spark, source, name) for name in ("blocked_cities", "city_aliases")
    )
    raw_tables = m.read_audited(spark, source)
    if tuning.infer_dates:
        parser = DateParser(tuning.added_date_formats)
        orders = parser.rewrite(
            raw_tables[m.ORDER],
            parser.infer(raw_tables[m.ORDER].rows, m.ORDER_TIME_COLUMNS),
        )
        raw_tables[m.ORDER] = orders.drop(
            "failed_count", "ambiguous_count"
        ).materialized()
    city_steps = (
        steps.standardize_cities,
        partial(steps.canonicalize_cities, aliases=aliases),
    )

    def clean_sellers() -> AuditedTable:
        repaired = _apply_steps(raw_tables[m.SELLER], steps.repair_seller_cities)
        return _apply_steps(
            steps.drop_blocked_sellers(repaired, blocked_cities), *city_steps
        )

    (products, unknown_categories), sellers, customers = run_concurrently(
        spark,
        lambda: _clean_products(raw_tables, tuning),
        clean_sellers,
        lambda: _apply_steps(
            steps.drop_customers_with_invalid_city(raw_tables[m.CUSTOMER]), *city_steps
        ),
    )

    def clean_categories() -> AuditedTable:
        promoted = steps.add_promoted_categories(
            raw_tables[m.CATEGORY], unknown_categories
        )
        return _apply_steps(
            promoted, steps.normalize_category_labels, steps.dedupe_categories
        )

    def clean_orders_and_items() -> tuple[Tables, DataFrame]:
        parents = {m.PRODUCT: products, m.SELLER: sellers, m.CUSTOMER: customers}
        tables, orders_before_imputation = cascade_to_orders_and_items(
            {**raw_tables, **parents}
        )
        items = tables[m.ITEM].materialized()
        if winsorize:
            items = steps.winsorize_items(items, tuning)[0].materialized()
        return {**tables, m.ITEM: items}, orders_before_imputation

    categories, (tables, orders_before_imputation) = run_concurrently(
        spark, clean_categories, clean_orders_and_items
    )
    cleaned_tables = {
        **tables,
        m.CATEGORY: categories,
        m.ITEM: tables[m.ITEM].drop(*steps.VOTE_COLUMNS),
    }
    return CleaningResult(
        cleaned_tables,
        orders_before_imputation,
        tables[m.ITEM].rows,
        tuning.date_format,
    )


def save_audit_log(tables: Iterable[AuditedTable], output: str) -> DataFrame:
    """Write the tables' changes and deletions to ``audit_log`` under ``output``, and return the persisted log."""
    return write_table(audit_log(tables), f"{output}/audit_log")


def save_cleaned(spark: SparkSession, result: CleaningResult, output: str) -> None:
    """Write the cleaned tables, audit log and reports listed in :func:`clean_raw_tables`."""
    dfs = result.rows(result.date_format)

    def save_audit_outputs() -> None:
        audit_log = save_audit_log(result.tables.values(), output)
        run_concurrently(
            spark,
            lambda: write_report(
                summarize_steps(audit_log),
                f"{output}/audit_summary",
                desc("changes"),
                "step",
            ),
            lambda: write_report(
                count_removals(audit_log),
                f"{output}/rows_removed",
                "step",
                "table_name",
            ),
        )

    def save_missingness_report() -> None:
        missingness = compare_missing(
            result.orders_with_gaps,
            result.tables[m.ORDER].rows,
            m.PROGRESS_TIME_COLUMNS,
        )
        write_report(missingness, f"{output}/missing_before_after", "column_name")

    def save_tables() -> None:
        map_concurrently(
            spark,
            lambda name: write_csv(dfs[name], m.get_cleaned_path(output, name)),
            m.TABLES,
        )
        files.write_text(spark, m.get_time_format_path(output), result.date_format)

    run_concurrently(spark, save_tables, save_audit_outputs, save_missingness_report)


def clean_raw_tables(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tuning: TuningConfig = DEFAULT_TUNING,
) -> DataFrame:
    """Repair, impute, winsorize and cascade-delete the six tables; return the orders with their item counts.

    Writes ``cleaned_<table>.csv`` for each table, ``audit_log``, ``audit_summary``, ``rows_removed`` and
    ``missing_before_after``.
    """
    output = output or new_scratch_path(spark, "cleaning")
    with scratch_scope(spark):
        save_cleaned(spark, clean(spark, source, tuning), output)
    orders, items = (
        m.read_cleaned(spark, output, table) for table in (m.ORDER, m.ITEM)
    )
    item_counts = items.groupBy("order_id").agg(count("*").alias("item_count"))
    return lookup(m.with_parsed_times(orders), item_counts, ["order_id"])


def cleaned_order_items(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tuning: TuningConfig = DEFAULT_TUNING,
) -> DataFrame:
    """Run the full cleaning job and return the retained items with both winsorized and raw amounts."""
    with scratch_scope(spark) as persist_result:
        result = clean(spark, source, tuning)
        save_cleaned(spark, result, output or new_scratch_path(spark, "cleaning"))
        return persist_result(
            result.voted_items.select(
                *m.get_used_columns(m.ITEM), *steps.RAW_AMOUNT_COLUMNS
            ),
            "items",
        )


def clean_step_counts(
    spark: SparkSession, source: str, tuning: TuningConfig = DEFAULT_TUNING
) -> DataFrame:
    """Count the rows remaining in each table after each delete step of the cleaning job."""
    step_names = lit(["raw", *DELETING_STEPS])
    lifecycle_counts = stack(
        table.fates()
        for table in clean(spark, source, tuning, winsorize=False).tables.values()
    )
    # A row counts from the step that added it (or from the start) up to, but excluding, the step that removed it.
    first_step = coalesce(array_position(step_names, col("added_in")), lit(1)) - 1
    last_step = coalesce(
        array_position(step_names, col("removed_in")) - 2, lit(len(DELETING_STEPS))
    )
    counts_by_step = lifecycle_counts.withColumn(
        "step_no", explode(sequence(first_step, last_step))
    )
    count_aggs = [
        F.sum(when(col("table_name") == table, col("row_count")).otherwise(0)).alias(
            column
        )
        for table, column in ROW_COUNT_COLUMNS.items()
    ]
    numbered_steps = spark.range(1).select(
        posexplode(step_names).alias("step_no", "step")
    )
    return (
        numbered_steps.join(counts_by_step, "step_no", "left")
        .groupBy("step_no", "step")
        .agg(*count_aggs)
    )


def quality_before_after(
    spark: SparkSession, source: str, tuning: TuningConfig = DEFAULT_TUNING
) -> DataFrame:
    """Score all six tables before and after cleaning, using the same rules and without winsorizing amounts."""

    def compute_scores(
        suffix: str, tables: dict[str, DataFrame] | None = None
    ) -> DataFrame:
        renames = {"score": f"score_{suffix}", "issues": f"issues_{suffix}"}
        scorecards = score_tables(
            spark, QualityRuleSet.of(spark, source, tuning, tables)
        )
        return materialize(
            scorecards.select("table_name", "dimension", *renames).withColumnsRenamed(
                renames
            ),
            "scores",
        )

    before_df, after_df = run_concurrently(
        spark,
        lambda: compute_scores("before"),
        lambda: compute_scores(
            "after", clean(spark, source, tuning, winsorize=False).rows()
        ),
    )
    joined_df = before_df.join(after_df, ["table_name", "dimension"])
    return joined_df.select(
        "table_name",
        "dimension",
        "score_before",
        "score_after",
        "issues_before",
        "issues_after",
    )
