"""Jobs that apply a single repair to the raw tables and report its effect. Each writes its ``audit_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    every,
    isnotnull,
    isnull,
    lit,
    struct,
    upper,
)

from starwright.functions import text
from starwright.functions.logic import count_true, first_matching_label
from starwright.functions.numbers import number
from starwright.operators import repairs
from starwright.operators.audit import AuditedTable, summarize_steps
from starwright.operators.deletion import Tables
from starwright.operators.duplicates import keep_first
from starwright.operators.imputation import (
    ImputationSpec,
    add_missing_indicator,
    impute,
    impute_constants,
)
from starwright.operators.joins import lookup, stack
from starwright.operators.matching import (
    apply_corrections,
    find_best_matches,
    cluster_spellings,
)
from starwright.operators.missingness import compare_missing
from starwright.operators.numbering import add_row_numbers
from starwright.plans import cleaning_steps as steps
from starwright.plans import marketplace as m
from starwright.plans.cleaning import save_audit_log
from starwright.plans.tuning import DEFAULT_TUNING, TuningConfig
from starwright.session import run_concurrently
from starwright.sources.csv_files import write_csv, write_report
from starwright.sources.workspace import materialize, new_scratch_path

# Sort order for deduplicating items: the first row per key is kept.
ITEM_DEDUP_ORDER = (m.SHIPPING_LIMIT, *m.AMOUNT_COLUMNS, "product_id", "seller_id")


def _write_repair_log(
    spark: SparkSession, output: str | None, *tables: AuditedTable
) -> DataFrame:
    return save_audit_log(tables, output or new_scratch_path(spark, "repair"))


def _read_addresses(spark: SparkSession, source: str) -> Tables:
    tables = m.read_audited(spark, source, m.LOCATION_COLUMNS)
    return {
        name: tables[name].with_columns({"city_before": col(city_column)})
        for name, city_column in m.CITY_COLUMNS.items()
    }


def _get_city_changes(tables: Tables) -> DataFrame:
    return stack(
        tables[name]
        .rows.select(lit(name), *tables[name].key, "city_before", city_column)
        .toDF("table_name", "row_key", "city_before", "city_after")
        for name, city_column in m.CITY_COLUMNS.items()
    )


def standardize_cities(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Trim and title-case customer and seller cities; return the before and after values."""
    tables = steps.standardize_cities(_read_addresses(spark, source))
    _write_repair_log(spark, output, *tables.values())
    return _get_city_changes(tables)


def canonicalize_cities(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Map the spellings in ``city_aliases`` to their canonical names; return the before and after values."""
    tables = steps.canonicalize_cities(
        _read_addresses(spark, source), m.read_input(spark, source, "city_aliases")
    )
    _write_repair_log(spark, output, *tables.values())
    return _get_city_changes(tables)


def repair_seller_cities(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Remove suffixes, parenthetical notes and stray accents from seller cities. Also writes the remaining ``invalid_cities``."""
    output = output or new_scratch_path(spark, "repair")
    city_before = col("city_before")
    city_after = col("seller_city")
    raw_df = m.read_table(spark, source, m.SELLER).withColumn("city_before", city_after)
    sellers = repairs.repair_place_names(
        m.start_audit_trail(raw_df, m.SELLER), "seller_city"
    ).materialized()
    outcome = first_matching_label(
        {
            "invalid": ~text.is_name(text.trim(city_after)),
            "repaired": city_before != city_after,
        },
        "unchanged",
    )
    result_df = sellers.rows.select(
        "seller_id",
        city_before,
        city_after.alias("city_after"),
        outcome.alias("outcome"),
    )
    _write_repair_log(spark, output, sellers)
    invalid_by_city = result_df.filter(col("outcome") == "invalid").groupBy(
        city_before.alias("city")
    )
    write_csv(
        invalid_by_city.agg(count("*").alias("row_count")), f"{output}/invalid_cities"
    )
    return result_df


def city_spelling_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-identical city spellings within each state and propose a canonical spelling for the alias list."""
    tables = m.read_tables(spark, source, m.LOCATION_COLUMNS)
    locations_df = stack(
        tables[name].select(*columns).toDF("city", "state")
        for name, columns in m.LOCATION_COLUMNS.items()
    )
    normalized_df = (
        locations_df.groupBy("state", "city")
        .agg(count("*").alias("row_count"))
        .withColumns(
            {
                "city": text.fold(text.compose(col("city"))),
                "state": upper(text.trim(col("state"))),
            }
        )
    )
    clusters_df = cluster_spellings(
        normalized_df.filter(col("state") != ""), "city", ["state"], col("row_count")
    )
    return clusters_df.filter(col("city") != "").withColumnRenamed(
        "canonical", "canonical_city"
    )


def city_fuzzy_matches(
    spark: SparkSession,
    source: str,
    tuning: TuningConfig = DEFAULT_TUNING,
    trusted_rows: int = 3,
) -> DataFrame:
    """Fuzzy-match each rare customer city spelling to the most similar one with at least ``trusted_rows`` rows."""
    cities_df = (
        m.read_table(spark, source, m.CUSTOMER)
        .select(col(m.CITY_COLUMNS[m.CUSTOMER]).alias("value"))
        .dropna()
    )
    counts_df = materialize(
        cities_df.groupBy("value").agg(count("*").alias("row_count")), "city-counts"
    )
    is_trusted = col("row_count") >= trusted_rows
    rare_df = counts_df.filter(~is_trusted)
    trusted_df = counts_df.filter(is_trusted)
    matches_df = find_best_matches(
        rare_df.select("value"), trusted_df.select("value"), tuning.similarity_cutoff
    )
    return lookup(rare_df, matches_df, ["value"]).toDF(
        "city", "row_count", "closest_city", "similarity"
    )


def suggested_city_aliases(spark: SparkSession, source: str) -> DataFrame:
    """Suggest new alias list entries from the spelling clusters, excluding spellings that are already listed.

    Aliases apply across all states, so a spelling that is canonical in any state gets no alias. Every other
    spelling is mapped to the canonical city that covers the most of its rows.
    """
    aliases_df = m.read_input(spark, source, "city_aliases")
    row_count = col("row_count")
    grouped_mappings = city_spelling_clusters(spark, source).groupBy(
        col("city").alias("spelling"), "canonical_city"
    )
    variants_df = (
        grouped_mappings.agg(F.sum(row_count).alias("row_count"))
        .groupBy("spelling")
        .agg(
            F.min(struct(-row_count, "canonical_city"))["canonical_city"].alias(
                "canonical"
            ),
            F.sum(row_count).alias("row_count"),
            every(col("spelling") != col("canonical_city")).alias("is_variant"),
        )
        .filter("is_variant")
    )
    existing_spellings_df = aliases_df.select(
        text.fold(col("spelling")).alias("spelling")
    )
    new_aliases = AuditedTable.of(
        lookup(variants_df, existing_spellings_df, ["spelling"], "left_anti"),
        "aliases",
        ["spelling"],
    )
    canonicalized = repairs.canonicalize(
        repairs.standardize_strings(new_aliases, ["canonical"], "title"),
        "canonical",
        aliases_df,
    )
    max_line_no = aliases_df.agg(F.max("line_no")).first()[0] or 0
    return add_row_numbers(
        canonicalized.rows.drop("is_variant"), "line_no", max_line_no + 1, ["spelling"]
    )


def normalize_order_dates(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Normalize mixed-format order timestamps and count parse failures. Also writes ``failed_dates`` per column."""
    output = output or new_scratch_path(spark, "repair")
    not_null_flags = {
        f"_had_{column}": isnotnull(column) for column in m.ORDER_TIME_COLUMNS
    }
    raw_orders = m.start_audit_trail(
        m.read_table(spark, source, m.ORDER), m.ORDER
    ).with_columns(not_null_flags)
    orders = repairs.normalize_dates(raw_orders, m.ORDER_TIME_COLUMNS)
    failure_flags = {
        column: col(f"_had_{column}") & isnull(column)
        for column in m.ORDER_TIME_COLUMNS
    }
    failure_counts_df = orders.rows.agg(
        *(count_if(failed).alias(column) for column, failed in failure_flags.items())
    )
    report_df = failure_counts_df.unpivot(
        [], list(failure_flags), "column_name", "failed_count"
    )
    run_concurrently(
        spark,
        lambda: _write_repair_log(spark, output, orders),
        lambda: write_report(report_df, f"{output}/failed_dates"),
    )
    return orders.rows.select(
        "order_id",
        *m.ORDER_TIME_COLUMNS,
        count_true(failure_flags.values()).alias("failed_count"),
    )


def repair_chronology(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Repair order timestamps that are inconsistent with the carrier handoff time, and count the repairs per row."""
    orders = steps.repair_chronology(m.read_audited(spark, source, [m.ORDER]))[m.ORDER]
    _write_repair_log(spark, output, orders)
    return orders.rows_with_change_count("repair_count").select(
        "order_id", *m.ORDER_TIME_COLUMNS, "repair_count"
    )


def winsorize_amounts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tuning: TuningConfig = DEFAULT_TUNING,
) -> DataFrame:
    """Clip the amounts of items flagged by outlier voting; return the bounds and each item's before and after amounts."""
    raw_df = m.read_table(spark, source, m.ITEM).select(*m.ITEM_KEY, *m.AMOUNT_COLUMNS)
    items, bounds = steps.winsorize_items(m.start_audit_trail(raw_df, m.ITEM), tuning)
    items = items.materialized()
    _write_repair_log(spark, output, items.drop(*steps.VOTE_COLUMNS))
    bound_columns = [
        number(bound) for column in m.AMOUNT_COLUMNS for bound in bounds[column]
    ]
    return items.rows.select(
        *m.ITEM_KEY,
        *steps.RAW_AMOUNT_COLUMNS,
        *bound_columns,
        "is_outlier",
        *m.AMOUNT_COLUMNS,
    ).toDF(
        *m.ITEM_KEY,
        *m.AMOUNT_COLUMNS,
        *("price_low", "price_high", "freight_low", "freight_high"),
        *("is_outlier", "price_after", "freight_after"),
    )


def impute_global(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Impute missing product lengths with the mean, weights with the median and photo counts with the mode."""
    specs = [
        ImputationSpec("product_length_cm", "mean"),
        ImputationSpec("product_weight_g", "median"),
        ImputationSpec("product_photos_qty", "mode"),
    ]
    raw_df = m.read_input(spark, source, "raw_products").select(
        "product_id", *(spec.column for spec in specs)
    )
    products = impute(m.start_audit_trail(raw_df, m.PRODUCT), specs)
    _write_repair_log(spark, output, products)
    return products.rows_with_change_count("filled_count")


def impute_grouped(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Impute missing item values by group: mean price and most frequent seller per product, median freight per seller."""
    specs = [
        ImputationSpec("price", "mean", "product_id"),
        ImputationSpec("freight_value", "median", "seller_id"),
        ImputationSpec("seller_id", "mode", "product_id"),
    ]
    items = impute(
        m.start_audit_trail(
            m.read_table(spark, source, m.ITEM).drop(m.SHIPPING_LIMIT), m.ITEM
        ),
        specs,
    )
    _write_repair_log(spark, output, items)
    return items.rows_with_change_count("filled_count")


def impute_constant_and_flag(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Impute missing categories and photo counts with constants, and flag missing weights instead of imputing them."""
    fill_values = {m.CATEGORY_NAME: "unknown", "product_photos_qty": 0}
    raw_df = m.read_input(spark, source, "raw_products").select(
        "product_id", *fill_values, "product_weight_g"
    )
    products = add_missing_indicator(
        impute_constants(m.start_audit_trail(raw_df, m.PRODUCT), fill_values),
        "product_weight_g",
    )
    _write_repair_log(spark, output, products)
    return products.rows


def impute_order_times(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Impute missing approval, carrier and delivery timestamps with the mean timestamp per order status."""
    orders = steps.impute_order_times(m.read_audited(spark, source, [m.ORDER]))[m.ORDER]
    _write_repair_log(spark, output, orders)
    imputed_df = orders.rows_with_change_count("filled_count")
    return imputed_df.select(
        "order_id", "order_status", *m.PROGRESS_TIME_COLUMNS, "filled_count"
    )


def missing_before_after(spark: SparkSession, source: str) -> DataFrame:
    """Compare timestamp null rates before and after dropping canceled orders and imputing by status.

    Orders shipped before their purchase time are excluded from both sides.
    """
    raw_df = m.with_parsed_times(m.read_table(spark, source, m.ORDER))
    invalid_ids_df = materialize(
        raw_df.filter(steps.is_shipped_before_purchase()).select("order_id").distinct(),
        "orders",
    )
    before_df = lookup(raw_df, invalid_ids_df, ["order_id"], "left_anti")
    non_canceled_orders = steps.drop_canceled_orders(
        m.start_audit_trail(before_df, m.ORDER)
    )
    return compare_missing(
        before_df,
        steps.impute_order_times({m.ORDER: non_canceled_orders})[m.ORDER].rows,
        m.PROGRESS_TIME_COLUMNS,
    )


def category_fuzzy_correct(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tuning: TuningConfig = DEFAULT_TUNING,
) -> DataFrame:
    """Correct misspelled categories; return each product whose category was unrecognized, with its similarity score."""
    tables = m.read_audited(spark, source, [m.PRODUCT, m.CATEGORY])
    corrections_df = steps.find_category_corrections(tables, tuning)
    _write_repair_log(
        spark,
        output,
        apply_corrections(tables[m.PRODUCT], m.CATEGORY_NAME, corrections_df),
    )
    categorized_df = tables[m.PRODUCT].rows.dropna(subset=m.CATEGORY_NAME)
    unmatched_df = lookup(
        categorized_df, tables[m.CATEGORY].rows, [m.CATEGORY_NAME], "left_anti"
    ).toDF("product_id", "value")
    return lookup(unmatched_df, corrections_df, ["value"]).select(
        "product_id",
        col("value").alias("category_before"),
        coalesce("name", "value").alias("category_after"),
        "similarity",
    )


def category_normalize_labels(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Normalize category labels in the product and category tables; return the before and after values."""
    label_columns = {
        m.PRODUCT: [m.CATEGORY_NAME],
        m.CATEGORY: [m.CATEGORY_NAME, m.CATEGORY_TRANSLATION],
    }
    row_keys = {m.PRODUCT: "product_id", m.CATEGORY: "line_no"}
    raw_tables = {
        name: table.with_columns(
            {f"_raw_{column}": col(column) for column in label_columns[name]}
        )
        for name, table in m.read_audited(spark, source, label_columns).items()
    }
    tables = steps.normalize_category_labels(raw_tables)
    _write_repair_log(spark, output, *tables.values())
    return stack(
        tables[name]
        .rows.select(
            lit(name),
            col(row_keys[name]).cast("string"),
            lit(column),
            f"_raw_{column}",
            column,
        )
        .toDF("table_name", "row_key", "column_name", "label_before", "label_after")
        for name in label_columns
        for column in label_columns[name]
    )


def category_dedupe(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Deduplicate categories by normalized name, keeping the first row and counting the duplicates removed."""
    label_columns = [m.CATEGORY_NAME, m.CATEGORY_TRANSLATION]
    normalized = repairs.normalize_labels(
        m.start_audit_trail(m.read_table(spark, source, m.CATEGORY), m.CATEGORY),
        label_columns,
    )
    categories = steps.dedupe_categories({m.CATEGORY: normalized}, "removed_count")[
        m.CATEGORY
    ]
    _write_repair_log(spark, output, categories.drop("removed_count"))
    return categories.rows.select(*label_columns, "line_no", "removed_count")


def dedupe_order_items(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Deterministically deduplicate order items by key, counting the duplicates removed."""
    raw_items = m.start_audit_trail(m.read_table(spark, source, m.ITEM), m.ITEM)
    items = keep_first(
        raw_items, "dedupe_order_items", m.ITEM_KEY, ITEM_DEDUP_ORDER, "removed_count"
    )
    _write_repair_log(spark, output, items.drop("removed_count"))
    return items.rows


def audit_cell_changes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Run the text and chronology repairs in sequence, and return the audit log of every changed cell."""
    tables = m.read_audited(spark, source, [m.CUSTOMER, m.SELLER, m.PRODUCT, m.ORDER])
    tables[m.PRODUCT] = repairs.standardize_strings(
        tables[m.PRODUCT], [m.CATEGORY_NAME], "lower"
    )
    tables = steps.standardize_cities(tables)
    tables = steps.canonicalize_cities(
        tables, m.read_input(spark, source, "city_aliases")
    )
    tables = steps.repair_chronology(tables)
    audit_log_df = _write_repair_log(spark, output, *tables.values())
    return audit_log_df.select(
        "step", "table_name", "row_key", "column_name", "value_before", "value_after"
    )


def audit_step_summary(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count the cells changed by each step of :func:`audit_cell_changes`. Also writes ``audit_summary``."""
    output = output or new_scratch_path(spark, "repair")
    summary_df = summarize_steps(audit_cell_changes(spark, source, output))
    write_report(summary_df, f"{output}/audit_summary", desc("changes"), "step")
    return summary_df
