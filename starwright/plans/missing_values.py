"""Jobs that profile missing values in the marketplace tables and test their missingness mechanism."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, log1p

from starwright.operators import missingness
from starwright.operators.features import index_categories, one_hot_encode
from starwright.operators.joins import lookup, stack
from starwright.operators.missing_tests import (
    chi_square_tests,
    fit_logit_on_features,
    fit_logit_on_group,
    welch_tests,
)
from starwright.plans import marketplace as m
from starwright.sources.csv_files import write_report
from starwright.sources.parquet import write_table
from starwright.sources.workspace import materialize, new_scratch_path

LOG_AMOUNT_COLUMNS = {"log_price": "price", "log_freight": "freight_value"}


def missing_summary(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Summarise missing values per column. Writes ``missing_summary`` for each table with missing values."""
    output = output or new_scratch_path(spark, "missing")
    tables = m.read_tables(spark, source)
    tables[m.CATEGORY] = tables[m.CATEGORY].select(m.CATEGORY_NAME)
    combined_df = stack(
        m.prepend_table_name(missingness.summarize_missing(df), table)
        for table, df in tables.items()
    )
    summary_df = materialize(combined_df, "missing-summary")
    write_report(
        summary_df,
        f"{output}/missing_summary",
        desc("missing_pct"),
        "column_name",
        split_by="table_name",
    )
    return summary_df.drop("column_type")


def missing_by_status(spark: SparkSession, source: str) -> DataFrame:
    """Cross-tabulate order status against missing approval, carrier and delivery timestamps."""
    return missingness.missing_rates_by_group(
        m.read_table(spark, source, m.ORDER), m.PROGRESS_TIME_COLUMNS, "order_status"
    )


def missing_row_rate(spark: SparkSession, source: str) -> DataFrame:
    """Count the incomplete rows in each table, which listwise deletion would drop."""
    return stack(
        m.prepend_table_name(
            missingness.count_incomplete_rows(
                df.select(*m.RECONCILED_SCHEMAS[table].columns)
            ),
            table,
        )
        for table, df in m.read_tables(spark, source).items()
    )


def missing_patterns(spark: SparkSession, source: str) -> DataFrame:
    """Count how often each combination of columns is missing in orders and items."""
    tables = m.read_tables(spark, source, [m.ORDER, m.ITEM])
    return stack(
        m.prepend_table_name(missingness.count_missing_patterns(df), table)
        for table, df in tables.items()
    )


def missing_chi_square(spark: SparkSession, source: str) -> DataFrame:
    """Run chi-square tests of independence between missing order timestamps and order status."""
    return chi_square_tests(
        m.read_table(spark, source, m.ORDER), m.PROGRESS_TIME_COLUMNS, "order_status"
    )


def missing_logit_orders(spark: SparkSession, source: str) -> DataFrame:
    """Fit logistic regressions to measure how well order status predicts each missing order timestamp."""
    return fit_logit_on_group(
        m.read_table(spark, source, m.ORDER), m.PROGRESS_TIME_COLUMNS, "order_status"
    )


def build_category_observations(spark: SparkSession, source: str) -> DataFrame:
    """Build the predictors of a missing category, with one row per known product and known seller that sold it.

    Duplicate IDs resolve to the minimum non-null category or state. The amount features are ln(1 + mean) over
    all of the product's items.
    """
    tables = m.read_tables(spark, source, [m.ITEM, m.PRODUCT, m.SELLER])
    amounts_df = (
        tables[m.ITEM]
        .groupBy("product_id")
        .agg(
            *(
                log1p(avg(amount_col)).alias(name)
                for name, amount_col in LOG_AMOUNT_COLUMNS.items()
            )
        )
    )
    products_df = (
        tables[m.PRODUCT]
        .groupBy("product_id")
        .agg((count(m.CATEGORY_NAME) == 0).alias("category_missing"))
    )
    sellers_df = (
        tables[m.SELLER]
        .groupBy("seller_id")
        .agg(F.min("seller_state").alias("seller_state"))
    )
    pairs_df = tables[m.ITEM].select("product_id", "seller_id").distinct()
    matched_products_df = lookup(
        pairs_df, products_df.join(amounts_df, "product_id"), ["product_id"], "inner"
    )
    observations_df = materialize(
        lookup(matched_products_df, sellers_df, ["seller_id"], "inner"), "observations"
    )
    indexed_df, indicator_count = index_categories(
        observations_df, "seller_state", "state_index"
    )
    return indexed_df.withColumn("indicator_count", lit(indicator_count))


def fit_category_logit(observations_df: DataFrame) -> DataFrame:
    """Fit a logistic regression that predicts a missing category from :func:`build_category_observations`."""
    return fit_logit_on_features(
        observations_df,
        m.CATEGORY_NAME,
        "category_missing",
        list(LOG_AMOUNT_COLUMNS),
        "state_index",
    )


def run_category_welch_tests(observations_df: DataFrame) -> DataFrame:
    """Run Welch's t-tests comparing rows of :func:`build_category_observations` with and without a category."""
    return welch_tests(
        observations_df,
        "category_missing",
        list(LOG_AMOUNT_COLUMNS),
        "seller_state",
        "state_",
    )


def missingness_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the feature table for the missing-category tests. Writes ``features``, with one-hot encoded states."""
    output = output or new_scratch_path(spark, "features")
    state_indicators = one_hot_encode(col("state_index"), col("indicator_count"))
    features_df = build_category_observations(spark, source).withColumn(
        "state_indicators", state_indicators
    )
    return write_table(features_df, f"{output}/features").drop("state_indicators")


def missing_logit_category(spark: SparkSession, source: str) -> DataFrame:
    """Fit a logistic regression to measure whether price, freight and seller state predict a missing category."""
    return fit_category_logit(build_category_observations(spark, source))


def missing_welch_tests(spark: SparkSession, source: str) -> DataFrame:
    """Test whether products with and without a category differ in price, freight or seller state."""
    return run_category_welch_tests(build_category_observations(spark, source))
