"""Jobs that detect outliers in order item prices and freight values, and in product measurements."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bround,
    col,
    count,
    count_if,
    desc_nulls_last,
    year,
)

from starwright.functions.logic import is_true
from starwright.functions.numbers import percent
from starwright.functions.times import parse_time
from starwright.operators import outliers
from starwright.operators.isolation_forest import IsolationForest, fit_isolation_forest
from starwright.operators.joins import lookup
from starwright.operators.local_outliers import flag_local_outliers
from starwright.operators.numbering import add_row_numbers
from starwright.operators.profiling import Distributions
from starwright.plans import marketplace as m
from starwright.plans.tuning import DEFAULT_TUNING, TuningConfig
from starwright.session import run_concurrently
from starwright.sources.csv_files import write_report
from starwright.sources.parquet import write_table
from starwright.sources.workspace import new_scratch_path

TOP_COUNT = 10
# In higher dimensions a neighbour search visits more cells, so smaller cells reduce comparisons.
PRODUCTS_PER_CELL = 500

VOTING_METHODS = {
    "by_iqr": outliers.UNIVARIATE,
    "by_modified_z": outliers.UNIVARIATE,
    "by_forest": outliers.MULTIVARIATE,
}


def read_amounts(spark: SparkSession, source: str) -> DataFrame:
    """Read the key, price and freight of every item."""
    return m.read_table(spark, source, m.ITEM).select(*m.ITEM_KEY, *m.AMOUNT_COLUMNS)


def is_in_training_period(tuning: TuningConfig = DEFAULT_TUNING) -> Column:
    """Return whether an item falls in the training period for reusable models; never null."""
    return is_true(year(parse_time(col(m.SHIPPING_LIMIT))) < tuning.history_end_year)


def fit_amount_fences(
    amounts: Distributions, tuning: TuningConfig = DEFAULT_TUNING
) -> list[outliers.IqrRule]:
    """Fit wide IQR fences for price and freight, using the configured multiplier."""
    return outliers.fit_fences(amounts, tuning.fence_multiplier)


def add_amount_outlier_votes(
    items: DataFrame, amounts: Distributions, tuning: TuningConfig = DEFAULT_TUNING
) -> DataFrame:
    """Add a flag for each of :data:`VOTING_METHODS`, the ``votes`` count, and ``is_outlier`` where enough methods agree."""
    fences, _ = run_concurrently(
        items.sparkSession,
        lambda: fit_amount_fences(amounts, tuning),
        lambda: amounts.moments,
    )
    forest, modified_z_scores = run_concurrently(
        items.sparkSession,
        lambda: fit_isolation_forest(amounts, tuning.forest_contamination),
        lambda: outliers.fit_modified_z_scores(amounts, tuning.modified_z_threshold),
    )
    flags_by_method = {
        "by_iqr": outliers.is_flagged_by_any(fences),
        "by_modified_z": outliers.is_flagged_by_any(modified_z_scores),
        "by_forest": forest.flags(),
    }
    return outliers.add_outlier_votes(items, flags_by_method, tuning.min_votes)


def dearest_outliers(votes_df: DataFrame) -> DataFrame:
    """Return the :data:`TOP_COUNT` highest-priced consensus outliers, with their rank in ``place``."""
    order = [
        desc_nulls_last("price"),
        *map(asc_nulls_last, (*m.ITEM_KEY, "product_id", "freight_value")),
    ]
    top = (
        votes_df.filter("is_outlier")
        .select(*m.ITEM_KEY, "product_id", *m.AMOUNT_COLUMNS)
        .orderBy(*order)
        .limit(TOP_COUNT)
    )
    return add_row_numbers(top, "place", 1, order).withColumn(
        "place", col("place").cast("int")
    )


def _flag_cells(
    spark: SparkSession,
    source: str,
    output: str | None,
    fit_rules: Callable[[Distributions], Sequence[outliers.OutlierRule]],
) -> DataFrame:
    items = read_amounts(spark, source)
    rules = fit_rules(Distributions(items, m.AMOUNT_COLUMNS))
    write_report(
        outliers.summarize_rules(items, rules),
        f"{output or new_scratch_path(spark, 'outliers')}/statistics",
    )
    return outliers.find_outlier_cells(items, rules, *m.ITEM_KEY)


def outlier_iqr(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tuning: TuningConfig = DEFAULT_TUNING,
) -> DataFrame:
    """List the amounts outside the IQR fences. Writes quartiles, fences and counts to ``statistics``."""
    return _flag_cells(spark, source, output, partial(fit_amount_fences, tuning=tuning))


def outlier_zscore(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tuning: TuningConfig = DEFAULT_TUNING,
) -> DataFrame:
    """List the amounts whose absolute z-score exceeds the threshold, three by default. Writes ``statistics``."""
    return _flag_cells(
        spark,
        source,
        output,
        partial(outliers.fit_z_scores, threshold=tuning.z_threshold),
    )


def outlier_modified_z(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tuning: TuningConfig = DEFAULT_TUNING,
) -> DataFrame:
    """List the amounts whose absolute modified (median-based) z-score exceeds the threshold. Writes ``statistics``."""
    fit_rules = partial(
        outliers.fit_modified_z_scores, threshold=tuning.modified_z_threshold
    )
    return _flag_cells(spark, source, output, fit_rules)


def outlier_isolation_forest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tuning: TuningConfig = DEFAULT_TUNING,
) -> DataFrame:
    """Score price and freight together with an isolation forest. Writes ``scored_items`` and ``statistics``."""
    output = output or new_scratch_path(spark, "forest")
    items = read_amounts(spark, source)
    forest = fit_isolation_forest(
        Distributions(items, m.AMOUNT_COLUMNS), tuning.forest_contamination
    )
    scored = write_table(forest.score(items), f"{output}/scored_items")
    statistics = scored.agg(
        count_if("is_outlier").alias("flagged_rows"),
        bround(percent(count_if("is_outlier"), count("*")), 2).alias("flagged_pct"),
        F.min("score").alias("least_score"),
        avg("score").alias("mean_score"),
    )
    write_report(statistics, f"{output}/statistics")
    return scored


def outlier_forest_reuse(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tuning: TuningConfig = DEFAULT_TUNING,
) -> DataFrame:
    """Fit the forest on the training period, save it as ``forest.json``, and score all other items with the saved model."""
    model_path = f"{output or new_scratch_path(spark, 'forest')}/forest.json"
    items = m.read_table(spark, source, m.ITEM)
    training_amounts = Distributions(
        items.filter(is_in_training_period(tuning)), m.AMOUNT_COLUMNS
    )
    fit_isolation_forest(training_amounts, tuning.forest_contamination).save(
        spark, model_path
    )
    return IsolationForest.load(spark, model_path).score(
        items.filter(~is_in_training_period(tuning)).select(
            *m.ITEM_KEY, *m.AMOUNT_COLUMNS
        )
    )


def outlier_local_factor(
    spark: SparkSession, source: str, tuning: TuningConfig = DEFAULT_TUNING
) -> DataFrame:
    """Flag the items whose amounts have a much lower local density than their neighbours (local outlier factor)."""
    items = read_amounts(spark, source)
    amounts = Distributions(items, m.AMOUNT_COLUMNS)
    return flag_local_outliers(
        items, amounts, tuning.neighbour_count, tuning.local_contamination
    )


def outlier_product_measures(
    spark: SparkSession, source: str, tuning: TuningConfig = DEFAULT_TUNING
) -> DataFrame:
    """Flag outlier products by their local outlier factor across the seven listing and size measures."""
    products = m.read_input(spark, source, "raw_products").drop(m.CATEGORY_NAME)
    measures = Distributions(products, products.drop("product_id").columns)
    return flag_local_outliers(
        products,
        measures,
        tuning.neighbour_count,
        tuning.local_contamination,
        PRODUCTS_PER_CELL,
        count_visits=True,
    )


def outlier_consensus(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tuning: TuningConfig = DEFAULT_TUNING,
) -> DataFrame:
    """Flag items by an ensemble vote of IQR, modified z-score and isolation forest. Writes ``votes`` and ``scorecard``."""
    output = output or new_scratch_path(spark, "consensus")
    items = read_amounts(spark, source)
    votes_df = write_table(
        add_amount_outlier_votes(items, Distributions(items, m.AMOUNT_COLUMNS), tuning),
        f"{output}/votes",
    )
    write_report(
        outliers.summarize_votes(votes_df, VOTING_METHODS), f"{output}/scorecard"
    )
    return votes_df


def _default_univariate_flags(amounts: Distributions) -> dict[str, Column]:
    fit_functions = {
        "iqr": outliers.fit_fences,
        "zscore": outliers.fit_z_scores,
        "modified_z": outliers.fit_modified_z_scores,
    }
    return {
        method: outliers.is_flagged_by_any(fit_rules(amounts))
        for method, fit_rules in fit_functions.items()
    }


def outlier_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Count the items flagged by each univariate method at its default settings, and by at least two methods."""
    items = read_amounts(spark, source)
    flags_by_method = _default_univariate_flags(Distributions(items, m.AMOUNT_COLUMNS))
    return outliers.summarize_votes(
        outliers.add_outlier_votes(items, flags_by_method),
        dict.fromkeys(flags_by_method, outliers.UNIVARIATE),
    )


def outlier_all_methods(spark: SparkSession, source: str) -> DataFrame:
    """Count the items flagged by each of the five methods at its default settings, and by at least two methods."""
    items = read_amounts(spark, source)
    amounts = Distributions(items, m.AMOUNT_COLUMNS)
    univariate = _default_univariate_flags(amounts)
    forest, lof_df = run_concurrently(
        spark,
        lambda: fit_isolation_forest(amounts),
        lambda: flag_local_outliers(items, amounts),
    )
    multivariate = {
        "isolation_forest": forest.flags(),
        "local_factor": col("is_outlier"),
    }
    method_types = dict.fromkeys(univariate, outliers.UNIVARIATE) | dict.fromkeys(
        multivariate, outliers.MULTIVARIATE
    )
    return outliers.summarize_votes(
        outliers.add_outlier_votes(lof_df, univariate | multivariate), method_types
    )


def outlier_top_prices(
    spark: SparkSession, source: str, tuning: TuningConfig = DEFAULT_TUNING
) -> DataFrame:
    """Return the ten highest-priced items among the consensus outliers."""
    items = m.read_table(spark, source, m.ITEM)
    return dearest_outliers(
        add_amount_outlier_votes(items, Distributions(items, m.AMOUNT_COLUMNS), tuning)
    )


def outlier_iqr_by_category(
    spark: SparkSession, source: str, tuning: TuningConfig = DEFAULT_TUNING
) -> DataFrame:
    """Count price outliers using per-category IQR fences, so that expensive categories aren't mistaken for outliers."""
    tables = m.read_tables(spark, source, [m.ITEM, m.PRODUCT])
    categories = (
        tables[m.PRODUCT]
        .groupBy("product_id")
        .agg(F.min(m.CATEGORY_NAME).alias(m.CATEGORY_NAME))
    )
    items_with_category = lookup(tables[m.ITEM], categories, ["product_id"])
    counts = outliers.count_outliers_by_group(
        items_with_category, "price", m.CATEGORY_NAME, tuning.fence_multiplier
    )
    return counts.withColumnRenamed("value_count", "item_rows")
