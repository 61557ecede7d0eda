"""Cleaning steps for the marketplace data. Each takes audited tables keyed by name and returns the updated tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, format_string, isnull

from starwright.functions.logic import any_null, is_true
from starwright.functions.text import is_name
from starwright.operators import deletion, repairs
from starwright.operators.audit import AuditedTable
from starwright.operators.constraints import find_orphan_values
from starwright.operators.deletion import Tables
from starwright.operators.imputation import impute_mean_timestamps
from starwright.operators.joins import add_membership_flag, lookup
from starwright.operators.matching import find_corrections
from starwright.operators.numbering import add_row_numbers
from starwright.operators.profiling import Distributions
from starwright.plans import marketplace as m
from starwright.plans.amount_outliers import VOTING_METHODS, add_amount_outlier_votes
from starwright.plans.tuning import DEFAULT_TUNING, TuningConfig
from starwright.session import run_concurrently
from starwright.sources.workspace import materialize

# Names of the deletion steps as recorded in the audit log.
PROMOTE_OR_DROP = "category_promote_or_drop"
INVALID_CUSTOMERS = "delete_invalid_customers"
BLOCKED_SELLERS = "delete_blocked_sellers"
SHIPPED_BEFORE_PURCHASE = "delete_shipped_before_purchase"
CANCELED_ORDERS = "delete_canceled_orders"
INCOMPLETE_ORDERS = "delete_incomplete_orders"
UNCATEGORIZED_PRODUCTS = "delete_uncategorized_products"
CATEGORY_DEDUPE = "category_dedupe"

SHIPPED_EARLY_REASON = "handed to the carrier before the purchase"
_BLOCKED_REASON = "city is on the deny list"
_UNCATEGORIZED_REASON = "has no category"
BOTH_RULES_REASON = "outlier by fences and modified z-score"

# Columns that winsorization adds to the items table.
RAW_AMOUNT_COLUMNS = tuple(f"{name}_before" for name in m.AMOUNT_SHORT_NAMES.values())
VOTE_COLUMNS = (*RAW_AMOUNT_COLUMNS, *VOTING_METHODS, "votes", "is_outlier")

# Minimum number of products for an unknown category to be treated as valid.
MIN_PROMOTION_COUNT = 2
# A timestamp that incorrectly precedes the carrier handoff is reset to the handoff time plus this offset.
CARRIER_MARGINS = {
    m.DELIVERY_TIME: timedelta(hours=1),
    m.ESTIMATED_DELIVERY_TIME: timedelta(days=1),
}


def find_category_corrections(
    tables: Tables, tuning: TuningConfig = DEFAULT_TUNING
) -> DataFrame:
    """Fuzzy-match misspelled product categories to the category table; return each match and its similarity."""
    valid_names = tables[m.CATEGORY].rows.select(m.CATEGORY_NAME)
    return find_corrections(
        tables[m.PRODUCT].rows, m.CATEGORY_NAME, valid_names, tuning.similarity_cutoff
    )


def find_unknown_categories(tables: Tables) -> DataFrame:
    """Return the product categories missing from the category table, each with its ``row_count``."""
    orphans = find_orphan_values(
        tables[m.PRODUCT].rows, tables[m.CATEGORY].rows, m.PRODUCT_CATEGORY_FK
    )
    return materialize(
        orphans.withColumnRenamed("orphan_value", m.CATEGORY_NAME), "unknown-categories"
    )


def add_promoted_categories(
    categories: AuditedTable, unknown_categories: DataFrame
) -> AuditedTable:
    """Append recurring unknown categories in code point order, using each name as its own translation."""
    last_row = (
        categories.rows.select("line_no").orderBy(desc("line_no")).dropna().first()
    )
    recurring = unknown_categories.filter(col("row_count") >= MIN_PROMOTION_COUNT)
    new_rows = add_row_numbers(
        recurring, "line_no", last_row.line_no + 1 if last_row else 1, [m.CATEGORY_NAME]
    )
    new_rows = new_rows.withColumn(m.CATEGORY_TRANSLATION, col(m.CATEGORY_NAME))
    reason = format_string("unknown category of %d products", "row_count")
    return categories.append(PROMOTE_OR_DROP, new_rows, reason)


def drop_singleton_category_products(
    products: AuditedTable, unknown_categories: DataFrame
) -> AuditedTable:
    """Delete products whose unknown category occurs only once."""
    singletons = unknown_categories.filter(
        col("row_count") < MIN_PROMOTION_COUNT
    ).select(m.CATEGORY_NAME)
    flagged = products.transform(
        lambda df: add_membership_flag(df, singletons, "_one_off")
    )
    reason = "no other product has its unknown category"
    return flagged.remove_where(PROMOTE_OR_DROP, col("_one_off"), reason).drop(
        "_one_off"
    )


def _drop_products(tables: Tables, unknown_categories: DataFrame) -> Tables:
    products = drop_singleton_category_products(tables[m.PRODUCT], unknown_categories)
    dropped = products.removed().filter(col("removed_in") == PROMOTE_OR_DROP)
    tables = deletion.delete_descendants(
        {**tables, m.PRODUCT: products}, PROMOTE_OR_DROP, dropped, [m.ITEM_PRODUCT_FK]
    )
    if tables[m.ITEM].lost_rows_in(PROMOTE_OR_DROP):
        tables = deletion.delete_childless_parents(
            tables, PROMOTE_OR_DROP, m.ITEM_ORDER_FK
        )
    return tables


def promote_or_drop_categories(tables: Tables) -> Tables:
    """Add recurring unknown categories to the category table, and delete products in singleton unknown categories.

    The delete cascades to their items. If any items are deleted, all orders without items are deleted too.
    """
    unknown_categories = find_unknown_categories(tables)
    categories, updated_tables = run_concurrently(
        unknown_categories.sparkSession,
        lambda: add_promoted_categories(tables[m.CATEGORY], unknown_categories),
        lambda: _drop_products(tables, unknown_categories),
    )
    return {**updated_tables, m.CATEGORY: categories}


def repair_seller_cities(tables: Tables) -> Tables:
    """Strip state suffixes, annotations and incorrect accents from seller cities."""
    return {
        **tables,
        m.SELLER: repairs.repair_place_names(tables[m.SELLER], "seller_city"),
    }


def has_invalid_city() -> Column:
    """Return a predicate for customers whose city is null or not a valid name."""
    return ~is_true(is_name(col("customer_city")))


def drop_customers_with_invalid_city(customers: AuditedTable) -> AuditedTable:
    """Delete customers without a valid city."""
    return customers.remove_where(
        INVALID_CUSTOMERS, has_invalid_city(), "city is missing or no name"
    )


def delete_invalid_customers(tables: Tables) -> Tables:
    """Delete customers without a valid city, cascading to their orders and order items."""
    customers = tables[m.CUSTOMER]
    fk_path = [m.ORDER_CUSTOMER_FK, m.ITEM_ORDER_FK]
    tables = deletion.delete_descendants(
        tables, INVALID_CUSTOMERS, customers.rows.filter(has_invalid_city()), fk_path
    )
    return {**tables, m.CUSTOMER: drop_customers_with_invalid_city(customers)}


def find_blocked_sellers(sellers: DataFrame, blocked_cities: DataFrame) -> DataFrame:
    """Return the seller rows whose city exactly matches a deny list entry."""
    return lookup(
        sellers, blocked_cities.toDF("seller_city"), ["seller_city"], "left_semi"
    )


def drop_blocked_sellers(
    sellers: AuditedTable, blocked_cities: DataFrame
) -> AuditedTable:
    """Delete all rows of a seller if any of them has a blocked city."""
    blocked_ids = find_blocked_sellers(sellers.rows, blocked_cities).select("seller_id")
    return sellers.remove_keys(BLOCKED_SELLERS, blocked_ids, _BLOCKED_REASON)


def delete_blocked_sellers(tables: Tables, blocked_cities: DataFrame) -> Tables:
    """Delete sellers with a blocked city and their items. If any seller matches, also delete orders without items."""
    blocked_sellers = find_blocked_sellers(tables[m.SELLER].rows, blocked_cities)
    if blocked_sellers.dropna(subset="seller_id").isEmpty():
        return tables
    tables = deletion.delete_by_parent_keys(
        tables, BLOCKED_SELLERS, blocked_sellers, _BLOCKED_REASON, m.ITEM_SELLER_FK
    )
    return deletion.delete_childless_parents(tables, BLOCKED_SELLERS, m.ITEM_ORDER_FK)


def normalize_order_dates(tables: Tables) -> Tables:
    """Normalize the order timestamps to a single format. The columns must still be strings."""
    return {
        **tables,
        m.ORDER: repairs.normalize_dates(tables[m.ORDER], m.ORDER_TIME_COLUMNS),
    }


def parse_order_times(tables: Tables) -> Tables:
    """Parse the order time strings into timestamps, as required by the steps that compare or impute them."""
    return {**tables, m.ORDER: tables[m.ORDER].transform(m.with_parsed_times)}


def is_shipped_before_purchase() -> Column:
    """Return a predicate for orders handed to the carrier before purchase. Requires parsed timestamps."""
    return col(m.CARRIER_TIME) < col(m.PURCHASE_TIME)


def delete_shipped_before_purchase(tables: Tables) -> Tables:
    """Delete all rows and items of an order if any of its rows has a carrier time before the purchase time."""
    invalid_orders = m.with_parsed_times(tables[m.ORDER].rows).filter(
        is_shipped_before_purchase()
    )
    return deletion.delete_by_parent_keys(
        tables,
        SHIPPED_BEFORE_PURCHASE,
        invalid_orders,
        SHIPPED_EARLY_REASON,
        m.ITEM_ORDER_FK,
    )


def is_canceled() -> Column:
    """Return a predicate for orders whose status is exactly ``canceled``."""
    return col("order_status") == "canceled"


def drop_canceled_orders(orders: AuditedTable) -> AuditedTable:
    """Delete canceled order rows."""
    return orders.remove_where(CANCELED_ORDERS, is_canceled(), "canceled")


def delete_canceled_orders(tables: Tables) -> Tables:
    """Delete canceled order rows, then any orphaned items."""
    tables = {**tables, m.ORDER: drop_canceled_orders(tables[m.ORDER])}
    return deletion.delete_orphan_rows(tables, CANCELED_ORDERS, m.ITEM_ORDER_FK)


def impute_order_times(tables: Tables) -> Tables:
    """Impute missing approval, carrier and delivery times with the mean timestamp for the order's status."""
    orders = parse_order_times(tables)[m.ORDER]
    return {
        **tables,
        m.ORDER: impute_mean_timestamps(
            orders, m.PROGRESS_TIME_COLUMNS, "order_status"
        ),
    }


def drop_incomplete_orders(orders: AuditedTable) -> AuditedTable:
    """Delete order rows with a null value or an unparseable timestamp."""
    required_columns = [
        *m.ORDER_COLUMNS,
        *m.parse_time_columns(orders.all_rows).values(),
    ]
    return orders.remove_where(
        INCOMPLETE_ORDERS, any_null(required_columns), "a value is missing"
    )


def delete_incomplete_orders(tables: Tables) -> Tables:
    """Delete order rows with a null value or an unparseable timestamp, then any orphaned items."""
    tables = {**tables, m.ORDER: drop_incomplete_orders(tables[m.ORDER])}
    return deletion.delete_orphan_rows(tables, INCOMPLETE_ORDERS, m.ITEM_ORDER_FK)


def drop_uncategorized_products(products: AuditedTable) -> AuditedTable:
    """Delete products without a category."""
    return products.remove_where(
        UNCATEGORIZED_PRODUCTS, isnull(m.CATEGORY_NAME), _UNCATEGORIZED_REASON
    )


def delete_uncategorized_products(tables: Tables) -> Tables:
    """Delete products without a category, their items, and all orders without items."""
    step = UNCATEGORIZED_PRODUCTS
    tables = deletion.delete_cascading(
        tables,
        step,
        isnull(m.CATEGORY_NAME),
        _UNCATEGORIZED_REASON,
        [m.ITEM_PRODUCT_FK],
    )
    return deletion.delete_childless_parents(tables, step, m.ITEM_ORDER_FK)


def _get_city_columns(tables: Tables) -> list[tuple[str, str]]:
    return [(name, column) for name, column in m.CITY_COLUMNS.items() if name in tables]


def standardize_cities(tables: Tables) -> Tables:
    """Trim and title-case the cities in the customer and seller tables, where present."""
    standardized = {
        name: repairs.standardize_strings(tables[name], [column], "title")
        for name, column in _get_city_columns(tables)
    }
    return {**tables, **standardized}


def canonicalize_cities(tables: Tables, aliases: DataFrame) -> Tables:
    """Replace known aliases of customer and seller cities with their canonical names."""
    return {
        **tables,
        **{
            name: repairs.canonicalize(tables[name], column, aliases)
            for name, column in _get_city_columns(tables)
        },
    }


def normalize_category_labels(tables: Tables) -> Tables:
    """Normalize labels in the product and category tables, where present, using the same rule so they still join."""
    label_columns = {
        m.PRODUCT: [m.CATEGORY_NAME],
        m.CATEGORY: [m.CATEGORY_NAME, m.CATEGORY_TRANSLATION],
    }
    normalized = {
        name: repairs.normalize_labels(tables[name], label_columns[name])
        for name in label_columns
        if name in tables
    }
    return {**tables, **normalized}


def winsorize_items(
    items: AuditedTable, tuning: TuningConfig = DEFAULT_TUNING
) -> tuple[AuditedTable, repairs.Bounds]:
    """Clip both amounts of items voted as outliers; return the items with :data:`VOTE_COLUMNS`, and the bounds."""
    distributions = Distributions(
        items.rows, m.AMOUNT_COLUMNS, low=tuning.winsor_low, high=tuning.winsor_high
    )
    items = items.with_columns(
        dict(zip(RAW_AMOUNT_COLUMNS, map(col, m.AMOUNT_COLUMNS)))
    )
    with_votes = items.transform(
        lambda df: add_amount_outlier_votes(df, distributions, tuning)
    )
    bounds = {
        column: (stats.low, stats.high)
        for column, stats in distributions.quartiles.items()
    }
    is_outlier = col("is_outlier")
    flagged_by_both = col("by_iqr") & col("by_modified_z")
    clipped = repairs.winsorize(
        with_votes, bounds, is_outlier & flagged_by_both, BOTH_RULES_REASON
    )
    return (
        repairs.winsorize(
            clipped, bounds, is_outlier & ~flagged_by_both, "outlier by vote"
        ),
        bounds,
    )


def repair_chronology(tables: Tables) -> Tables:
    """Repair order timestamps that are out of sequence relative to the carrier handoff."""
    orders = parse_order_times(tables)[m.ORDER]
    return {
        **tables,
        m.ORDER: repairs.repair_time_order(
            orders, m.CARRIER_TIME, [m.APPROVAL_TIME], CARRIER_MARGINS
        ),
    }


def dedupe_categories(tables: Tables, count_as: str | None = None) -> Tables:
    """Deduplicate categories by name, keeping the lowest ``line_no``; ``count_as`` names a duplicate count column."""
    categories = tables[m.CATEGORY]
    duplicate_stats = categories.rows.groupBy(m.CATEGORY_NAME).agg(
        F.min("line_no").alias("_first_line"),
        (count("*") - 1).alias(count_as or "_others"),
    )
    with_stats = categories.transform(
        lambda df: lookup(df, duplicate_stats, [m.CATEGORY_NAME], nulls_match=True)
    )
    deduplicated = with_stats.remove_where(
        CATEGORY_DEDUPE,
        col("line_no") > col("_first_line"),
        f"repeats {m.CATEGORY_NAME}",
    )
    return {**tables, m.CATEGORY: deduplicated.drop("_first_line", "_others")}
