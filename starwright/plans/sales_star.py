"""The sales star schema: its eight dimensions and the logic that builds facts from order items."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from starwright.functions.logic import any_null, first_matching_label, is_true
from starwright.operators.constraints import Field, ForeignKey
from starwright.operators.duplicates import count_row_occurrences
from starwright.operators.joins import (
    fan_out,
    add_membership_flag,
    lookup,
    is_duplicate_candidate,
    add_placeholder_parents,
    compact_join_key,
    stack,
)
from starwright.operators.star import Dimension, StarSchema
from starwright.plans import marketplace as m
from starwright.sources.parquet import ZSTD_OPTIONS
from starwright.sources.workspace import materialize

FACT_TABLE = "FactTable"


def _build_time_dimension(name: str, time_column: str, prefix: str) -> Dimension:
    return Dimension(
        name,
        [Field(time_column, "timestamp_ntz")],
        first_id=100_000,
        calendar_prefix=prefix,
    )


DIM_CATEGORY = Dimension(
    "ProductCategories",
    [m.name_field(m.CATEGORY_NAME)],
    first_id=1000,
    attributes=[m.name_field(m.CATEGORY_TRANSLATION)],
)
DIM_CUSTOMER_LOCATION = Dimension(
    "CustomerInformation", m.location_fields(m.CUSTOMER), first_id=200_000
)
DIM_SELLER_LOCATION = Dimension(
    "SellerInformation", m.location_fields(m.SELLER), first_id=300_000
)
DIM_PURCHASE_TIME = _build_time_dimension(
    "PurchaseTimestamps", m.PURCHASE_TIME, "order_purchase"
)
DIM_APPROVAL_TIME = _build_time_dimension(
    "ApprovalDates", m.APPROVAL_TIME, "order_approved_at"
)
DIM_CARRIER_TIME = _build_time_dimension(
    "DeliveredCarrierDates", m.CARRIER_TIME, "order_delivered_carrier"
)
DIM_DELIVERY_TIME = _build_time_dimension(
    "ActualDeliveryDates", m.DELIVERY_TIME, "order_delivered_customer"
)
DIM_ESTIMATED_DELIVERY_TIME = _build_time_dimension(
    "EstimatedDeliveryDates", m.ESTIMATED_DELIVERY_TIME, "order_estimated_delivery"
)

TIME_DIMENSIONS = (
    DIM_PURCHASE_TIME,
    DIM_APPROVAL_TIME,
    DIM_CARRIER_TIME,
    DIM_DELIVERY_TIME,
    DIM_ESTIMATED_DELIVERY_TIME,
)

SALES_STAR = StarSchema(
    FACT_TABLE,
    dimensions=(
        DIM_CATEGORY,
        DIM_DELIVERY_TIME,
        DIM_CUSTOMER_LOCATION,
        DIM_SELLER_LOCATION,
        DIM_PURCHASE_TIME,
        DIM_ESTIMATED_DELIVERY_TIME,
        DIM_APPROVAL_TIME,
        DIM_CARRIER_TIME,
    ),
    degenerate=[Field("order_item_id", "bigint")],
    measures=[Field(amount, "double") for amount in m.AMOUNT_COLUMNS],
    # Second-precision time dimensions are too large to broadcast. All items of an order share the same timestamps.
    bundles=[TIME_DIMENSIONS],
)

# Finding each group's first row sorts by the group key, which is fastest with a high-cardinality leading column.
_GROUP_KEY = (
    m.PURCHASE_TIME,
    *(column for column in SALES_STAR.grain if column != m.PURCHASE_TIME),
    "outcome",
)


def build_category_members(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the category dimension members: every name in the lookup table, sold or not, with its first translation."""
    first_translation = min_by(m.CATEGORY_TRANSLATION, "line_no").alias(
        m.CATEGORY_TRANSLATION
    )
    return {
        DIM_CATEGORY.name: tables[m.CATEGORY]
        .groupBy(m.CATEGORY_NAME)
        .agg(first_translation)
    }


def _versions(tables: Mapping[str, DataFrame], table: str) -> DataFrame:
    """Return the distinct rows of a parent table, each with its occurrence count in ``<table>_copies``.

    An order id can have any number of versions, so orders get placeholder rows for a skew join that splits hot keys
    on both sides.
    """
    rows = m.with_parsed_times(tables[table]).drop("order_status")
    primary_key = m.RECONCILED_SCHEMAS[table].primary_key
    counted_df = count_row_occurrences(rows, primary_key, f"{table}_copies")
    return (
        add_placeholder_parents(tables[m.ITEM], counted_df, primary_key)
        if table == m.ORDER
        else counted_df
    )


def candidate_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join every item to each version of its order, product, customer and seller, and label rejected rows.

    ``outcome`` holds the rejection reason, or null for rows that qualify as facts. Duplicate parent rows would fan
    out an item, so they are joined only once and ``copies`` holds the number of joined rows that each row represents.
    """
    category_names_df = tables[m.CATEGORY].select(m.CATEGORY_NAME).distinct()
    products = add_membership_flag(
        _versions(tables, m.PRODUCT), category_names_df, "known_category"
    )
    orders = lookup(
        _versions(tables, m.ORDER), _versions(tables, m.CUSTOMER), ["customer_id"]
    )
    # Join the wide order rows last so that they go through a single shuffle together with the items.
    rows = lookup(tables[m.ITEM], products, ["product_id"])
    rows = lookup(rows, _versions(tables, m.SELLER), ["seller_id"])
    rows = fan_out(rows, orders, ["order_id"])
    outcome = first_matching_label(
        {
            "no_order": isnull(f"{m.ORDER}_copies"),
            "no_category": ~is_true(col("known_category")),
            "no_location": any_null(
                [*m.LOCATION_COLUMNS[m.CUSTOMER], *m.LOCATION_COLUMNS[m.SELLER]]
            ),
            "no_time": any_null(m.ORDER_TIME_COLUMNS),
            "no_amount": any_null(m.AMOUNT_COLUMNS),
        }
    )
    copies = math.prod(
        coalesce(f"{parent}_copies", lit(1))
        for parent in (m.ORDER, m.PRODUCT, *m.LOCATION_COLUMNS)
    )
    # Null out the keys of rejected rows so that grouping by the grain aggregates them per outcome.
    key_columns = [
        when(isnull("outcome"), col(column)).alias(column)
        for column in (*SALES_STAR.grain, "order_id")
    ]
    return rows.withColumn("outcome", outcome).select(
        *key_columns, "outcome", *m.AMOUNT_COLUMNS, copies.alias("copies")
    )


def _row_contributions() -> dict[str, Column]:
    """Return a single row's contribution to each total."""
    return {
        "row_count": lit(1),
        "price_total": col("price"),
        "freight_total": col("freight_value"),
    }


def _aggregate_by_grain(candidates_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Group by grain or rejection reason, returning the first row's amounts and the totals over all rows."""
    first_row = F.min(struct("order_id", *m.AMOUNT_COLUMNS))
    totals = [
        zeroifnull(F.sum(col("copies") * value)).alias(name)
        for name, value in _row_contributions().items()
    ]
    return candidates_df.groupBy(*_GROUP_KEY, *extra_keys).agg(
        *(first_row[name].alias(name) for name in m.AMOUNT_COLUMNS), *totals
    )


def _materialize_grain_groups(candidates_df: DataFrame) -> DataFrame:
    """Materialize :func:`_aggregate_by_grain`. Most rows are unique at their grain and skip the shuffle."""
    rows = materialize(
        candidates_df.select(*_GROUP_KEY, "order_id", *m.AMOUNT_COLUMNS, "copies"),
        "candidates",
        **ZSTD_OPTIONS,
    )
    may_be_duplicate = is_duplicate_candidate(rows, _GROUP_KEY)
    totals = [
        zeroifnull(col("copies") * value).alias(name)
        for name, value in _row_contributions().items()
    ]
    unique_df = rows.filter(~may_be_duplicate).select(
        *_GROUP_KEY, *m.AMOUNT_COLUMNS, *totals
    )
    return materialize(
        _aggregate_by_grain(rows.filter(may_be_duplicate)), "facts"
    ).unionByName(unique_df)


def fact_groups(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Group and materialize the joined items for reuse by :func:`build_facts` and :func:`summarize_load_outcomes`."""
    return _materialize_grain_groups(candidate_rows(tables))


def build_facts(groups: DataFrame) -> DataFrame:
    """Return one complete row per grain key: the first when sorted by order id, price and freight.

    The grain excludes the order id, so matching items from orders with the same timestamps and locations are
    deduplicated into one fact.
    """
    return groups.filter(isnull("outcome")).select(*SALES_STAR.grain, *m.AMOUNT_COLUMNS)


def _join_complete_parents(
    rows: DataFrame, parents: Mapping[str, DataFrame], *foreign_keys: ForeignKey
) -> DataFrame:
    """Inner join ``rows`` on each foreign key to the distinct parent rows that have every value a fact requires."""
    category_names_df = parents[m.CATEGORY].select(m.CATEGORY_NAME)
    eligible_parents = {
        **parents,
        m.PRODUCT: lookup(
            parents[m.PRODUCT], category_names_df, [m.CATEGORY_NAME], "left_semi"
        ),
    }
    for key in foreign_keys:
        rows = lookup(
            rows,
            eligible_parents[key.parent].dropna().distinct(),
            [key.column],
            "inner",
        )
    return rows


def _build_facts_from_complete_rows(complete_df: DataFrame) -> DataFrame:
    return build_facts(
        _materialize_grain_groups(
            complete_df.withColumns(
                {"outcome": lit(None).cast("string"), "copies": lit(1)}
            )
        )
    )


def build_facts_from_sales(
    sales: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Run :func:`build_facts` on ``parents`` and items already joined to their orders, with parsed timestamps."""
    rows = sales.dropna(subset=[*m.ORDER_TIME_COLUMNS, *m.AMOUNT_COLUMNS])
    return _build_facts_from_complete_rows(
        _join_complete_parents(
            rows, parents, m.ITEM_PRODUCT_FK, m.ITEM_SELLER_FK, m.ORDER_CUSTOMER_FK
        )
    )


def build_facts_from_orders(
    orders: DataFrame, items: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Run :func:`build_facts` on orders with parsed timestamps, their items, and the other parent tables.

    Every item must belong to one of ``orders``. Orders and items are first joined to their own parents, with a
    compact join key for the order, so neither carries the other's columns through those joins.
    """
    join_key = compact_join_key(orders.select("order_id").distinct())
    # The order id only breaks ties between orders with the same timestamps, so it can be null for all others.
    needs_tiebreaker = is_duplicate_candidate(orders, m.ORDER_TIME_COLUMNS)
    orders = orders.withColumn("_order", join_key).withColumn(
        "order_id", when(needs_tiebreaker, col("order_id"))
    )
    items = items.withColumn("_order", join_key).drop("order_id")
    orders = _join_complete_parents(
        orders.dropna(subset=list(m.ORDER_TIME_COLUMNS)), parents, m.ORDER_CUSTOMER_FK
    )
    items = _join_complete_parents(
        items.dropna(subset=list(m.AMOUNT_COLUMNS)),
        parents,
        m.ITEM_PRODUCT_FK,
        m.ITEM_SELLER_FK,
    )
    return _build_facts_from_complete_rows(lookup(items, orders, ["_order"], "inner"))


def fact_shares(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return rows that sum, per ``order_id``, to its distinct ``fact_keys`` and its deduplicated ``fact_count``."""
    complete_df = candidate_rows(tables).filter(isnull("outcome"))
    keys_df = materialize(
        complete_df.select(*SALES_STAR.grain, "order_id"), "fact-keys", **ZSTD_OPTIONS
    )
    may_be_duplicate = is_duplicate_candidate(keys_df, SALES_STAR.grain)
    shared_keys_df = keys_df.filter(may_be_duplicate).distinct()
    unique_keys_df = keys_df.filter(~may_be_duplicate)
    deduplicated_df = shared_keys_df.groupBy(*SALES_STAR.grain).agg(
        F.min("order_id").alias("order_id")
    )
    metric_dfs = {
        "fact_keys": shared_keys_df.union(unique_keys_df),
        "fact_count": deduplicated_df.union(unique_keys_df),
    }
    return stack(
        (
            rows.select("order_id", lit(1).alias(name))
            for name, rows in metric_dfs.items()
        ),
        fill=True,
    )


def _allocate_totals_by_outcome(
    groups: DataFrame, allocators: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Sum the totals per outcome, using ``allocators`` to split each complete group's totals across more outcomes."""

    def build_allocation(outcome: Column, allocator: Callable[[str], Column]) -> Column:
        return struct(
            outcome.alias("outcome"),
            *(allocator(total).alias(total) for total in _row_contributions()),
        )

    complete_allocations = array(
        *(
            build_allocation(lit(outcome), allocator)
            for outcome, allocator in allocators.items()
        )
    )
    allocations = when(isnull("outcome"), complete_allocations).otherwise(
        array(build_allocation(col("outcome"), col))
    )
    allocated_df = groups.select(inline(allocations)).filter(col("row_count") > 0)
    return allocated_df.groupBy("outcome").agg(
        *(F.sum(total).alias(total) for total in _row_contributions())
    )


def summarize_load_outcomes(groups: DataFrame) -> DataFrame:
    """Sum rows and amounts per outcome: ``loaded``, ``lost_to_key`` (duplicate grain key) or a rejection reason."""
    contributions = _row_contributions()
    return _allocate_totals_by_outcome(
        groups,
        {
            "loaded": contributions.get,
            "lost_to_key": lambda total: col(total) - contributions[total],
        },
    )


def reconcile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Like :func:`summarize_load_outcomes`, but split duplicates into ``repeated`` (same order) and ``collapsed`` (others)."""
    contributions = _row_contributions()
    first_order = F.min(struct("order_id", *m.AMOUNT_COLUMNS, *contributions))
    groups = (
        _aggregate_by_grain(candidate_rows(tables), "order_id")
        .groupBy(*_GROUP_KEY)
        .agg(
            first_order.alias("first_order"),
            *(first_order[name].alias(name) for name in m.AMOUNT_COLUMNS),
            *(F.sum(total).alias(total) for total in contributions),
        )
    )
    allocators = {
        "loaded": contributions.get,
        "repeated": lambda total: col("first_order")[total] - contributions[total],
        "collapsed": lambda total: col(total) - col("first_order")[total],
    }
    return _allocate_totals_by_outcome(groups, allocators)
