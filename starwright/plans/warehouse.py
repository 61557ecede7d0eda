"""Warehouse jobs that build eight dimensions and a fact table from six raw or cleaned source tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, zeroifnull

from starwright.operators.constraints import count_violations
from starwright.operators.joins import lookup, stack, skew_aware_left_join
from starwright.operators.star import Dimension, DimensionMembers
from starwright.plans import marketplace as m
from starwright.plans import sales_star
from starwright.plans.sales_star import FACT_TABLE, SALES_STAR
from starwright.session import map_concurrently, run_concurrently
from starwright.sources.csv_files import read_csv, write_csv, write_report
from starwright.sources.parquet import write_table
from starwright.sources.snapshots import Layout, Manifest, Snapshot, VersionedTables
from starwright.sources.workspace import new_scratch_path, scratch_scope

STAR_LAYOUTS = {schema.name: Layout(schema.ddl) for schema in SALES_STAR.schemas}

_LOCATION_COLUMNS = (*m.LOCATION_COLUMNS[m.CUSTOMER], *m.LOCATION_COLUMNS[m.SELLER])
WIDE_COLUMNS = (
    *m.ITEM_KEY,
    *("product_id", "seller_id", "customer_id", "order_status", m.CATEGORY_NAME),
    *_LOCATION_COLUMNS,
    *m.ORDER_TIME_COLUMNS,
    *m.AMOUNT_COLUMNS,
)


def _write_star(
    tables: Mapping[str, DataFrame], fact_groups_df: DataFrame, output: str
) -> dict[str, DataFrame]:
    with VersionedTables(fact_groups_df.sparkSession, output, STAR_LAYOUTS).publishing(
        "full build", Manifest()
    ) as draft:
        return SALES_STAR.load(
            sales_star.build_facts(fact_groups_df),
            draft.append,
            sales_star.build_category_members(tables),
        )


def build_star(
    spark: SparkSession, source: str, output: str | None = None
) -> dict[str, DataFrame]:
    """Atomically publish the nine star schema tables as the next version in ``output``, and return the stored tables."""
    with scratch_scope(spark):
        tables = m.read_tables(spark, source)
        return _write_star(
            tables,
            sales_star.fact_groups(tables),
            output or new_scratch_path(spark, "warehouse"),
        )


def read_star_snapshot(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Read the nine star schema tables from a snapshot."""
    return {name: snapshot.read(name) for name in STAR_LAYOUTS}


def read_star(
    spark: SparkSession, path: str, version: int | None = None
) -> dict[str, DataFrame]:
    """Read the star schema tables at the current or given version, whether published by a full build or a refresh."""
    store = VersionedTables(spark, path, STAR_LAYOUTS)
    if not store.versions():
        raise FileNotFoundError(f"No star has been published in {path}")
    return read_star_snapshot(store.snapshot(version))


def describe_star(star: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, plus the surrogate key range for dimensions and amount totals for the fact table."""
    columns_by_table = {
        dimension.name: [col(dimension.id_column).alias("id")]
        for dimension in SALES_STAR.dimensions
    }
    columns_by_table[FACT_TABLE] = m.AMOUNT_COLUMNS
    table_dfs = [
        m.prepend_table_name(star[name].select(lit(1).alias("row"), *columns), name)
        for name, columns in columns_by_table.items()
    ]
    # Add one placeholder row per table so that empty tables still appear in the result.
    placeholders_df = (
        star[FACT_TABLE]
        .sparkSession.range(1)
        .select(explode(lit(list(columns_by_table))).alias("table_name"))
    )
    return (
        stack([*table_dfs, placeholders_df], fill=True)
        .groupBy("table_name")
        .agg(
            count("row").alias("row_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            *(
                F.sum(column).alias(f"{short_name}_total")
                for column, short_name in m.AMOUNT_SHORT_NAMES.items()
            ),
        )
    )


def build_star_schema(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build and validate the star schema; return the row count, id range and totals of each of its nine tables.

    Publishes the tables as a new version for :func:`read_star`, and writes ``reconciliation`` (rows excluded or
    deduplicated on the fact key) and ``constraint_violations``. If a fact's surrogate key cannot be resolved, raises
    ``ConstraintError`` and the previous version stays current.
    """
    output = output or new_scratch_path(spark, "warehouse")
    with scratch_scope(spark):
        tables = m.read_tables(spark, source)
        fact_groups_df = sales_star.fact_groups(tables)
        star, _ = run_concurrently(
            spark,
            lambda: _write_star(tables, fact_groups_df, output),
            lambda: write_report(
                sales_star.summarize_load_outcomes(fact_groups_df),
                f"{output}/reconciliation",
                "outcome",
            ),
        )
    violations_df = count_violations(star, SALES_STAR.schemas)
    write_report(
        violations_df,
        f"{output}/constraint_violations",
        "table_name",
        "column_name",
        "constraint_kind",
    )
    return describe_star(star)


def export_star_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the star schema and export each table as ``<table>.csv`` for bulk loading; return stats of the exported data."""
    output = output or new_scratch_path(spark, "export")
    star = build_star(spark, source)

    def export_table(name: str) -> DataFrame:
        write_csv(star[name], f"{output}/{name}.csv")
        return read_csv(spark, f"{output}/{name}.csv", star[name].schema)

    return describe_star(dict(zip(star, map_concurrently(spark, export_table, star))))


def warehouse_violations(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the star schema and count the constraint violations in the written tables."""
    return count_violations(build_star(spark, source, output), SALES_STAR.schemas)


def fact_table(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the star schema, and return the facts joined to the natural keys of all eight dimensions."""
    joined_df = SALES_STAR.joined(
        build_star(spark, source, output), *SALES_STAR.dimensions
    )
    return joined_df.select(
        *SALES_STAR.fact_schema.columns,
        m.CATEGORY_NAME,
        *_LOCATION_COLUMNS,
        *m.ORDER_TIME_COLUMNS,
    )


def fact_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile source items with the fact table, reporting row counts and amounts per load outcome."""
    return sales_star.reconcile(m.read_tables(spark, source))


def warehouse_base(spark: SparkSession, source: str) -> DataFrame:
    """Denormalize the items that have an order into one wide table; duplicate parent keys cause join fan-out."""
    tables = m.read_tables(
        spark, source, [m.ITEM, m.ORDER, m.PRODUCT, m.CUSTOMER, m.SELLER]
    )
    joined_tables = {
        m.ITEM: tables[m.ITEM],
        m.ORDER: m.with_parsed_times(tables[m.ORDER]),
    }
    for fk in (m.ORDER_CUSTOMER_FK, m.ITEM_PRODUCT_FK, m.ITEM_SELLER_FK):
        joined_tables[fk.child] = skew_aware_left_join(
            joined_tables[fk.child], tables[fk.parent], [fk.column]
        )
    return lookup(
        joined_tables[m.ITEM], joined_tables[m.ORDER], ["order_id"], "inner"
    ).select(*WIDE_COLUMNS)


def _filter_referenced_parents(
    parent_df: DataFrame, child_df: DataFrame, join_key: str
) -> DataFrame:
    return lookup(
        parent_df, child_df.select(join_key).distinct(), [join_key], "left_semi"
    )


def time_dimensions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the five time dimensions for the orders that have items, and return their union."""
    output = output or new_scratch_path(spark, "warehouse")
    tables = m.read_tables(spark, source, [m.ORDER, m.ITEM])
    orders_with_items_df = _filter_referenced_parents(
        m.with_parsed_times(tables[m.ORDER]), tables[m.ITEM], "order_id"
    )
    members = DimensionMembers(sales_star.TIME_DIMENSIONS, orders_with_items_df)

    def write_dimension(dimension: Dimension) -> DataFrame:
        stored_df = write_table(members.of(dimension), f"{output}/{dimension.name}")
        return stored_df.select(
            lit(dimension.name),
            *dimension.key_columns,
            dimension.id_column,
            *dimension.calendar_columns,
        ).toDF("dimension", "time_value", "time_id", "time_month", "time_year")

    return stack(map_concurrently(spark, write_dimension, sales_star.TIME_DIMENSIONS))


def location_dimensions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the location dimensions for the customers and sellers with at least one order item; return their union."""
    output = output or new_scratch_path(spark, "warehouse")
    tables = m.read_tables(spark, source, [m.ITEM, m.ORDER, m.CUSTOMER, m.SELLER])
    orders_df = tables[m.ORDER]
    items_df = tables[m.ITEM]
    customers_df = _filter_referenced_parents(
        tables[m.CUSTOMER],
        _filter_referenced_parents(orders_df, items_df, "order_id"),
        "customer_id",
    )
    sellers_df = _filter_referenced_parents(
        tables[m.SELLER],
        _filter_referenced_parents(items_df, orders_df, "order_id"),
        "seller_id",
    )

    def write_dimension(dimension: Dimension, df: DataFrame) -> DataFrame:
        stored_df = write_table(dimension.members(df), f"{output}/{dimension.name}")
        labeled_df = stored_df.select(
            lit(dimension.name), *dimension.key_columns, dimension.id_column
        )
        return labeled_df.toDF("dimension", "city", "state", "location_id")

    return stack(
        run_concurrently(
            spark,
            lambda: write_dimension(sales_star.DIM_CUSTOMER_LOCATION, customers_df),
            lambda: write_dimension(sales_star.DIM_SELLER_LOCATION, sellers_df),
        )
    )


def category_dimension(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the category dimension from the full category table, and return each category with its product row count."""
    output = output or new_scratch_path(spark, "warehouse")
    tables = m.read_tables(spark, source, [m.CATEGORY, m.PRODUCT])
    dimension = sales_star.DIM_CATEGORY
    members_df = dimension.members(
        sales_star.build_category_members(tables)[dimension.name]
    )
    product_counts_df = (
        tables[m.PRODUCT].groupBy(m.CATEGORY_NAME).agg(count("*").alias("product_rows"))
    )
    joined_df = lookup(
        write_table(members_df, f"{output}/{dimension.name}"),
        product_counts_df,
        [m.CATEGORY_NAME],
    )
    return joined_df.withColumn("product_rows", zeroifnull("product_rows"))
