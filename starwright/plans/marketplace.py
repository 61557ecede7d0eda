"""Schemas, primary keys, foreign keys and readers for the marketplace tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_timestamp_ntz
from pyspark.sql.types import StructType

from starwright.functions.numbers import nan_as_null
from starwright.functions.times import STANDARD_FORMAT, format_time, parse_time
from starwright.operators.audit import AuditedTable
from starwright.operators.constraints import Field, ForeignKey, TableSchema
from starwright.session import JOIN_SETTINGS, set_defaults
from starwright.sources import files
from starwright.sources.csv_files import read_csv
from starwright.sources.exports import ParsedExport, parse_export
from starwright.sources.landing import Feed, extract_data_lines, scan_landing
from starwright.sources.workspace import materialize

logger = logging.getLogger(__name__)

CUSTOMER = "Customer"
SELLER = "Seller"
CATEGORY = "ProductCategoryName"
PRODUCT = "Product"
ORDER = "Order"
ITEM = "OrderItem"

PURCHASE_TIME = "order_purchase_timestamp"
APPROVAL_TIME = "order_approved_at"
CARRIER_TIME = "order_delivered_carrier_date"
DELIVERY_TIME = "order_delivered_customer_date"
ESTIMATED_DELIVERY_TIME = "order_estimated_delivery_date"
ORDER_TIME_COLUMNS = (
    PURCHASE_TIME,
    APPROVAL_TIME,
    CARRIER_TIME,
    DELIVERY_TIME,
    ESTIMATED_DELIVERY_TIME,
)
# Timestamps that are null until the order reaches the corresponding stage.
PROGRESS_TIME_COLUMNS = (APPROVAL_TIME, CARRIER_TIME, DELIVERY_TIME)
ORDER_COLUMNS = ("order_id", "customer_id", "order_status", *ORDER_TIME_COLUMNS)

SHIPPING_LIMIT = "shipping_limit_date"
ITEM_KEY = ("order_id", "order_item_id")
AMOUNT_COLUMNS = ("price", "freight_value")
# Short names of the amount columns, used to build derived column names.
AMOUNT_SHORT_NAMES = dict(zip(AMOUNT_COLUMNS, ("price", "freight")))
CATEGORY_NAME = "product_category_name"
CATEGORY_TRANSLATION = "product_category_name_english"
# The city and state columns of the tables that have an address.
LOCATION_COLUMNS = {
    CUSTOMER: ("customer_city", "customer_state"),
    SELLER: ("seller_city", "seller_state"),
}
CITY_COLUMNS = {table: city for table, (city, _) in LOCATION_COLUMNS.items()}

# Each of the six tables is stored as raw_<name> or, once cleaned, as cleaned_<name>.
STORAGE_NAMES = {
    CUSTOMER: "customers",
    SELLER: "sellers",
    CATEGORY: "categories",
    PRODUCT: "products",
    ORDER: "orders",
    ITEM: "order_items",
}

# Optional subdirectory for additional part files of the CSV exports, with one feed per storage name.
LANDING_DIR = "landing"

_ORDER_DDL = ", ".join(f"{column} string" for column in ORDER_COLUMNS)

# Schemas of the inputs as exported. Timestamps are strings because they arrive in several formats.
INPUT_SCHEMAS = {
    "raw_customers": (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string,"
        " customer_city string, customer_state string"
    ),
    "raw_sellers": "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string",
    "raw_categories": "line_no bigint, product_category_name string, product_category_name_english string",
    "raw_products": (
        "product_id string, product_category_name string, product_name_lenght int, product_description_lenght int,"
        " product_photos_qty int, product_weight_g int, product_length_cm int, product_height_cm int,"
        " product_width_cm int"
    ),
    "raw_orders": _ORDER_DDL,
    "raw_order_items": (
        "order_id string, order_item_id bigint, product_id string, seller_id string, shipping_limit_date string,"
        " price double, freight_value double"
    ),
    "order_updates": f"update_id bigint, changed_at timestamp_ntz, sent_at timestamp_ntz, {_ORDER_DDL}",
    "csv_lines": "file_name string, line_no bigint, feed string, line_text string",
    "city_aliases": "line_no bigint, spelling string, canonical string",
    "blocked_cities": "city string",
    "state_codes": "state_code string",
}

PRODUCT_CATEGORY_FK = ForeignKey(PRODUCT, CATEGORY_NAME, CATEGORY)
ORDER_CUSTOMER_FK = ForeignKey(ORDER, "customer_id", CUSTOMER)
ITEM_ORDER_FK = ForeignKey(ITEM, "order_id", ORDER)
ITEM_PRODUCT_FK = ForeignKey(ITEM, "product_id", PRODUCT)
ITEM_SELLER_FK = ForeignKey(ITEM, "seller_id", SELLER)
ITEM_FOREIGN_KEYS = (ITEM_ORDER_FK, ITEM_PRODUCT_FK, ITEM_SELLER_FK)
FOREIGN_KEYS = (PRODUCT_CATEGORY_FK, ORDER_CUSTOMER_FK, *ITEM_FOREIGN_KEYS)


def _id_field(name: str) -> Field:
    return Field(name, "string", max_length=50)


def name_field(name: str) -> Field:
    """Return a required string field for a city or category name."""
    return Field(name, "string", max_length=100)


def location_fields(table: str) -> list[Field]:
    """Return the city and state fields of the customer or seller table."""
    city, state = LOCATION_COLUMNS[table]
    return [name_field(city), Field(state, "string", max_length=2)]


# Target schemas of the six tables, with types and constraints. Parent tables precede their children.
RECONCILED_SCHEMAS = {
    schema.name: schema
    for schema in (
        TableSchema(
            CUSTOMER,
            [_id_field("customer_id"), *location_fields(CUSTOMER)],
            ["customer_id"],
        ),
        TableSchema(
            SELLER, [_id_field("seller_id"), *location_fields(SELLER)], ["seller_id"]
        ),
        TableSchema(
            CATEGORY,
            [name_field(CATEGORY_NAME), name_field(CATEGORY_TRANSLATION)],
            [CATEGORY_NAME],
        ),
        TableSchema(
            PRODUCT,
            [_id_field("product_id"), name_field(CATEGORY_NAME)],
            ["product_id"],
            [PRODUCT_CATEGORY_FK],
        ),
        TableSchema(
            ORDER,
            [
                _id_field("order_id"),
                _id_field("customer_id"),
                Field("order_status", "string", required=False, max_length=20),
                *(Field(column, "timestamp_ntz") for column in ORDER_TIME_COLUMNS),
            ],
            ["order_id"],
            [ORDER_CUSTOMER_FK],
        ),
        TableSchema(
            ITEM,
            [
                _id_field("order_id"),
                Field("order_item_id", "bigint"),
                _id_field("product_id"),
                _id_field("seller_id"),
                Field(SHIPPING_LIMIT, "timestamp_ntz"),
                *(Field(column, "double") for column in AMOUNT_COLUMNS),
            ],
            ITEM_KEY,
            ITEM_FOREIGN_KEYS,
        ),
    )
}
TABLES = tuple(RECONCILED_SCHEMAS)


def resolve_input_path(spark: SparkSession, source: str, name: str) -> str:
    """Return an input table's path in ``source``: ``<name>.parquet``, falling back to ``<name>.csv`` with a header."""
    for path in (f"{source}/{name}.parquet", f"{source}/{name}.csv"):
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(f"{source} holds neither {name}.parquet nor {name}.csv")


def read_input_files(
    spark: SparkSession, name: str, table_path: str, paths: list[str]
) -> DataFrame:
    """Read the given ``paths`` of the input table at ``table_path``, replacing NaN with null.

    For CSV exports, malformed lines are dropped and failed casts become null. A warning reports both counts.
    """
    set_defaults(spark, JOIN_SETTINGS)
    if table_path.endswith(".parquet"):
        partition_options = (
            {"basePath": table_path} if files.is_folder(spark, table_path) else {}
        )
        return nan_as_null(
            spark.read.schema(INPUT_SCHEMAS[name])
            .options(**partition_options)
            .parquet(*paths)
        )
    return _get_valid_rows(parse_export(spark, paths, INPUT_SCHEMAS[name]), table_path)


def _get_valid_rows(export: ParsedExport, path: str) -> DataFrame:
    counts = export.counts().first()
    if counts.quarantined_lines or counts.failed_casts:
        logger.warning(
            "%s has faults, which import_csv_exports saves: %s", path, counts.asDict()
        )
    return nan_as_null(export.rows)


def get_landing_feed(source: str, name: str) -> tuple[Feed, str]:
    """Return the feed and landing directory for additional part files of the export ``<name>.csv``."""
    fields = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(INPUT_SCHEMAS[name])
    }
    feed = Feed(name.removeprefix("raw_"), fields)
    return feed, f"{source}/{LANDING_DIR}/feed={feed.name}"


def read_export(
    spark: SparkSession, source: str, name: str, max_record_lines: int | None = None
) -> ParsedExport:
    """Parse the export ``<name>.csv`` and any landed part files. Part files must not contain multiline records."""
    set_defaults(spark, JOIN_SETTINGS)
    export = parse_export(
        spark, f"{source}/{name}.csv", INPUT_SCHEMAS[name], max_record_lines
    )
    feed, landing_path = get_landing_feed(source, name)
    if not files.exists(spark, landing_path):
        return export
    lines_df = materialize(
        extract_data_lines(scan_landing(spark.read, landing_path)), "lines"
    )
    return ParsedExport(
        export.records.unionByName(feed.typed(lines_df).drop("file_name")),
        export.quarantine.unionByName(
            lines_df.filter(~feed.accepts_line()).drop("feed")
        ),
    )


def read_input(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a full table from :data:`INPUT_SCHEMAS`, handling bad data as :func:`read_input_files` does."""
    path = resolve_input_path(spark, source, name)
    if path.endswith(".csv"):
        return _get_valid_rows(read_export(spark, source, name), path)
    return read_input_files(spark, name, path, [path])


def get_used_columns(table: str) -> list[str]:
    """Return the columns that the jobs use. The category lookup table includes ``line_no`` to preserve its order."""
    return (
        ["line_no", *RECONCILED_SCHEMAS[table].columns]
        if table == CATEGORY
        else RECONCILED_SCHEMAS[table].columns
    )


def get_cleaned_path(base_dir: str, table: str) -> str:
    """Return the cleaning job's output path for a table."""
    return f"{base_dir}/cleaned_{STORAGE_NAMES[table]}.csv"


def get_used_schema(table: str) -> StructType:
    """Return the input schema restricted to the columns from :func:`get_used_columns`."""
    input_schema = StructType.fromDDL(INPUT_SCHEMAS[f"raw_{STORAGE_NAMES[table]}"])
    return StructType([input_schema[name] for name in get_used_columns(table)])


def get_time_format_path(base_dir: str) -> str:
    """Return the path of the metadata file in which the cleaning job records the order timestamp format."""
    return f"{get_cleaned_path(base_dir, ORDER)}/_TIME_FORMAT"


def read_cleaned(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read a table written by the cleaning job, converting order timestamps to the standard format."""
    df = read_csv(spark, get_cleaned_path(base_dir, table), get_used_schema(table))
    time_format = (
        files.read_text(spark, get_time_format_path(base_dir))
        if table == ORDER
        else None
    )
    if time_format in (None, STANDARD_FORMAT):
        return df
    return df.withColumns(
        {
            column: format_time(to_timestamp_ntz(column, lit(time_format)))
            for column in ORDER_TIME_COLUMNS
        }
    )


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read the used columns of a raw marketplace table, falling back to the cleaned table if it is absent."""
    try:
        return read_input(spark, source, f"raw_{STORAGE_NAMES[table]}").select(
            *get_used_columns(table)
        )
    except FileNotFoundError:
        if files.exists(spark, get_cleaned_path(source, table)):
            return read_cleaned(spark, source, table)
        raise


def read_tables(
    spark: SparkSession, source: str, tables: Iterable[str] = TABLES
) -> dict[str, DataFrame]:
    """Read the given marketplace tables (all six by default) into a dict keyed by table name."""
    return {table: read_table(spark, source, table) for table in tables}


def start_audit_trail(frame: DataFrame, table: str) -> AuditedTable:
    """Start an audit trail for a marketplace table, identifying rows by their primary key."""
    return AuditedTable.of(frame, table, RECONCILED_SCHEMAS[table].primary_key)


def read_audited(
    spark: SparkSession, source: str, tables: Iterable[str] = TABLES
) -> dict[str, AuditedTable]:
    """Read tables with :func:`read_tables` and start an audit trail for each, ready for cleaning."""
    return {
        table: start_audit_trail(df, table)
        for table, df in read_tables(spark, source, tables).items()
    }


def parse_time_columns(frame: DataFrame) -> dict[str, Column]:
    """Return expressions that parse string-typed order timestamps and shipping limits; invalid values become null."""
    string_columns = [
        name
        for name, dtype in frame.dtypes
        if name in (*ORDER_TIME_COLUMNS, SHIPPING_LIMIT) and dtype == "string"
    ]
    return {name: parse_time(col(name)) for name in string_columns}


def with_parsed_times(frame: DataFrame) -> DataFrame:
    """Replace string timestamp columns with their parsed values from :func:`parse_time_columns`."""
    return frame.withColumns(parse_time_columns(frame))


def prepend_table_name(frame: DataFrame, table: str) -> DataFrame:
    """Add ``table_name`` as the first column."""
    return frame.select(lit(table).alias("table_name"), "*")


def row_key_columns(table: str) -> list[Column]:
    """Return the key columns for multi-table reports: ``row_key`` and ``order_item_id`` (null except for items)."""
    item_id = col("order_item_id") if table == ITEM else lit(None).cast("long")
    return [
        col(RECONCILED_SCHEMAS[table].primary_key[0]).alias("row_key"),
        item_id.alias("order_item_id"),
    ]
