"""Synthetic marketplace test tables in which nearly every row is valid."""

from starwright.plans import marketplace as m

ORDER_COUNT = 1000


def build_regular_tables(spark):
    """Build tables with one item per order. Orders 0 and 1 share timestamps, and order 2 is canceled."""
    order_ids_df = spark.range(ORDER_COUNT, numPartitions=2)
    single_row_df = spark.range(1, numPartitions=1)
    timestamp_exprs = [
        f"string(timestampadd(SECOND, greatest(id, 1), TIMESTAMP_NTZ '2018-01-0{day} 00:00:00')) AS {column}"
        for day, column in enumerate(m.ORDER_TIME_COLUMNS, start=1)
    ]
    status_expr = "if(id = 2, 'canceled', 'delivered')"
    tables = {
        m.ORDER: order_ids_df.selectExpr(
            "string(id)", "'c'", status_expr, *timestamp_exprs
        ),
        m.ITEM: order_ids_df.selectExpr(
            "string(id)",
            "1L",
            "'p'",
            "'s'",
            "'2018-01-09 00:00:00'",
            "2000D - id",
            "1D",
        ),
        m.CUSTOMER: single_row_df.selectExpr("'c'", "'Zel'", "'AA'"),
        m.SELLER: single_row_df.selectExpr("'s'", "'Zel'", "'AA'"),
        m.PRODUCT: single_row_df.selectExpr("'p'", "'vuzao'"),
        m.CATEGORY: single_row_df.selectExpr("1L", "'vuzao'", "'tent'"),
    }
    return {name: df.toDF(*m.get_used_columns(name)) for name, df in tables.items()}
