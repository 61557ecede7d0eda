"""Incrementally update the six tables' quality scorecards and their history as deliveries arrive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starwright.operators.running_quality import UpsertSpec, IncrementalAssessment
from starwright.plans import marketplace as m
from starwright.plans.incremental import CHANGE_ORDER
from starwright.plans.ingestion import ITEM_FEED, SELLER_FEED, ingest_feed
from starwright.plans.quality_rules import QualityRuleSet
from starwright.plans.tuning import DEFAULT_TUNING, TuningConfig
from starwright.session import map_concurrently, run_concurrently
from starwright.sources import files
from starwright.sources.landing import Feed, land_lines
from starwright.sources.workspace import new_scratch_path, scratch_scope

UPDATES, STATES = "order_updates", "state_codes"

# Keep the shipping limit as a string so that unparseable values are reported as quality issues.
_FEEDS = {
    m.ITEM: Feed(ITEM_FEED.name, {**ITEM_FEED.fields, m.SHIPPING_LIMIT: "string"}),
    m.SELLER: SELLER_FEED,
}


def open_assessment(spark: SparkSession, path: str) -> IncrementalAssessment:
    """Open the assessment stored at ``path``. Orders are upserted: an order's latest change replaces all its rows."""
    order_upsert_spec = UpsertSpec(
        ["order_id"], dict(zip(CHANGE_ORDER, ("timestamp_ntz", "bigint"), strict=True))
    )
    return IncrementalAssessment(spark, path, {m.ORDER: order_upsert_spec})


def assess_delivery(
    assessment: IncrementalAssessment,
    delivery_name: str,
    delivery_dfs: Mapping[str, DataFrame],
    tuning: TuningConfig = DEFAULT_TUNING,
) -> DataFrame:
    """Apply one delivery to the stored assessment and return the updated scorecards for all six tables.

    ``delivery_dfs`` may contain new rows for any of the six tables, ``order_updates``, and additional ``state_codes``.
    Pass the same ``tuning`` on every call, because earlier rows are not revalidated.
    """
    schemas = {table: m.get_used_schema(table) for table in m.TABLES}
    schemas |= {table: m.INPUT_SCHEMAS[table] for table in (UPDATES, STATES)}
    if unknown_tables := delivery_dfs.keys() - schemas.keys():
        raise ValueError(f"A delivery cannot hold {sorted(unknown_tables)}")
    empty_dfs = {
        table: assessment.store.spark.createDataFrame([], schema).limit(0)
        for table, schema in schemas.items()
    }
    input_dfs = {**empty_dfs, **delivery_dfs}
    table_dfs = {
        table: input_dfs[table].select(*m.RECONCILED_SCHEMAS[table].columns)
        for table in m.TABLES
    }
    updates_df = input_dfs[UPDATES].select(*m.ORDER_COLUMNS, *CHANGE_ORDER)
    table_dfs[m.ORDER] = table_dfs[m.ORDER].unionByName(
        updates_df, allowMissingColumns=True
    )
    rule_set = QualityRuleSet(table_dfs.__getitem__, lambda: input_dfs[STATES], tuning)
    return assessment.apply(
        delivery_name, table_dfs, {table: rule_set.rules(table) for table in m.TABLES}
    )


def _ingest_landed_files(
    spark: SparkSession, source: str, output: str
) -> dict[str, DataFrame]:
    landing_path = f"{output}/{m.LANDING_DIR}"
    land_lines(m.read_input(spark, source, "csv_lines"), landing_path)
    feed_dfs = map_concurrently(
        spark,
        lambda feed: ingest_feed(spark, landing_path, feed, f"{output}/{feed.name}"),
        _FEEDS.values(),
    )
    return dict(zip(_FEEDS, feed_dfs, strict=True))


def assess_deliveries(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tuning: TuningConfig = DEFAULT_TUNING,
    later_updates_from: str = "2018-01-01",
) -> DataFrame:
    """Score the tables after each of four deliveries: raw tables, early order updates, landed files, later updates.

    Writes the state and history to ``assessment``, the files to ``landing``, and malformed lines to
    ``order_items/quarantine`` and ``sellers/quarantine``. Deliveries that were already applied are skipped.
    """
    output = output or new_scratch_path(spark, "monitoring")
    assessment = open_assessment(spark, f"{output}/assessment")
    updates_df = m.read_input(spark, source, UPDATES)
    is_early = col("sent_at") < lit(later_updates_from).cast("timestamp_ntz")

    def apply_delivery(
        label: str, input_name: str, delivery_dfs: Mapping[str, DataFrame]
    ) -> None:
        fingerprint = files.compute_fingerprint(
            spark, m.resolve_input_path(spark, source, input_name)
        )
        assess_delivery(assessment, f"{label} {fingerprint}", delivery_dfs, tuning)

    with scratch_scope(spark):
        initial_dfs = {
            **m.read_tables(spark, source),
            STATES: m.read_input(spark, source, STATES),
        }
        landed_dfs, _ = run_concurrently(
            spark,
            lambda: _ingest_landed_files(spark, source, output),
            lambda: assess_delivery(assessment, "first load", initial_dfs, tuning),
        )
        apply_delivery("early changes", UPDATES, {UPDATES: updates_df.filter(is_early)})
        apply_delivery("landed files", "csv_lines", landed_dfs)
        apply_delivery(
            "later changes", UPDATES, {UPDATES: updates_df.filter(~is_early)}
        )
    columns = (
        "delivery",
        "table_name",
        "dimension",
        "row_count",
        "issues",
        "score",
        "status",
        "issue_change",
    )
    return assessment.history().select(*columns)
