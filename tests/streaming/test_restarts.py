"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from datetime import datetime
from itertools import product

import pyarrow.parquet as pq
import pytest

from starwright.plans import marketplace as m
from starwright.plans.amount_outliers import is_in_training_period
from starwright.plans.quality_rules import QualityRuleSet
from starwright.session import map_concurrently
from starwright.streaming import (
    csv_landing,
    csv_landing_sql,
    item_checks,
    item_checks_sql,
    order_changes,
    order_changes_sql,
    sinks,
)
from starwright.streaming.backfill import backfill_inbox
from starwright.streaming.file_streams import Inbox, run_available_now
from tests import odd_marketplace
from tests.support import to_arrow_table, assert_matches_sql, assert_same_rows

STREAMS = {
    csv_landing.stream_csv_landing: csv_landing_sql.LINES_PER_FILE,
    order_changes.stream_order_state: order_changes_sql.ORDER_STATES,
    order_changes.stream_quality_by_day: order_changes_sql.QUALITY_PER_DAY,
    item_checks.stream_item_quarantine: item_checks_sql.ROUTED_ITEMS,
    item_checks.stream_deadline_breaches: item_checks_sql.DEADLINE_ALERTS,
    item_checks.stream_outlier_screen: item_checks_sql.OUTLIERS_PER_SELLER,
}
STREAMED_TABLES = {
    csv_landing.stream_csv_landing: ["csv_lines"],
    order_changes.stream_order_state: ["order_updates"],
    order_changes.stream_quality_by_day: ["order_updates"],
    item_checks.stream_item_quarantine: ["raw_order_items"],
    item_checks.stream_deadline_breaches: ["raw_order_items", "raw_orders"],
    item_checks.stream_outlier_screen: ["raw_order_items"],
}


@pytest.mark.parametrize("stream", STREAMS)
def test_restart_ingests_a_new_file_regardless_of_initial_file_count(
    spark, odd, tmp_path, stream
):
    def check_restart_with_new_file(initial_file_count):
        run_dir = tmp_path / str(initial_file_count)
        tables = odd_marketplace.tables()
        streamed_tables = {name: tables.pop(name) for name in STREAMED_TABLES[stream]}
        source_dir = odd_marketplace.write(run_dir / "source", tables)
        # Outlier fences are fitted only once, so fit them on the full training history up front.
        item_checks.load_or_fit_fences(
            m.read_table(spark, odd, m.ITEM).filter(is_in_training_period()),
            f"{run_dir}/output/fences.json",
        )
        for file_indices in (range(initial_file_count), [initial_file_count]):
            for (name, rows), file_index in product(
                streamed_tables.items(), file_indices
            ):
                (run_dir / "source" / f"{name}.parquet").mkdir(exist_ok=True)
                part_table = to_arrow_table(
                    m.INPUT_SCHEMAS[name], rows[file_index :: initial_file_count + 1]
                )
                pq.write_table(
                    part_table,
                    f"{source_dir}/{name}.parquet/part [{file_index}].parquet",
                )
            result_df = stream(spark, source_dir, f"{run_dir}/output")
        assert_matches_sql(result_df, odd, STREAMS[stream])

    map_concurrently(spark, check_restart_with_new_file, [1, 2, 4])


def test_parent_keys_are_read_once_per_stream_start(spark, odd, tmp_path):
    source_dir = odd_marketplace.write(tmp_path / "source", odd_marketplace.tables())
    inbox = backfill_inbox(spark, source_dir, "raw_order_items", f"{tmp_path}/output")
    output_dir = f"{tmp_path}/output"
    writer = item_checks.route_items(
        spark, inbox, QualityRuleSet.of(spark, source_dir).rules(m.ITEM), output_dir
    )
    odd_marketplace.write(
        tmp_path / "source",
        dict.fromkeys(["raw_orders", "raw_products", "raw_sellers"], []),
    )
    run_available_now(spark, writer)
    assert len(item_checks.routed_item_tables(spark, output_dir).committed()) > 1
    assert_matches_sql(
        item_checks.stream_item_quarantine(spark, source_dir, output_dir),
        odd,
        item_checks_sql.ROUTED_ITEMS,
    )


def test_deadline_breach_alerts_once_regardless_of_arrival_order_or_duplicates(
    spark, tmp_path
):
    shipping_deadline = datetime(2017, 3, 12, 1)
    shipped_at = datetime(2017, 3, 12, 4)
    inboxes = [
        Inbox(str(tmp_path / name)) for name in ("raw_order_items", "raw_orders")
    ]

    def ingest_batch(batch_name, item_order_ids, shipped_order_ids):
        items = [
            (order_id, 1, "p", "s", str(shipping_deadline), 1.0, 1.0)
            for order_id in item_order_ids
        ]
        orders = [
            (order_id, "c", "shipped", None, None, str(shipped_at), None, None)
            for order_id in shipped_order_ids
        ]
        for name, rows in {"raw_order_items": items, "raw_orders": orders}.items():
            odd_marketplace.write(tmp_path / name / batch_name, {name: rows})
        run_available_now(
            spark, item_checks.raise_deadline_alerts(spark, *inboxes, str(tmp_path))
        )

    ingest_batch("first", ["item first", "both"], ["order first", "both"])
    ingest_batch("second", ["order first", "both"], ["item first", "both"])
    store = item_checks.deadline_tables(spark, str(tmp_path))
    (bucket,) = store.snapshot().buckets_of(
        item_checks.DEADLINES, spark.sql("SELECT 'last' AS order_id")
    )
    for path in tmp_path.glob("data/*/part=*/*.parquet"):
        if path.parent.name != f"part={bucket}":
            path.write_text(
                "deliberately corrupted, since a batch may read only the buckets of its own orders"
            )
    ingest_batch("third", ["last"], ["last"])
    expected_alerts = [
        (order_id, 1, shipping_deadline, shipped_at, 3 * 3600)
        for order_id in ("item first", "order first", "both", "last")
    ]
    assert_same_rows(store.snapshot().read(item_checks.ALERTS), expected_alerts)


def test_outlier_screen_stores_full_rows_and_persists_fences(spark, odd, tmp_path):
    counts_pdf = item_checks.stream_outlier_screen(spark, odd, str(tmp_path)).toPandas()
    outliers_df = spark.read.parquet(f"{tmp_path}/outliers")
    items_df = m.read_table(spark, odd, m.ITEM)
    assert outliers_df.count() == counts_pdf.outlier_rows.sum() > 0
    assert outliers_df.exceptAll(items_df).isEmpty()
    assert all(
        fences.q1
        for fences in item_checks.load_or_fit_fences(
            items_df.limit(0), f"{tmp_path}/fences.json"
        )
    )


def test_upsert_table_preserves_unchanged_keys_across_snapshots(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "SNAPSHOT_INTERVAL", 2)
    table = sinks.UpsertTable(spark, str(tmp_path), "n int, key string", ["key"])
    for batch_id, key in enumerate([None, "a", "b", "a", "c", "b"]):
        table.apply(frame(table.schema, [(batch_id, key)]), batch_id)
    assert_same_rows(table.read(), [(0, None), (3, "a"), (4, "c"), (5, "b")])
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "batch=4",
        "batch=5",
    }
