"""Test that audited tables log every change and deletion exactly once, with no spurious entries."""

from datetime import datetime, timezone

from pyspark.sql.functions import coalesce, col, lit, trim, upper

from starwright.operators.audit import audit_log, count_removals, summarize_steps
from starwright.operators.duplicates import keep_first
from tests.support import assert_same_rows, collect_column

SCHEMA = "id string, city string"


def entries(table):
    return table.log().select(
        "step", "row_key", "action", "value_before", "value_after"
    )


def test_each_step_logs_changed_values(audited):
    table = (
        audited(SCHEMA, [("1", " a"), ("1", " a"), ("2", "B"), ("3", None)])
        .update("trim", {"city": trim("city")}, "padding")
        .update("upper", {"city": upper(coalesce("city", lit("?")))}, "case")
    )
    assert_same_rows(
        table.rows_with_change_count("n"),
        [("1", "A", 2), ("1", "A", 2), ("2", "B", 0), ("3", "?", 1)],
    )
    assert_same_rows(
        entries(table),
        [("trim", "1", "changed", " a", "a"), ("upper", "1", "changed", "a", "A")] * 2
        + [("upper", "3", "changed", None, "?")],
    )
    assert_same_rows(
        summarize_steps(table.log()), [("upper", 3, "city"), ("trim", 2, "city")]
    )


def test_row_is_removed_by_first_matching_step_and_skips_later_updates(audited, frame):
    table = (
        audited(SCHEMA, [("1", "a"), ("2", "b"), ("3", "c"), ("4", "d")])
        .remove_keys("first", frame("id string", ["1", "1", None]), "listed")
        .remove_where("second", col("city") < "c", "early")
        .remove_keys("third", frame("id string", ["1", "2", "3"]), "listed")
        .update("upper", {"city": upper("city")}, "case")
    )
    for variant in (table, table.materialized()):
        assert_same_rows(variant.rows, [("4", "D")])
        assert_same_rows(
            variant.removed(),
            [
                ("1", "a", "first", "listed"),
                ("2", "b", "second", "early"),
                ("3", "c", "third", "listed"),
            ],
        )
    counts_df = count_removals(table.log()).select("step", "rows_removed")
    assert_same_rows(counts_df, [("first", 1), ("second", 1), ("third", 1)])
    assert entries(table).filter("action = 'changed'").count() == 1


def test_appended_rows_are_unaffected_by_earlier_deletes_and_notes_are_logged_once(
    audited, frame
):
    table = (
        audited(SCHEMA, [("1", None)])
        .remove_keys("delete", frame("id string", ["1"]), "listed")
        .append("add", frame(SCHEMA, [("1", "new")]), lit("wanted"))
        .note("remark", "city", "looked at")
    )
    assert_same_rows(table.rows, [("1", "new")])
    assert_same_rows(
        entries(table),
        [
            ("delete", "1", "removed", '{"id":"1","city":null}', None),
            ("add", "1", "added", None, '{"id":"1","city":"new"}'),
            ("remark", None, "noted", None, None),
        ],
    )
    run_time = datetime(2020, 1, 1, tzinfo=timezone.utc)
    assert collect_column(audit_log([table], run_time), "run_time") == [run_time] * 3


def test_deduplicate_by_key_sorts_nulls_last_and_logs_removed_duplicates(audited):
    rows = [
        ("1", None),
        ("1", "b"),
        ("1", "b"),
        ("1", "c"),
        ("2", None),
        (None, "y"),
        (None, "x"),
    ]
    table = keep_first(audited(SCHEMA, rows), "dedupe", ["id"], ["city"], "others")
    assert_same_rows(table.rows, [("1", "b", 3), ("2", None, 0), (None, "x", 1)])
    assert_same_rows(
        table.removed().select("id", "city"),
        [("1", None), ("1", "b"), ("1", "c"), (None, "y")],
    )
