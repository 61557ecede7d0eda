"""Tests for batch commits, scratch storage and file utilities."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from starwright.session import run_concurrently, temporary_defaults
from starwright.sources import files, workspace
from starwright.sources.batches import BatchedTables
from starwright.sources.parquet import write_table
from starwright.sources.workspace import (
    SHARED_FOLDER_SETTING,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from tests.support import assert_same_rows, collect_sorted_rows


def test_batch_is_not_visible_until_committed(spark, frame, tmp_path):
    store = BatchedTables(spark, str(tmp_path), {"numbers": "n int"})
    assert_same_rows(store.read("numbers"), [])
    store.append(0, {"numbers": frame("n int", [1])})
    store.stage("numbers", store.next_batch(), frame("n int", [99]))
    assert_same_rows(store.read("numbers"), [(1,)])

    store.append(store.next_batch(), {"numbers": frame("n int", [2])})
    assert_same_rows(store.read("numbers"), [(1,), (2,)])


def test_append_skips_an_already_committed_batch(spark, frame, tmp_path):
    store = BatchedTables(spark, str(tmp_path), {"numbers": "n int"})
    store.append(0, {"numbers": frame("n int", [1])})
    store.append(0, {"numbers": frame("n int", [2])})
    assert_same_rows(store.read("numbers"), [(1,)])


def test_write_table_overwrites_only_library_output(frame, tmp_path):
    for value in (1, 2):
        assert_same_rows(
            write_table(frame("n int", [value]), f"{tmp_path}/own"), [(value,)]
        )
    unrelated_file = tmp_path / "other" / "precious.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep")
    for path in (unrelated_file, unrelated_file.parent):
        with pytest.raises(FileExistsError):
            write_table(frame("n int", [1]), str(path))
    assert unrelated_file.read_text() == "keep"


def test_discard_scratch_preserves_files_from_other_runs(spark, monkeypatch):
    other_run_df = materialize(spark.range(1), "others")
    monkeypatch.setattr(workspace, "_RUN_FOLDER", "another-run")
    current_run_df = materialize(spark.range(1), "own")
    workspace.discard_scratch(spark)
    assert files.exists(spark, other_run_df.inputFiles()[0]) and not files.exists(
        spark, current_run_df.inputFiles()[0]
    )


def test_materialized_rows_are_stable_and_stored_in_the_shared_folder(spark):
    materialized_df = materialize(
        spark.range(5).select(expr("uuid()").alias("token")), "tokens"
    )
    assert collect_sorted_rows(materialized_df) == collect_sorted_rows(
        materialized_df.repartition(2)
    )
    assert all(
        spark.conf.get(SHARED_FOLDER_SETTING) in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_tables_from_all_threads_but_keeps_its_result(spark):
    def exists_in_storage(df):
        return files.exists(spark, df.inputFiles()[0])

    with scratch_scope(spark):
        with scratch_scope(spark) as keep_result:
            (inner_df,) = run_concurrently(
                spark, lambda: materialize(spark.range(1), "inner")
            )
            result_df = keep_result(inner_df, "result")
        assert exists_in_storage(result_df) and not exists_in_storage(inner_df)
    assert not exists_in_storage(result_df)


def test_local_mode_without_a_shared_folder_falls_back_to_env_var_or_warehouse_dir(
    monkeypatch,
):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/warehouse"}, sparkContext=context
    )
    monkeypatch.delenv(workspace.LOCAL_FOLDER_VARIABLE, raising=False)
    assert new_scratch_path(session, "any").startswith("file:/warehouse/")
    monkeypatch.setenv(workspace.LOCAL_FOLDER_VARIABLE, "/named")
    assert new_scratch_path(session, "any").startswith("/named/")


def test_cluster_requires_a_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "anything")


def test_text_files_can_be_overwritten_and_fingerprinted(spark, tmp_path):
    path = str(tmp_path / "deep" / "note.txt")
    assert files.read_text(spark, path) is None
    files.write_text(spark, path, "first")
    original_fingerprint = files.compute_fingerprint(spark, str(tmp_path))
    files.write_text(spark, path, "später")
    assert files.read_text(spark, path) == "später"
    assert files.compute_fingerprint(spark, str(tmp_path)) != original_fingerprint


def test_temporary_defaults_do_not_override_explicit_session_config(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.openCostInBytes"
    configured_value = spark.conf.get(configured_key)
    with temporary_defaults(spark, {configured_key: "77", unset_key: "77"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            configured_value,
            "77",
        )
    assert spark.conf.get(unset_key, None) is None
