"""Tests for lakes, keyed tables and scratch storage."""

from dataclasses import replace
from random import Random
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from tallylake.session import run_concurrently
from tallylake.storage import keyed_table
from tallylake.storage.folders import Folder, ManagedFolder
from tallylake.storage.keyed_table import DELETED
from tallylake.storage.lake import Lake
from tallylake.storage.scratch import Scratch, run_scope, get_checkpoint_dir
from tests.compare import assert_same_rows
from tests.support import (
    crash_before_marking,
    make_df,
    local,
    write_text_file,
    make_session,
)

ROW_SCHEMA = "key int, value int"
CHANGE_SCHEMA = f"{ROW_SCHEMA}, {DELETED} boolean"


@pytest.fixture
def table(lake):
    return lake.keyed("bronze.things", ROW_SCHEMA, ["key"])


def test_compaction_preserves_upserts_and_deletes(spark, lake, table, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_PARTS", 3)
    rng = Random(7)
    expected = {key: -key for key in range(3000)}
    table.overwrite(make_df(spark, ROW_SCHEMA, list(expected.items())))
    initial_files = set(table.read().inputFiles())
    for batch in range(8):
        changes = [
            (key, batch, rng.random() < 0.4) for key in rng.sample(range(-5, 10), 6)
        ]
        table.upsert(make_df(spark, CHANGE_SCHEMA, changes), f"batch-{batch}")
        for key, value, is_deleted in changes:
            expected[key] = None if is_deleted else value

    files = set(table.read().inputFiles())
    assert initial_files < files and len({local(file).parent for file in files}) <= 3
    active_rows = [(key, value) for key, value in expected.items() if value is not None]
    assert_same_rows(lake.read(table.name), active_rows)
    assert_same_rows(
        spark.table(lake.catalog_name(lake.publish(table).name)), active_rows
    )
    assert table.read(deleted=True).count() == len(expected)
    assert table.written("batch-7").count() == 6


@pytest.mark.parametrize("history", [3, 5000])
def test_upsert_uses_constant_state_lookups_and_no_directory_listing(
    spark, lake, table, history
):
    df = make_df(spark, ROW_SCHEMA, [(1, 1)])
    table.upsert(df, "first")
    state_dir = local(table.path) / "_state"
    for version in range(2, history + 1):
        (state_dir / str(version)).hardlink_to(state_dir / "1")

    with mock.patch.object(
        Folder, "has", autospec=True, side_effect=Folder.has
    ) as mock_has:
        with mock.patch.object(Folder, "names") as mock_names:
            reopened_table = lake.keyed(table.name, ROW_SCHEMA, ["key"])
            assert (
                reopened_table.exists()
                and mock_has.call_count <= 2 * history.bit_length() + 1
            )
            mock_has.reset_mock()
            reopened_table.upsert(df, "second")
    assert (
        mock_has.call_count == 1
        and not mock_names.called
        and (state_dir / str(history + 1)).exists()
    )


def test_crash_before_state_file_commit_leaves_table_unchanged(spark, table):
    table.upsert(make_df(spark, ROW_SCHEMA, [(1, 1)]), "first")
    with crash_before_marking("_state"):
        table.upsert(make_df(spark, ROW_SCHEMA, [(1, 2), (2, 2)]), "second")
    assert_same_rows(table.read(), [(1, 1)])
    table.upsert(make_df(spark, ROW_SCHEMA, [(1, 3)]), "second")
    assert_same_rows(table.read(), [(1, 3)])
    assert_same_rows(table.read(without="second"), [(1, 1)])


def test_commit_fails_on_concurrent_write_conflict(spark, table, monkeypatch):
    slow_writer_df = make_df(spark, ROW_SCHEMA, [(1, 1)])
    fast_writer_df = make_df(spark, ROW_SCHEMA, [(2, 2)])

    def write_with_concurrent_commit(writer: DataFrameWriter, path: str) -> None:
        monkeypatch.undo()
        writer.parquet(path)
        table.upsert(fast_writer_df, "fast")

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_concurrent_commit)
    with pytest.raises(OSError, match="cannot move"):
        table.upsert(slow_writer_df, "slow")
    assert_same_rows(table.read(), [(2, 2)])


def test_append_is_idempotent_per_label(spark, lake):
    append_only_table = lake.keyed("bronze.appended", ROW_SCHEMA)
    for label in ("a", "b", "a"):
        append_only_table.append(make_df(spark, ROW_SCHEMA, [(1, 1)]), label)
    assert append_only_table.last_label() == "b"
    assert append_only_table.read().count() == 2


def test_replace_overwrites_all_rows_for_given_keys(spark, table):
    table.overwrite(make_df(spark, ROW_SCHEMA, [(1, 1), (1, 1), (2, 2), (3, 3)]))
    table.replace(
        make_df(spark, "key int", [(1,), (2,)]),
        make_df(spark, ROW_SCHEMA, [(1, 5), (1, 5), (1, 6)]),
        "swap",
    )
    assert_same_rows(table.read(), [(1, 5), (1, 5), (1, 6), (3, 3)])


def test_prefiltered_read_excludes_superseded_rows(large):
    table = Lake.fresh(large).keyed("bronze.things", ROW_SCHEMA, ["key"])
    table.overwrite(make_df(large, ROW_SCHEMA, [(1, 10), (2, 10), (3, 30)]))
    table.upsert(make_df(large, ROW_SCHEMA, [(1, 20)]), "moved")
    assert_same_rows(table.read(near=make_df(large, "value int", [(10,)])), [(2, 10)])
    assert_same_rows(table.read(near=make_df(large, "key int", [(1,)])), [(1, 20)])


def test_upsert_rejects_missing_or_mismatched_key(spark, lake, table):
    df = make_df(spark, ROW_SCHEMA, [(1, 1)])
    with pytest.raises(ValueError, match="no key"):
        lake.keyed("bronze.appended", ROW_SCHEMA).upsert(df, "first")
    table.upsert(df, "first")
    with pytest.raises(ValueError, match="keyed by"):
        lake.keyed(table.name, ROW_SCHEMA, ["value"]).upsert(df, "second")


def test_added_column_is_null_in_existing_rows(spark, lake, table):
    table.upsert(make_df(spark, ROW_SCHEMA, [(1, 1)]), "first")
    lake.publish(table)
    evolved_table = lake.keyed(table.name, f"{ROW_SCHEMA}, note string", ["key"])
    evolved_table.upsert(
        make_df(spark, f"{ROW_SCHEMA}, note string", [(2, 2, "new")]), "second"
    )
    assert_same_rows(
        spark.table(lake.catalog_name(lake.publish(evolved_table).name)),
        [(1, 1, None), (2, 2, "new")],
    )


def test_overwrite_removes_stale_partitions_from_previous_application(spark):
    session = make_session(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    )
    old_lake = Lake.fresh(session)
    old_lake.overwrite(
        "bronze.things",
        make_df(session, ROW_SCHEMA, [(1, 1), (None, 2)]),
        partition_by="key",
    )
    new_lake = replace(old_lake, prefix=f"{old_lake.prefix}later_")
    assert_same_rows(
        new_lake.read("bronze.things").select("key", "value"), [(1, 1), (None, 2)]
    )
    assert_same_rows(
        new_lake.overwrite(
            "bronze.things", make_df(session, ROW_SCHEMA, [(3, 4)]), partition_by="key"
        ),
        [(3, 4)],
    )
    assert Folder(session, new_lake.path("bronze.things")).names() == ["key=3"]


def test_reading_missing_table_raises_lookup_error(lake):
    with pytest.raises(LookupError, match="gold.nothing"):
        lake.read("gold.nothing")


def test_lake_path_supports_special_characters(spark, tmp_path):
    lake = Lake.at(spark, f"{tmp_path}/Zoé's lake, 100%", "unusual_")
    table = lake.keyed("bronze.keyed", ROW_SCHEMA, ["key"])
    for label in ("first", "second"):
        table.upsert(
            lake.overwrite("bronze.whole", make_df(spark, ROW_SCHEMA, [(1, 1)])), label
        )
    assert_same_rows(spark.table(lake.catalog_name(lake.publish(table).name)), [(1, 1)])


def test_folder_listing_skips_hidden_and_metadata_files(spark, tmp_path):
    for name in ("b, c}", "a", "_SUCCESS", ".hidden"):
        write_text_file(str(tmp_path), name, "")
    assert Folder(spark, str(tmp_path)).names() == ["a", "b, c}"]
    assert Folder(spark, f"{tmp_path}/missing").names() == []


def test_managed_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_scratch_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with Scratch(spark) as scratch:
        materialized_df, count = scratch.keep_and_count(spark.range(5))
        files = [local(path) for path in materialized_df.inputFiles()]
        assert count == 5
        assert all(
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
            for file in files
        )
    assert not any(file.exists() for file in files)


def test_run_scope_cleans_up_only_its_own_scratch_and_lakes(spark, tmp_path):
    session = spark.newSession()
    with mock.patch(
        "tallylake.storage.scratch.CHECKPOINT_SETTING", "test.checkpoint.dir"
    ):
        session.conf.set("test.checkpoint.dir", str(tmp_path))
        existing_df = Scratch(session).keep(session.range(3))
        initial_paths = set(tmp_path.iterdir())
        with run_scope():
            run_concurrently(session, lambda: Scratch(session).keep(session.range(2)))
            lake = Lake.fresh(session)
            lake.attach(
                "bronze.outside",
                str(local(existing_df.inputFiles()[0]).parent),
                "id bigint",
            )
            assert (
                lake.overwrite("gold.things", lake.read("bronze.outside")).count() == 3
            )
    assert set(tmp_path.iterdir()) == initial_paths and existing_df.count() == 3
    assert not session.catalog.listDatabases(f"{lake.prefix}*")


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_run_concurrently_completes_other_steps_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
