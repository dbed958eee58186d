"""Tests for snapshots and for the replicas and aggregates maintained from CDC files."""

import json
from dataclasses import replace
from datetime import date, datetime
from random import Random
from unittest import mock

import pytest

from tallylake.operators.conform import conform
from tallylake.plans import snapshots
from tallylake.plans.movements import TYPED_MOVEMENT_SCHEMA
from tallylake.queries import streams_sql
from tallylake.queries.snapshots import snapshot_export
from tallylake.queries.tables import read_archived_changes, create_lake_with_snapshots
from tallylake.sources import jdbc
from tallylake.sources.inputs import SCHEMAS, read_input
from tallylake.sources.registry import CUSTOMERS, MOVEMENTS, SALES_TABLES
from tallylake.sources.snapshots import export_snapshot, list_snapshot_paths
from tallylake.streaming import capture, customers, ordered, rates
from tallylake.streaming.replica import (
    ChangeFiles,
    change_folder,
    replicate,
    upsert_changes,
)
from tests.compare import assert_matches_sql, assert_same_rows, connect
from tests.support import (
    crash_before_marking,
    write_parquet_file,
    make_df,
    write_text_file,
)

CUSTOMER_SCHEMA = "cliente_id string, nome string, cidade string, modificado_em string"
CUSTOMER_CHANGE = SCHEMAS["customer_changes"]
MOVEMENT_CHANGE = SCHEMAS["movement_changes"]
LANDED_AT = datetime(2025, 3, 1, 12)


def customer_change(
    seq: int | None,
    operation: str,
    key: str | None,
    name: str | None = None,
    hour: int = 10,
) -> tuple:
    return (
        seq,
        key,
        name,
        None,
        None if operation == "DELETE" else f"2025-03-01 {hour:02}:00:00",
        operation,
        LANDED_AT,
    )


def movement_change(
    seq: int,
    operation: str,
    key: str,
    day: int = 1,
    customer_id: str = "1",
    landed=LANDED_AT,
) -> tuple:
    return (
        seq,
        key,
        f"2025-01-{day:02}",
        "1.50",
        customer_id,
        "2025-03-01 11:55:00",
        operation,
        landed,
    )


def names(lake):
    return snapshots.get_replica(lake, CUSTOMERS).read().select("cliente_id", "nome")


def test_snapshot_export_round_trip_matches_source(spark, awkward_dir):
    source_df = read_input(spark, awkward_dir, "orders")
    restored_df = conform(snapshot_export(spark, awkward_dir), source_df.schema)
    assert sorted(map(repr, restored_df.collect())) == sorted(
        map(repr, source_df.collect())
    )


def test_replica_bootstraps_from_latest_complete_snapshot(spark, lake):
    folder = snapshots.get_full_load_folder(lake, CUSTOMERS)
    with pytest.raises(FileNotFoundError):
        replicate(lake, CUSTOMERS)
    latest_rows = [
        ("7", "Late", "x", "NaT"),
        ("007", "None", "x", "NaT"),
        ("None", "Keyless", "x", "NaT"),
    ]
    export_snapshot(
        make_df(spark, CUSTOMER_SCHEMA, latest_rows), folder, datetime(2025, 3, 2)
    )
    export_snapshot(
        make_df(spark, CUSTOMER_SCHEMA, [("1", "Old", "x", "NaT")]),
        folder,
        datetime(2025, 3, 1),
    )
    write_parquet_file(
        f"{folder}/20250303-still-being-written",
        CUSTOMER_SCHEMA,
        [("2", "Half", "x", "NaT")],
    )

    assert replicate(lake, CUSTOMERS) == 1
    assert_same_rows(
        lake.read("bronze.core_financeiro_clientes"), [(7, None, "x", None)]
    )
    assert_same_rows(
        lake.read("quarantine.core_financeiro_clientes_snapshot"), latest_rows[2:]
    )
    assert snapshots.load_all_snapshots(lake, CUSTOMERS).read().count() == 4


def test_incremental_runs_merge_change_files_exactly_once_after_crash(spark, lake):
    snapshot_rows = [(key, "stored", "x", "NaT") for key in "123"]
    export_snapshot(
        make_df(spark, CUSTOMER_SCHEMA, snapshot_rows),
        snapshots.get_full_load_folder(lake, CUSTOMERS),
    )
    changes = [
        customer_change(1, "UPDATE", "1", "latest", hour=11),
        customer_change(2, "UPDATE", " 1", "earlier"),
        customer_change(3, "DELETE", "2"),
        customer_change(4, "INSERT", "3", "ignored"),
        customer_change(5, "UPDATE", "4", "added"),
        customer_change(6, "INSERT", "4.5", "keyless"),
    ]
    write_parquet_file(change_folder(lake, CUSTOMERS), CUSTOMER_CHANGE, changes)
    assert replicate(lake, CUSTOMERS) == 3
    with crash_before_marking("/bronze/"):
        replicate(lake, CUSTOMERS)
    assert_same_rows(names(lake), [(key, "stored") for key in (1, 2, 3)])

    for _ in range(2):
        replicate(lake, CUSTOMERS)
        assert_same_rows(names(lake), [(1, "latest"), (3, "stored"), (4, "added")])
    assert_same_rows(
        lake.read("quarantine.core_financeiro_clientes_changes").select("nome"),
        [("keyless",)],
    )


def test_typed_csv_change_files(lake):
    header = "cliente_id,nome,cidade,modificado_em,operacao,seq\n"
    for key in (1, 2):
        write_text_file(
            change_folder(lake, CUSTOMERS),
            f"{key}.csv",
            f"{header}{key},Ana,x,2025-03-01 10:00:00,INSERT,{key}",
        )
    replica = upsert_changes(lake, CUSTOMERS, ChangeFiles("csv", as_text=False))
    assert_same_rows(
        replica.read(), [(key, "Ana", "x", datetime(2025, 3, 1, 10)) for key in (1, 2)]
    )


@pytest.mark.parametrize("max_batch_bytes", [None, 1])
def test_sequenced_and_json_changes_apply_in_order_without_blocking_each_other(
    spark, lake, max_batch_bytes
):
    def ingest_json_changes(*changes: tuple[int, str, str]) -> None:
        for second, key, name in changes:
            body = json.dumps(
                {
                    "cliente_id": key,
                    "nome": name,
                    "operacao": "UPDATE",
                    "seq": "not a position",
                }
            )
            path = f"{CUSTOMERS.name}/25-03-01-10-00-0{second}-00000{key}.json"
            write_text_file(capture.document_folder(lake, "core"), path, body)
        capture.merge_new_documents(lake, "core")

    def write_sequenced_changes(*changes: tuple[int, str, str]) -> None:
        rows = [customer_change(seq, "UPDATE", key, name) for seq, key, name in changes]
        write_parquet_file(change_folder(lake, CUSTOMERS), CUSTOMER_CHANGE, rows)

    export_snapshot(
        make_df(spark, CUSTOMER_SCHEMA, []),
        snapshots.get_full_load_folder(lake, CUSTOMERS),
    )
    write_sequenced_changes((5, "1", "first"), (6, "2", "first"))
    ingest_json_changes((5, "1", "json"), (5, "2", "json"))
    write_sequenced_changes((7, "1", "later file"), (6, "2", "first"))
    ingest_json_changes((4, "1", "older json"))
    replica = ordered.replicate_in_order(
        lake, CUSTOMERS, max_batch_bytes=max_batch_bytes
    )
    assert_same_rows(
        replica.read().select("cliente_id", "nome", "last_seq"),
        [(1, "later file", 7), (2, "json", 6)],
    )


def test_full_load_copies_all_tables_and_retains_previous_snapshots(
    spark, lake, awkward_dir
):
    for _ in range(2):
        loaded_dfs = snapshots.full_load(
            lake, SALES_TABLES, lambda table: read_input(spark, awkward_dir, table.name)
        )
    for table in SALES_TABLES:
        source_df = read_input(spark, awkward_dir, table.name)
        assert sorted(map(repr, loaded_dfs[table.name].collect())) == sorted(
            map(repr, source_df.collect())
        )
        assert (
            len(list_snapshot_paths(spark, snapshots.get_full_load_folder(lake, table)))
            == 2
        )


def test_changes_apply_in_commit_order_regardless_of_arrival_order(spark, awkward_dir):
    lake = create_lake_with_snapshots(spark, awkward_dir, MOVEMENTS)
    rng = Random(12)
    feeds = {
        table: read_archived_changes(spark, awkward_dir, table).collect()
        for table in (MOVEMENTS, CUSTOMERS)
    }
    for rows in feeds.values():
        rng.shuffle(rows)
    for batch_slice in (slice(40, None), slice(None, 60)):
        write_parquet_file(
            change_folder(lake, MOVEMENTS),
            MOVEMENT_CHANGE,
            feeds[MOVEMENTS][batch_slice],
        )
        write_parquet_file(
            change_folder(lake, CUSTOMERS),
            CUSTOMER_CHANGE,
            feeds[CUSTOMERS][batch_slice],
        )
        replica_df = (
            ordered.replicate_in_order(lake, MOVEMENTS, schema=TYPED_MOVEMENT_SCHEMA)
            .read()
            .drop(*ordered.POSITION_COLUMNS[1:])
        )
        totals_df = customers.update_customer_totals(lake).read().drop("days")
        joined_df = (
            customers.update_movements_with_customers(lake)
            .read()
            .drop(*ordered.POSITION_COLUMNS)
        )

    assert_matches_sql(
        replica_df, connect(awkward_dir), streams_sql.REPLICATE_IN_SOURCE_ORDER
    )
    assert_matches_sql(
        totals_df, connect(awkward_dir), streams_sql.STREAM_CUSTOMER_TOTALS
    )
    assert_matches_sql(
        joined_df, connect(awkward_dir), streams_sql.STREAM_MOVEMENTS_WITH_CUSTOMERS
    )


def test_changes_with_null_sequence_or_invalid_key_are_quarantined(spark, lake):
    export_snapshot(
        make_df(spark, CUSTOMER_SCHEMA, []),
        snapshots.get_full_load_folder(lake, CUSTOMERS),
    )
    changes = [
        customer_change(seq, "INSERT", key, "Ana")
        for seq, key in ((1, "1"), (None, "2"), (3, "x"))
    ]
    write_parquet_file(change_folder(lake, CUSTOMERS), CUSTOMER_CHANGE, changes)
    assert_same_rows(
        ordered.replicate_in_order(lake, CUSTOMERS).read().select("cliente_id"), [(1,)]
    )
    assert_same_rows(
        lake.read("quarantine.core_financeiro_clientes_ordered").select("cliente_id"),
        [("2",), ("x",)],
    )


def test_replicate_fails_fast_on_unknown_table_or_key(lake):
    with pytest.raises(LookupError, match="not registered"):
        replicate(lake, replace(CUSTOMERS, name="financeiro.nothing"))
    with pytest.raises(LookupError, match="not among the columns"):
        replicate(lake, replace(CUSTOMERS, key="nothing"))


def test_totals_retract_reassigned_and_deleted_movements_exactly_once_after_crash(lake):
    folder = change_folder(lake, MOVEMENTS)
    inserts = [
        movement_change(day, "INSERT", key, day, customer_id)
        for day, key, customer_id in zip((1, 2, 3), "abc", "112")
    ]
    write_parquet_file(folder, MOVEMENT_CHANGE, inserts)
    customers.update_customer_totals(lake)
    write_parquet_file(
        folder,
        MOVEMENT_CHANGE,
        [movement_change(4, "UPDATE", "b", 2, "3"), movement_change(5, "DELETE", "c")],
    )
    with crash_before_marking("/gold/"):
        customers.update_customer_totals(lake)
    write_parquet_file(folder, MOVEMENT_CHANGE, inserts)
    totals_df = customers.update_customer_totals(lake).read().drop("days")
    assert_same_rows(
        totals_df, [(1, 1, 150, date(2025, 1, 1)), (3, 1, 150, date(2025, 1, 2))]
    )


def test_customer_change_rewrites_movements_only_when_joined_columns_change(lake):
    def apply_customer_change(change: tuple):
        write_parquet_file(change_folder(lake, CUSTOMERS), CUSTOMER_CHANGE, [change])
        table = customers.update_movements_with_customers(lake)
        return (
            table.read().select("has_customer", "nome").first(),
            table.written(table.last_label()).count(),
        )

    write_parquet_file(
        change_folder(lake, MOVEMENTS),
        MOVEMENT_CHANGE,
        [movement_change(1, "INSERT", "a")],
    )
    assert apply_customer_change(customer_change(2, "INSERT", "1", "Ana")) == (
        (True, "Ana"),
        1,
    )
    assert apply_customer_change(customer_change(3, "UPDATE", "1", "Ana", hour=11)) == (
        (True, "Ana"),
        0,
    )
    assert apply_customer_change(customer_change(4, "DELETE", "1")) == (
        (False, None),
        1,
    )


def test_change_rates_deduplicate_late_redeliveries(lake):
    folder = change_folder(lake, MOVEMENTS)
    redelivered_at = datetime(2026, 1, 1)
    write_parquet_file(folder, MOVEMENT_CHANGE, [movement_change(1, "INSERT", "a")])
    with crash_before_marking("/gold/"):
        rates.update_change_rates(lake, MOVEMENTS)
    write_parquet_file(
        folder,
        MOVEMENT_CHANGE,
        [movement_change(seq, "INSERT", "a", landed=redelivered_at) for seq in (1, 2)],
    )
    assert_same_rows(
        rates.update_change_rates(lake, MOVEMENTS).read(),
        [(datetime(2025, 3, 1, 11, 50), 1, 0, 0, 1)],
    )


def test_jdbc_read_is_partitioned_by_key_range():
    spark = mock.Mock()
    spark.read.jdbc.return_value.first.return_value = (10, 99)
    jdbc.read_table(spark, "jdbc:example", "shop.items", "id", connections=4)
    assert spark.read.jdbc.call_args.args == (
        "jdbc:example",
        "shop.items",
        "id",
        10,
        100,
        4,
    )
