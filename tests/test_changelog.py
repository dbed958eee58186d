"""Test change log decoding, routing and replay. All log lines and JSON files are synthetic."""

import json
import time
from random import Random
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from tallylake.plans import log_reports, routing
from tallylake.plans.log_replay import LAST_LINE_COLUMN
from tallylake.plans.snapshots import get_full_load_folder
from tallylake.sources import changelog
from tallylake.sources.changelog import LOG_SCHEMA
from tallylake.sources.registry import BRANCH_CUSTOMERS, BRANCH_MOVEMENTS, CUSTOMERS
from tallylake.sources.snapshots import export_snapshot
from tallylake.storage.folders import Folder
from tallylake.storage.lake import Lake
from tallylake.streaming import capture
from tallylake.streaming.log_replica import LogReplica, capture_tables
from tallylake.streaming.replica import (
    change_folder,
    read_change_stream,
    replicate,
    upsert_changes,
)
from tests.compare import assert_same_rows
from tests.support import (
    crash_before_marking,
    write_parquet_file,
    make_df,
    write_text_file,
)

UNCHANGED_TOAST = "unchanged-toast-datum"


def make_log_rows(*lines: str, xid: int = 1, start: int = 1) -> list[tuple]:
    return [
        (start + offset, f"{xid}/{offset}", xid, line)
        for offset, line in enumerate(lines)
    ]


def customer(
    operation: str,
    key: int,
    name: str = "null",
    note: str = "null",
    old_key: int | None = None,
) -> str:
    old_key_prefix = (
        "" if old_key is None else f"old-key: cliente_id[bigint]:{old_key} new-tuple: "
    )
    row = f"cliente_id[bigint]:{key} nome[text]:{name} observacao[text]:{note}"
    return f"table financeiro.clientes: {operation}: {old_key_prefix}{row}"


def read_names_and_notes(table):
    return table.read().select("cliente_id", "nome", "observacao")


def test_parser_ignores_delimiters_and_keywords_inside_quotes(spark):
    line = (
        "table s.t: UPDATE: old-key: id[int]:-1 new-tuple: id[int]:2 a[text]:'it''s\nb[x]:1 new-tuple: ' "
        f'''"odd ""name"""[text[]]:'null' c[numeric(5, 2)]:null d[text]:{UNCHANGED_TOAST} e[text]:\'\''''
    )
    fields_df = log_reports.explode_fields(
        make_df(spark, LOG_SCHEMA, make_log_rows(line, "table s.t: TRUNCATE: (a[b]:c)"))
    )
    assert_same_rows(
        fields_df.select(
            "field_no", "old_key", "column_name", "column_type", "value", "unchanged"
        ),
        [
            (1, True, "id", "int", "-1", False),
            (2, False, "id", "int", "2", False),
            (3, False, "a", "text", "it's\nb[x]:1 new-tuple: ", False),
            (4, False, 'odd "name"', "text[]", "null", False),
            (5, False, "c", "numeric(5, 2)", None, False),
            (6, False, "d", "text", None, True),
            (7, False, "e", "text", "", False),
            (0, False, None, None, None, False),
        ],
    )


def test_decodes_large_value_without_truncation(spark):
    line = "table s.t: INSERT: a[text]:'" + "x'' " * 250_000 + "'"
    log_df = make_df(spark, LOG_SCHEMA, make_log_rows(line, line[:-1]))
    assert [row.value for row in log_reports.explode_fields(log_df).collect()] == [
        "x' " * 250_000
    ]


def test_only_corrupt_change_lines_are_reported_as_malformed(spark):
    malformed_lines = [
        "table s.t: INSERT: a[text]:'cut",
        "table s.t: insert: a[int]:1",
        "table s.t: INSERT: a[int]:1 ",
    ]
    log_df = make_df(
        spark,
        LOG_SCHEMA,
        make_log_rows(
            "BEGIN 1", "message: x", "table s.t: INSERT: a[int]:1", *malformed_lines
        ),
    )
    assert [
        row.data for row in changelog.get_malformed_lines(log_df).collect()
    ] == malformed_lines


def test_routing_merges_schemas_and_splits_key_change_into_delete_and_insert(
    spark, lake
):
    log_rows = make_log_rows(
        "table s.a: INSERT: id[int]:1 gone[int]:null",
        f"table s.a: UPDATE: old-key: id[int]:1 new-tuple: id[int]:2 note[text]:{UNCHANGED_TOAST}",
        "table s.b: INSERT: id[int]:'cut",
    )
    (routed_df,) = routing.route(
        lake, "db", make_df(spark, LOG_SCHEMA, log_rows), "first"
    )
    assert Folder(spark, routing.get_change_root(lake, "db")).names() == ["s.a"]
    assert routed_df.dtypes[-4:] == [
        (name, "string") for name in ("gone", "id", "note", "operacao")
    ]
    assert_same_rows(
        routed_df.selectExpr("line_no", "operacao", "id", "array_join(unchanged, ',')"),
        [(1, "INSERT", "1", ""), (2, "DELETE", "1", ""), (2, "INSERT", "2", "note")],
    )


def test_routed_tables_with_same_schema_share_one_write_and_one_scan(spark, lake):
    log_rows = make_log_rows(
        *(f"table s.t{n}: INSERT: id[int]:{n}" for n in range(40)),
        "table s.x: INSERT: x[int]:1",
    )
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        routed_dfs = routing.route(
            lake, "db", make_df(spark, LOG_SCHEMA, log_rows), "first"
        )
    # One write for staging, one for each of the two schemas, and one for the quarantine.
    assert write_spy.call_count == 4 and sorted(df.count() for df in routed_dfs) == [
        1,
        40,
    ]
    assert spark.read.parquet(
        f"{routing.get_table_folder(lake, 'db', 's.t7')}/first"
    ).select("id").collect() == [("7",)]


def test_json_documents_are_upserted_into_replica_via_change_files(lake):
    bodies = [
        json.dumps({"cliente_id": "2", "nome": name, "operacao": "UPDATE"}, indent=4)
        for name in "BCD"
    ]
    for second, body in enumerate(
        [*bodies[:2], bodies[2][:-1], '{"CLIENTE_ID": "3", "operacao": "INSERT"}']
    ):
        write_text_file(
            capture.document_folder(lake, "core"),
            f"{CUSTOMERS.name}/25-03-01-10-00-0{second}-000000.json",
            body,
        )
    capture.merge_new_documents(lake, "core")
    assert_same_rows(
        upsert_changes(lake, CUSTOMERS).read().select("cliente_id", "nome"), [(2, "C")]
    )
    assert [row.body for row in lake.read("quarantine.core_change_docs").collect()] == [
        bodies[2][:-1]
    ]


@pytest.mark.parametrize("max_batch_bytes", [None, 1])
def test_replica_from_routed_files_matches_direct_log_replica(lake, max_batch_bytes):
    first_txn = make_log_rows(
        *(customer("INSERT", key, "'Ana'", "'long'") for key in (1, 2, 3, 4)), "COMMIT"
    )
    changes = [
        customer("UPDATE", key, "'Bia'", UNCHANGED_TOAST, old_key)
        for key, old_key in ((1, None), (2, 2), (5, 3))
    ]
    second_txn = make_log_rows(*changes, "COMMIT", xid=2, start=10)
    uncommitted_txn = make_log_rows(customer("DELETE", 4), xid=3, start=20)
    redelivered_rows = [(line_no + 30, *rest) for line_no, *rest in first_txn]
    for log_rows in (
        first_txn + second_txn[:2],
        second_txn[2:] + uncommitted_txn + redelivered_rows,
    ):
        write_parquet_file(capture.log_folder(lake, "branch"), LOG_SCHEMA, log_rows)
        time.sleep(0.01)

    with crash_before_marking("quarantine"):
        capture_tables(lake, [BRANCH_CUSTOMERS], max_batch_bytes)
    with crash_before_marking("/bronze/"):
        capture_tables(lake, [BRANCH_CUSTOMERS], max_batch_bytes)
    (routed_replica,) = capture_tables(lake, [BRANCH_CUSTOMERS], max_batch_bytes)
    assert_same_rows(
        read_names_and_notes(routed_replica),
        [(4, "Ana", "long"), *((key, "Bia", "long") for key in (1, 2, 5))],
    )
    assert_same_rows(
        routed_replica.read(),
        LogReplica(lake, BRANCH_CUSTOMERS).run(max_batch_bytes).read(),
    )
    changes_df = lake.spark.read.parquet(
        change_folder(lake, BRANCH_CUSTOMERS), recursiveFileLookup=True
    )
    assert changes_df.filter("xid = 1").count() == 4


def test_routed_changes_are_applied_to_snapshot_including_late_commits(spark, lake):
    snapshot_df = make_df(
        spark,
        "cliente_id int, nome string, observacao string",
        [(1, "Ana", "long"), (9, "Rui", "")],
    )
    export_snapshot(snapshot_df, get_full_load_folder(lake, BRANCH_CUSTOMERS))
    replicate(lake, BRANCH_CUSTOMERS)
    late_txn = make_log_rows(customer("UPDATE", 1, "'Bia'", UNCHANGED_TOAST), "COMMIT")
    key_change_txn = make_log_rows(
        customer("UPDATE", 2, UNCHANGED_TOAST, UNCHANGED_TOAST, old_key=1),
        "COMMIT",
        xid=2,
        start=2,
    )
    for log_rows, name in (
        (late_txn[:1] + key_change_txn, "Ana"),
        ([(4, *late_txn[1][1:])], "Bia"),
    ):
        write_parquet_file(capture.log_folder(lake, "branch"), LOG_SCHEMA, log_rows)
        capture.route_new_log_lines(lake, "branch")
        assert_same_rows(
            read_names_and_notes(upsert_changes(lake, BRANCH_CUSTOMERS)),
            [(2, name, "long"), (9, "Rui", "")],
        )
    with pytest.raises(ValueError, match="come from a log"):
        read_change_stream(lake, BRANCH_CUSTOMERS)


def test_transaction_stays_pending_until_commit_across_restarts_and_crash(lake):
    folder = capture.log_folder(lake, "branch")
    first_txn = make_log_rows(
        "BEGIN", customer("INSERT", 1, "'Ana'", "'long'"), "COMMIT"
    )
    second_txn = make_log_rows(
        "BEGIN",
        customer("UPDATE", 2, "'Bia'", UNCHANGED_TOAST, old_key=1),
        "COMMIT",
        xid=2,
        start=4,
    )
    write_parquet_file(folder, LOG_SCHEMA, first_txn + second_txn[:-1])
    assert_same_rows(
        read_names_and_notes(LogReplica(lake, BRANCH_CUSTOMERS).run()),
        [(1, "Ana", "long")],
    )

    redelivered_rows = [
        (line_no + 10, *rest) for line_no, *rest in first_txn + second_txn
    ]
    write_parquet_file(folder, LOG_SCHEMA, redelivered_rows)
    with crash_before_marking("/bronze/"):
        LogReplica(lake, BRANCH_CUSTOMERS).run()
    assert_same_rows(
        read_names_and_notes(LogReplica(lake, BRANCH_CUSTOMERS).run()),
        [(2, "Bia", "long")],
    )


@pytest.mark.parametrize("other_chains", [0, 300])
def test_late_commit_replays_only_affected_key_chain(spark, lake, other_chains):
    initial_txn = make_log_rows(customer("INSERT", 1, "'Ana'", "'first'"), "COMMIT")
    late_txn = make_log_rows(customer("UPDATE", 1, "'Ana'", "'second'"), xid=2, start=3)
    key_changes = [
        customer("UPDATE", key + 1, "'Bia'", UNCHANGED_TOAST, old_key=key)
        for key in range(1, 2 * other_chains + 2, 2)
    ]
    replica = LogReplica(lake, BRANCH_CUSTOMERS)
    replica.apply(
        make_df(
            spark,
            LOG_SCHEMA,
            initial_txn
            + late_txn
            + make_log_rows(*key_changes, "COMMIT", xid=3, start=4),
        ),
        "first",
    )
    assert_same_rows(
        read_names_and_notes(replica.replica).filter("cliente_id < 3"),
        [(2, "Bia", "first")],
    )
    replica.apply(make_df(spark, LOG_SCHEMA, [(999, "2/1", 2, "COMMIT")]), "second")
    assert_same_rows(
        read_names_and_notes(replica.replica).filter("cliente_id < 3"),
        [(2, "Bia", "second")],
    )
    assert_same_rows(
        replica.replica.written("second").select("cliente_id"), [(1,), (2,)]
    )


@pytest.mark.parametrize(("seed", "commit_delay"), [(10, 0), (11, 60)])
def test_replica_matches_sequential_replay_of_committed_changes(
    spark, seed, commit_delay
):
    rng, log_rows, expected = Random(seed), [], {}
    for xid in range(200):
        operation = rng.choice(["INSERT", "UPDATE", "UPDATE", "UPDATE", "DELETE"])
        key = rng.randrange(25)
        old_key = (
            rng.choice([None, rng.randrange(25)]) if operation == "UPDATE" else None
        )
        values = [
            rng.choice([UNCHANGED_TOAST, UNCHANGED_TOAST, str(xid)]) for _ in range(2)
        ]
        log_rows.append(
            (1000 * xid, "0/0", xid, customer(operation, key, *values, old_key=old_key))
        )
        if rng.random() < 0.9:
            log_rows.append(
                (
                    1000 * (xid + rng.randint(0, commit_delay)) + xid + 1,
                    "0/1",
                    xid,
                    "COMMIT",
                )
            )
            previous_values = expected.pop(
                key if old_key is None else old_key, [None, None]
            )
            if operation != "DELETE":
                expected[key] = [
                    old if new == UNCHANGED_TOAST else new
                    for old, new in zip(previous_values, values)
                ]

    replica = LogReplica(Lake.fresh(spark), BRANCH_CUSTOMERS)
    for start in range(0, len(log_rows), 135):
        replica.apply(
            make_df(spark, LOG_SCHEMA, sorted(log_rows)[start : start + 135]),
            f"from-{start}",
        )
    assert_same_rows(
        read_names_and_notes(replica.replica),
        [(key, *values) for key, values in expected.items()],
    )


def test_any_registered_table_can_be_replicated_from_the_log(spark, lake):
    row = "id[bigint]:8 data_movimento[date]:'2025-03-01' valor[numeric]:-1.255 \"Já Conferido\"[boolean]:true"
    replica = LogReplica(lake, BRANCH_MOVEMENTS)
    replica.apply(
        make_df(
            spark,
            LOG_SCHEMA,
            make_log_rows(f"table {BRANCH_MOVEMENTS.name}: INSERT: {row}", "COMMIT"),
        ),
        "only",
    )
    expected = ("8", "2025-03-01", "-1.255", None, None, True)
    assert_same_rows(replica.replica.read().drop(LAST_LINE_COLUMN), [expected])


def test_reference_is_stale_only_if_customer_key_changed_after_it_was_written(spark):
    def make_movement_insert(key: int) -> str:
        return f"table {BRANCH_MOVEMENTS.name}: INSERT: id[bigint]:{key} cliente_id[bigint]:1"

    key_changes = [customer("UPDATE", 2, old_key=1), customer("UPDATE", 3, old_key=2)]
    log_df = make_df(
        spark,
        LOG_SCHEMA,
        make_log_rows(
            make_movement_insert(80),
            *key_changes,
            customer("INSERT", 1),
            make_movement_insert(81),
            "COMMIT",
        ),
    )
    assert_same_rows(
        log_reports.resolve_key_chains(log_df, BRANCH_CUSTOMERS),
        [(2, 1, 2, 3, 2), (3, 2, 3, 3, 1)],
    )
    assert_same_rows(
        log_reports.find_stale_references(log_df, BRANCH_MOVEMENTS, BRANCH_CUSTOMERS),
        [(80, 1, 1, 3)],
    )
