"""Test history and audit reports on CDC feeds and the change log against hand-computed results. Input is synthetic."""

from datetime import date, datetime, timedelta

from tests.compare import assert_same_rows

LEAST, GREATEST = -(2**63), 2**63 - 1
JAN, FEB = date(2025, 1, 1), date(2025, 2, 1)
WRITTEN_AT = datetime(2025, 3, 1)


def march(day: int) -> datetime:
    return datetime(2025, 3, day)


def movement(
    seq,
    operation,
    key,
    amount="1",
    landed=1,
    day="2025-01-01",
    owner="7",
    written=str(WRITTEN_AT),
) -> tuple:
    return seq, key, day, amount, owner, written, operation, march(landed)


def customer(
    seq, operation, key, city="Natal", landed=1, written=str(WRITTEN_AT)
) -> tuple:
    return seq, key, None, city, written, operation, march(landed)


def movement_snapshot_row(
    key, amount, snapshot_day, day="2025-01-01", owner="7"
) -> tuple:
    """Build a movement snapshot row."""
    return key, day, amount, owner, str(WRITTEN_AT), march(snapshot_day)


def customer_snapshot_row(key, city, snapshot_day) -> tuple:
    """Build a customer snapshot row."""
    return key, "Ana", city, "NaT", march(snapshot_day)


def log(*lines: tuple[int, str]) -> list[tuple]:
    return [
        (line_no, "0/0", xid, text, WRITTEN_AT)
        for line_no, (xid, text) in enumerate(lines, 1)
    ]


def test_silver_movements(query):
    movements = [
        movement_snapshot_row(" 1", "1.005", 2),
        movement_snapshot_row("2", "NaN", 2, "None", "8"),
        movement_snapshot_row("3", "2", 2, owner="x"),
    ]
    customers = [
        customer_snapshot_row("07", "None", 2),
        customer_snapshot_row("8", "Natal", 1),
    ]
    movements += [movement_snapshot_row("9", "1", 1)]
    result_df = query(
        "silver_movements", movement_snapshots=movements, customer_snapshots=customers
    )
    expected = [
        (" 1", JAN, 101, 7, "found", "Ana", None),
        ("2", None, None, 8, "unknown", None, None),
    ]
    expected += [("3", JAN, 200, None, "none", None, None)]
    assert_same_rows(result_df.withColumn("valor", result_df.valor * 100), expected)


def test_city_monthly_totals(query):
    customer_amounts = [
        ("1", "5"),
        ("1", "-2"),
        ("2", "3"),
        ("3", "1"),
        ("9", "1"),
        ("x", "0.5"),
        ("1", "NaN"),
    ]
    movements = [
        movement_snapshot_row(str(key), amount, 1, owner=customer_id)
        for key, (customer_id, amount) in enumerate(customer_amounts)
    ]
    customers = [
        customer_snapshot_row("1", "Natal", 1),
        customer_snapshot_row("2", "natal", 1),
        customer_snapshot_row("3", "None", 1),
    ]
    expected = [
        ("Natal", JAN, 2, 1, 300, 1),
        ("natal", JAN, 1, 1, 300, 1),
        ("(unknown)", JAN, 3, 2, 250, 3),
    ]
    assert_same_rows(
        query(
            "city_monthly_totals",
            movement_snapshots=movements,
            customer_snapshots=customers,
        ),
        expected,
    )


def test_customer_history_handles_min_and_max_seq(query):
    changes = [
        customer(LEAST, "UPDATE", "1"),
        customer(2, "UPDATE", " 1"),
        customer(2, "UPDATE", "1", "Resent", 2),
    ]
    changes += [
        customer(3, "INSERT", "1", None, written="x"),
        customer(4, "update", "1"),
        customer(5, "DELETE", "1"),
    ]
    changes += [
        customer(6, "DELETE", "1"),
        customer(GREATEST, "INSERT", "1", None),
        customer(7, "INSERT", "x"),
    ]
    expected = [
        ("Natal", LEAST, 3, WRITTEN_AT, "replaced"),
        (None, 3, 5, None, "deleted"),
    ]
    expected += [(None, GREATEST, None, WRITTEN_AT, "current")]
    result_df = query("customer_history", customer_changes=changes)
    assert_same_rows(
        result_df, [(1, version, None, *row) for version, row in enumerate(expected, 1)]
    )


def test_change_before_after_handles_min_and_max_seq(query):
    changes = [
        movement(LEAST, "INSERT", "a", "2"),
        movement(2, "UPDATE", "a", "x"),
        movement(2, "UPDATE", "a", "9", 2),
    ]
    changes += [
        movement(3, "UPDATE", "a", "5", owner="8"),
        movement(4, None, "a"),
        movement(GREATEST, "DELETE", "a"),
    ]
    expected = [
        (LEAST, "a", "INSERT", None, None, 2, None, 7, 200),
        (2, "a", "UPDATE", LEAST, 2, None, 7, 7, -200),
    ]
    expected += [
        (3, "a", "UPDATE", 2, None, 5, 7, 8, 500),
        (GREATEST, "a", "DELETE", 3, 5, None, 8, None, -500),
    ]
    assert_same_rows(
        query(
            "change_before_after",
            movement_changes=[*changes, movement(5, "INSERT", None)],
        ),
        expected,
    )


def test_change_compaction(query):
    histories = {
        "a": "INSERT UPDATE",
        "b": "INSERT DELETE",
        "c": "DELETE INSERT",
        "d": "UPDATE delete",
    }
    events = [
        (key, operation)
        for key, history in histories.items()
        for operation in history.split()
    ]
    changes = [
        movement(seq, operation, key, f" {seq}")
        for seq, (key, operation) in enumerate(events, 1)
    ]
    result_df = query(
        "change_compaction",
        movement_changes=[*changes, movement(2, "DELETE", "a", landed=2)],
    )
    expected = [
        ("a", "INSERT", " 2", "7", 1, 2, 2),
        ("b", "DELETE", None, None, 3, 4, 2),
    ]
    expected += [
        ("c", "UPDATE", " 6", "7", 5, 6, 2),
        ("d", "UPDATE", " 7", "7", 7, 7, 1),
    ]
    assert_same_rows(result_df.drop("data_movimento", "modificado_em"), expected)


def test_change_quality_report(query):
    customers = [customer(1, "insert", None, written="x")] * 2 + [
        customer(2, "DELETE", "1.5", written=None)
    ]
    movements = [movement(3, "DELETE", "x", None, 2)]
    result_df = query(
        "change_quality_report", customer_changes=customers, movement_changes=movements
    )
    customer_counts = {
        "cliente_id": (3, 2, 1),
        "modificado_em": (2, 0, 2),
        "operacao": (3, 0, 2),
    }
    movement_counts = dict.fromkeys(
        ["data_movimento", "valor", "cliente_id", "modificado_em"], (0, 0, 0)
    )
    movement_counts |= {"id": (1, 0, 1), "operacao": (1, 0, 0)}
    expected = [
        ("customers", date(2025, 3, 1), column, *counts)
        for column, counts in customer_counts.items()
    ]
    expected += [
        ("movements", date(2025, 3, 2), column, *counts)
        for column, counts in movement_counts.items()
    ]
    assert_same_rows(result_df, expected)


def test_late_and_resent_changes(query):
    arrivals = [
        (5, "a", 1),
        (4, "a", 1),
        (3, "a", 2),
        (3, "a", 2),
        (4, "a", 2),
        (5, "a", 3),
    ]
    arrivals += [(9, None, 1), (8, None, 2)]
    changes = [movement(seq, "x", key, landed=day) for seq, key, day in arrivals]
    expected = [(3, 2, "overtaken", 5), (4, 2, "resent", 5), (5, 3, "resent", None)]
    result_df = query("late_and_resent_changes", movement_changes=changes)
    assert_same_rows(
        result_df, [(seq, march(day), "a", "x", *rest) for seq, day, *rest in expected]
    )


def test_change_sequence_faults(query):
    events = [
        (LEAST, "UPDATE", "known"),
        (2, "INSERT", "known"),
        (3, "DELETE", "new"),
        (4, "DELETE", "new"),
    ]
    events += [
        (5, "INSERT", "new"),
        (6, "INSERT", "fresh"),
        (7, "delete", "fresh"),
        (GREATEST, "INSERT", "fresh"),
    ]
    changes = [movement(*event) for event in events]
    result_df = query(
        "change_sequence_faults",
        movement_changes=changes,
        movement_snapshots=[movement_snapshot_row("known", "1", 1)],
    )
    expected = [
        (2, "known", "INSERT", LEAST, "insert_of_live_row"),
        (3, "new", "DELETE", None, "unknown_row"),
    ]
    expected += [(4, "new", "DELETE", 3, "change_of_deleted_row")]
    expected += [(GREATEST, "fresh", "INSERT", 6, "insert_of_live_row")]
    assert_same_rows(result_df, expected)


def test_replication_lag(query):
    def make_source_timestamp(lag_seconds: float) -> str:
        return str(march(1) - timedelta(seconds=lag_seconds))

    movements = [
        movement(seq, None, None, written=make_source_timestamp(lag))
        for seq, lag in enumerate([1, 5, 600.9, 601])
    ]
    movements += [
        movement(0, None, None, landed=2),
        movement(9, "INSERT", "a", written="NaT"),
    ]
    customers = [customer(1, "INSERT", "1", written=make_source_timestamp(-0.5))]
    expected = [
        ("movements", date(2025, 3, 1), 4, 5, 601, 601, 1),
        ("customers", date(2025, 3, 1), 1, -1, -1, -1, 0),
    ]
    assert_same_rows(
        query(
            "replication_lag", movement_changes=movements, customer_changes=customers
        ),
        expected,
    )


def test_movements_as_of(query):
    snapshots = [
        movement_snapshot_row("older", "1", 2),
        movement_snapshot_row("later", "1", 9),
        *(movement_snapshot_row(key, "1", 8) for key in "abc"),
    ]
    changes = [movement(2, "UPDATE", "a", "2", 1), movement(2, "UPDATE", "a", "3", 8)]
    changes += [movement(1, "DELETE", "a", landed=8)]
    changes += [
        movement(3, "DELETE", "b"),
        movement(4, "DELETE", "c", landed=9),
        movement(5, "UPDATE", "d", "x"),
    ]
    result_df = query(
        "movements_as_of", movement_snapshots=snapshots, movement_changes=changes
    )
    expected = [("a", 3, "change"), ("c", 1, "snapshot"), ("d", None, "change")]
    assert_same_rows(
        result_df,
        [(key, JAN, amount, 7, WRITTEN_AT, origin) for key, amount, origin in expected],
    )


def test_replica_reconciliation(query):
    initial_snapshot = [
        movement_snapshot_row(key, "1", 1) for key in ("same", "late", "extra", "other")
    ] + [movement_snapshot_row("null", "NaN", 1)]
    latest_snapshot = [
        movement_snapshot_row(key, amount, 5)
        for key, amount in (("same", "1.00"), ("late", "2"), ("null", "None"))
    ]
    latest_snapshot += [
        movement_snapshot_row("missing", "1", 5),
        movement_snapshot_row("other", "2", 5, owner="None"),
    ]
    changes = [
        movement(1, "UPDATE", "late", "2", landed=9),
        movement(2, None, None, landed=5),
    ]
    changes += [movement(3, "DELETE", "same", landed=6)]
    result_df = query(
        "replica_reconciliation",
        movement_snapshots=initial_snapshot + latest_snapshot,
        movement_changes=changes,
    )
    expected = [
        ("missing", "missing", None),
        ("extra", "extra", None),
        ("other", "different", "valor,cliente_id"),
    ]
    assert_same_rows(result_df, expected)


def test_month_restatements(query):
    snapshot = [
        movement_snapshot_row(key, "1", 2)
        for key in ("moved", "revalued", "deleted", "spoiled", "same")
    ]
    changes = [
        movement(1, "UPDATE", "moved", day="2025-02-09"),
        movement(2, "UPDATE", "revalued", "3"),
    ]
    changes += [movement(3, "DELETE", "deleted"), movement(4, "UPDATE", "spoiled", "x")]
    changes += [
        movement(5, "INSERT", "new", "2"),
        movement(6, "UPDATE", "same", "1.00", day="2025-01-31"),
    ]
    snapshot += [movement_snapshot_row("old", "1", 1)]
    result_df = query(
        "month_restatements", movement_snapshots=snapshot, movement_changes=changes
    )
    assert_same_rows(result_df, [(JAN, 500, 600, 1, 3, 1), (FEB, 0, 100, 1, 0, 0)])


def test_movement_city_at_time(query):
    customers = [
        customer(2, "UPDATE", "7", "Recife", landed=9),
        customer(3, "update", "7"),
        customer(5, "DELETE", "7"),
    ]
    customer_id_by_seq = {1: "7", 4: " 7", 6: "7", 7: "8", 8: "x"}
    movements = [
        movement(seq, "INSERT", "a", owner=customer_id)
        for seq, customer_id in customer_id_by_seq.items()
    ]
    movements += [movement(9, "UPDATE", "a")]
    customer_snapshots = [
        customer_snapshot_row("7", "Natal", 1),
        customer_snapshot_row("8", "Belém", 2),
    ]
    tables = {"customer_changes": customers, "customer_snapshots": customer_snapshots}
    expected = [
        (1, 7, None, "snapshot", "Natal"),
        (4, 7, 2, "live", "Recife"),
        (6, 7, 5, "deleted", None),
    ]
    expected += [(7, 8, None, "unseen", None), (8, None, None, "unseen", None)]
    assert_same_rows(
        query("movement_city_at_time", movement_changes=movements, **tables).drop("id"),
        expected,
    )


def test_changelog_transactions(query):
    changes = [
        "a: INSERT: id[int]:1",
        "A: UPDATE: old-key: id[int]:1 new-tuple: id[int]:2",
        "a: DELETE: id[int]:2",
    ]
    changes += ["a: TRUNCATE: (no-flags)", "b: INSERT: id[int]:'cut"]
    lines = [
        (1, "BEGIN"),
        *((1, f"table {change}") for change in changes),
        (1, "COMMIT"),
        (2, "message: x"),
    ]
    lines += [(2, "BEGIN"), *lines[:2], (3, "message: y")]
    expected = [
        (1, 1, 7, True, 1, 1, 1, 1, 1, 2, 2),
        (2, 9, 9, False, 0, 0, 0, 0, 0, 0, 0),
    ]
    assert_same_rows(query("changelog_transactions", change_log=log(*lines)), expected)


def test_changelog_schema_drift(query):
    changes = [
        "DELETE: gone[int]:1",
        "INSERT: id[int]:null",
        "UPDATE: id[int]:'null' note[text]:unchanged-toast-datum",
    ]
    changes += ["UPDATE: old-key: old[int]:1 new-tuple: id[bigint]:2", changes[1]]
    expected = [
        ("id", "int", "original", 2, 3, 2, 1),
        ("note", "text", "added", 3, 3, 1, 0),
    ]
    expected += [("id", "bigint", "retyped", 4, 4, 1, 0)]
    result_df = query(
        "changelog_schema_drift",
        change_log=log(*((1, f"table t: {change}") for change in changes)),
    )
    assert_same_rows(result_df, [("t", *row) for row in expected])
