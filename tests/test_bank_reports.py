"""Test bank, card and API reports against hand-computed results. All input is synthetic."""

import json
from collections import Counter
from datetime import date, datetime

from tallylake.queries.catalog import QUERIES
from tests.compare import assert_same_rows

NAN = float("nan")
EARLY = datetime(2024, 7, 1)
LATE = datetime(2024, 7, 1, 0, 0, 0, 1)
JAN, FEB, MAR, APR = (date(2024, month, 1) for month in (1, 2, 3, 4))
PAYMENT = "Pagamento de fatura"


def bank(
    day,
    amount,
    transaction_id,
    description="Compra",
    account=1,
    file="a.csv",
    landed=EARLY,
) -> tuple:
    """Build a bank statement row. The year defaults to 2024 if ``day`` omits it."""
    return (
        account,
        f"{day}/2024" if day and len(day) == 5 else day,
        amount,
        transaction_id,
        description,
        file,
        landed,
    )


def card(day, title, amount, due="2024-02-10", account=1, landed=EARLY) -> tuple:
    return account, day, title, amount, f"Fatura_{due}.csv", landed


def page(path, endpoint, offset=0, total=1, fetched=1, races=(), **table) -> tuple:
    data = {
        "series": "s",
        "offset": str(offset),
        "total": str(total),
        "RaceTable": {**table, "Races": list(races)},
    }
    return path, endpoint, datetime(2025, 3, fetched), json.dumps({"MRData": data})


def test_monthly_cash_flow(query):
    statements = [
        bank("05/01", 10.0, "a"),
        bank("06/01", -0.005, "b"),
        bank("07/01", NAN, "c"),
        bank(None, 1.0, "d"),
    ]
    statements += [
        bank("01/02", -1.0, "e"),
        bank("10/02", -4.0, "f", PAYMENT),
        bank("01/04", 1e8, "g"),
    ]
    statements += [bank("02/04", 2.0, "h")]
    invoices = [card(JAN, "Loja", 5.0), card(JAN, "Loja", -1.0)]
    expected = [
        (1, JAN, 2, 1000, 1, 0, 999, None),
        (1, FEB, 3, 100, 600, 500, -500, -1499),
    ]
    result_df = query(
        "monthly_cash_flow", statement_rows=statements, invoice_rows=invoices
    )
    assert_same_rows(result_df, [*expected, (1, APR, 1, 200, 0, 0, 200, None)])


def test_ledger_subtotals(query):
    statements = [
        bank("05/01", -1.0, "a"),
        bank("05/01", -1.0, "b"),
        bank("09/01", -2.0, "c", account=2),
    ]
    result_df = query(
        "ledger_subtotals",
        statement_rows=statements,
        invoice_rows=[card(None, "Loja", NAN)],
    )
    bank_totals = (3, 2, -400, 0)
    card_totals = (1, 1, 0, 1)
    grand_totals = (4, 2, -400, 1)
    groups = [
        ("2024-01", "Debito", bank_totals),
        ("2024-01", "all", bank_totals),
        ("all", "Debito", bank_totals),
    ]
    groups += [
        ("unknown", "Credito", card_totals),
        ("unknown", "all", card_totals),
        ("all", "Credito", card_totals),
    ]
    groups += [("all", "all", grand_totals)]
    assert_same_rows(
        result_df,
        [
            (*keys, kind, *totals)
            for *keys, totals in groups
            for kind in ("PAGO", "all")
        ],
    )


def test_top_payees(query):
    payments = [
        ("ZOÉ ", -2.0),
        ("zoé", -2.0),
        ("Zoe", -2.0),
        *((name, -1.0) for name in "dcba"),
        ("d", 9.0),
        ("d", -0.004),
    ]
    statements = [
        bank("05/01", amount, str(key), f"Pix - {name}")
        for key, (name, amount) in enumerate(payments)
    ]
    statements += [
        bank("05/01", -7.0, "nameless"),
        bank("05/01/2023", -3.0, "old", "Pix - d"),
    ]
    expected = [
        (1, 2024, 1, "zoé", 400, 2, 0.4),
        (1, 2024, 2, "zoe", 200, 1, 0.2),
        (1, 2023, 1, "d", 300, 1, 1.0),
    ]
    expected += [
        (1, 2024, rank, name, 100, 1, 0.1) for rank, name in enumerate("abc", 3)
    ]
    assert_same_rows(query("top_payees", statement_rows=statements), expected)


def test_ledger_as_of(query):
    statements = [
        bank("10/02", -5.0, "p", PAYMENT),
        bank("10/02", -5.0, "p", PAYMENT, landed=LATE),
    ]
    statements += [
        bank("01/02", 1.0, None),
        bank("02/02", 2.0, "q"),
        bank("03/02", 3.0, "r"),
    ]
    statements += [
        bank("11/02", -6.0, "q", PAYMENT, landed=LATE),
        bank("10/02", -7.0, "x", PAYMENT, account=2),
    ]
    statements += [
        bank("04/02", 4.0, "y", account=2),
        bank("12/02", -8.0, None, PAYMENT, account=2, landed=LATE),
    ]
    invoices = [card(JAN, "Loja", 5.0, landed=LATE), card(JAN, "Bar", 9.0, account=2)]
    result_df = query(
        "ledger_as_of", statement_rows=statements, invoice_rows=invoices
    ).select("valor", "status")
    statuses = {
        "withdrawn_by_invoice": (-5.0, 1.0),
        "withdrawn_by_statement": (2.0, 4.0),
        "kept": (3.0, -9.0),
    }
    assert_same_rows(
        result_df,
        [
            (amount, status)
            for status, amounts in statuses.items()
            for amount in amounts
        ],
    )


def test_file_lineage(query):
    statements = [bank("05/01", NAN, None, None, file=name) for name in ("b", "b", "B")]
    statements += [bank("05/01", NAN, None, None, file="A", landed=LATE)]
    statements += [bank("5/1/2024", 1.0, "x", file="A", landed=LATE)]
    statements += [
        bank("09/02", 1.0, "x", file="b", landed=LATE),
        bank(None, NAN, None, None, account=2, file="b"),
    ]
    jan_5 = date(2024, 1, 5)
    expected = [
        (1, "B", EARLY, 1, 1, jan_5, jan_5),
        (1, "b", EARLY, 3, 1, jan_5, date(2024, 2, 9)),
    ]
    expected += [(1, "A", LATE, 2, 1, jan_5, jan_5), (2, "b", EARLY, 1, 1, None, None)]
    assert_same_rows(query("file_lineage", statement_rows=statements), expected)


def test_statement_coverage_gaps(query):
    days = ["30/11/2023", "30/11/2023", "31/02", "01/03", "30/04", "01/06"]
    statements = [
        *(bank(day, 1.0, "a") for day in days),
        bank("01/01", 1.0, "a", account=2),
    ]
    expected = [
        (1, date(2023, 12, 1), FEB, 3),
        (1, date(2024, 5, 1), date(2024, 5, 1), 1),
    ]
    assert_same_rows(
        query("statement_coverage_gaps", statement_rows=statements), expected
    )


def test_daily_balance(query):
    statements = [
        bank("01/01", 5.0, "a"),
        *[bank("01/01", -2.0, "b")] * 2,
        bank("30/01", -4.0, "c", PAYMENT),
    ]
    statements += [bank("31/01", 9.0, "d"), bank("15/01", NAN, "e")]
    expected = [
        (1, 300, 300, 200, 300),
        (30, -400, -100, 600, -100),
        (31, 900, 800, 400, -100),
    ]
    result_df = query("daily_balance", statement_rows=statements)
    assert_same_rows(
        result_df, [(1, date(2024, 1, day), *metrics) for day, *metrics in expected]
    )


def test_internal_transfers(query):
    legs = {
        "good": [
            (1, "02/01", -1.004),
            (1, "02/01", -1.0),
            (2, "01/01", 1.0),
            (3, None, 1.0),
            (3, "01/01", 0.001),
        ],
        "three legs": [(1, "01/01", -1.0), (2, "01/01", 1.0), (2, "02/01", 1.0)],
        "one account": [(1, "01/01", -1.0), (1, "01/01", 1.0)],
        "uneven": [(1, "01/01", -1.0), (2, "01/01", 1.01)],
        None: [(1, "01/01", -1.0), (2, "01/01", 1.0)],
    }
    statements = [
        bank(day, amount, key, account=account)
        for key in legs
        for account, day, amount in legs[key]
    ]
    result_df = query("internal_transfers", statement_rows=statements)
    assert_same_rows(result_df, [("good", 1, 2, date(2024, 1, 2), JAN, 100)])


def test_internal_transfer_is_counted_once_despite_amendment_or_null_id_payment(query):
    statements = [
        bank("31/01", -3.0, "t", description)
        for description in ("Pix", "Pix - revisto")
    ]
    statements += [
        bank("01/02", 3.0, "t", account=2),
        bank("05/01", 10.0, "pay"),
        bank("10/02", -5.0, None, PAYMENT),
    ]
    statements += [bank("05/01", -1.0, "alone", account=3)]
    result_df = query(
        "household_cash_flow",
        statement_rows=statements,
        invoice_rows=[card(JAN, "Loja", 5.0)],
    )
    assert_same_rows(
        result_df,
        [(1, JAN, 1, 1000, 0, 300), (1, FEB, 2, 0, 500, 0), (3, JAN, 1, 0, 100, 0)],
    )


def test_household_internal_totals_match_transfer_group_totals(spark, sample_dir):
    cash_flow_df, groups_df = (
        QUERIES[name](spark, sample_dir)
        for name in ("household_cash_flow", "transfer_groups")
    )
    totals = Counter(
        dict(cash_flow_df.groupBy("group_id").sum("internal_cents").collect())
    )
    assert totals.total() and totals == Counter(
        dict(groups_df.select("group_id", "internal_cents").collect())
    )


def test_collapsed_purchases(query):
    invoices = [card(JAN, "Café", 2.0)] * 2 + [
        card(JAN, "Café", 2.001, landed=LATE)
    ] * 3
    invoices += [card(JAN, "café", 2.0), card(JAN, "café", 2.0, landed=LATE)]
    invoices += [
        card(JAN, "Estorno", -2.0),
        card(JAN, "Sem data", 2.0, due="2024-02-30"),
    ] * 2
    expected = [(1, date(2024, 2, 10), JAN, "Café", 200, 3, 400)]
    assert_same_rows(query("collapsed_purchases", invoice_rows=invoices), expected)


def test_invoice_reconciliation(query):
    charges = [
        ("Loja", 5.0),
        ("Estorno", -1.0),
        ("Pagamento recebido", -9.0),
        (None, 9.0),
    ]
    invoices = [
        card(JAN, *charge, account=account)
        for charge in charges
        for account in (1, 2, 3, 4)
    ]
    payments = [(1, -1.0), (1, -3.0), (2, -3.99), (3, -4.01), (4, NAN), (5, -2.0)]
    statements = [
        bank("28/02", amount, "p", PAYMENT, account) for account, amount in payments
    ]
    expected = [
        (400, 400, 2, "settled"),
        (400, 399, 1, "underpaid"),
        (400, 401, 1, "overpaid"),
        (400, 0, 0, "unpaid"),
    ]
    expected += [(0, 200, 1, "no_invoice")]
    result_df = query(
        "invoice_reconciliation", statement_rows=statements, invoice_rows=invoices
    )
    assert_same_rows(
        result_df, [(account, FEB, *row) for account, row in enumerate(expected, 1)]
    )


def test_card_debt_by_month(query):
    invoices = [
        card(JAN, "Loja", 5.0),
        card(FEB, "TV", 9.0, "2024-04-10"),
        card(FEB, "Estorno", -1.0, "2024-04-10"),
    ]
    invoices += [
        card(JAN, "Pagamento recebido", -7.0),
        card(None, "Bar", 7.0),
        card(MAR, "Bar", 7.0, due="sem data"),
    ]
    expected = [(1, JAN, 500, 0, 500), (1, FEB, 800, 500, 800), (1, APR, 0, 800, 0)]
    assert_same_rows(query("card_debt_by_month", invoice_rows=invoices), expected)


def test_api_paging_gaps(query):
    fetches = [
        ("a", 0, 9000, 1),
        ("b", 0, 2000, 2),
        ("c", 2000, 3001, 2),
        ("d", 500, 1, 1),
    ]
    pages = [
        page(path, "laps", *rest, season="2020", round="1") for path, *rest in fetches
    ]
    pages += [
        page("e", "schedule", total=0),
        page("f", "results", total=1000, offset=1000),
        page("g", "x", offset=-1),
    ]
    expected = [
        ("laps", "s", "2020", "1", 3001, 4, 2, 1000, 1),
        ("schedule", "s", "", "", 0, 1, 0, None, 0),
    ]
    assert_same_rows(
        query("api_paging_gaps", api_pages=pages),
        [*expected, ("results", "s", "", "", 1000, 1, 1, 0, 0)],
    )


def make_pitstops_page(
    path: str, fetched: int, race_round: str, *stops: tuple
) -> tuple:
    race = {
        "PitStops": [dict(zip(("driverId", "lap", "duration"), stop)) for stop in stops]
    }
    return page(
        path, "pitstops", fetched=fetched, races=[race], season="2020", round=race_round
    )


def test_api_pit_stops(query):
    original_page = make_pitstops_page(
        "z",
        1,
        "1",
        ("ana", "5", "22.000"),
        ("ana", "9", "1:02.003"),
        ("rui", "x", "20.000"),
    )
    corrected_page = make_pitstops_page(
        "a", 2, "1", ("ana", "05", "23.500"), ("rui", "5", "slow")
    )
    expected = [(5, "ana", 23_500), (9, "ana", 62_003), (5, "rui", None)]
    result_df = query("api_pit_stops", api_pages=[original_page, corrected_page])
    assert_same_rows(result_df, [("s", "2020", "1", *row) for row in expected])


def test_api_pages_to_race_summary(query):
    timings = [("1", "1", "1:01.000"), ("2", "1", "1:00.500"), ("10", "", "")]
    laps = [
        {"number": n, "Timings": [{"driverId": "ana", "position": pos, "time": time}]}
        for n, pos, time in timings
    ]
    pages = [
        page(f"l{n}", "laps", races=[{"Laps": laps}], season="2020", round=n)
        for n in "123"
    ]
    pages += [
        make_pitstops_page("p", 1, "1", ("ana", "5"), ("ana", "9")),
        make_pitstops_page("q", 2, "1", ("ana", "05")),
    ]
    pages += [make_pitstops_page("r", 1, "2")]
    for path, fetched, names in (("z", 1, ["Old"]), ("a", 2, ["Draft", "Final"])):
        schedule = [{"round": "1", "raceName": name} for name in names]
        pages += [
            page(path, "schedule", fetched=fetched, races=schedule, season="2020")
        ]
    expected = [("1", "Final", 2), ("2", None, 0), ("3", None, None)]
    result_df = query("api_pages_to_race_summary", api_pages=pages)
    assert_same_rows(
        result_df,
        [
            ("s", "2020", n, "ana", name, 3, 2, None, 60_500, stops)
            for n, name, stops in expected
        ],
    )
