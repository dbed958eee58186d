"""Tests for ledger business rules on synthetic accounts and for the batch, incremental and streaming pipelines."""

from datetime import date, datetime
from random import Random
from unittest import mock

import pytest

from tallylake.plans import ledger, live_ledger, medallion, silver
from tallylake.plans.statements import upsert_corrections
from tallylake.queries import ledger_sql, statements_sql
from tallylake.sources.inputs import SCHEMAS, read_input
from tallylake.storage.lake import Lake
from tallylake.streaming.files import file_stream
from tallylake.streaming.ledger import (
    WITHDRAWAL_KEY,
    StreamedLedger,
    clean_new_statements,
)
from tests import awkward
from tests.compare import assert_matches_sql, assert_same_rows, connect
from tests.support import crash_before_marking, write_parquet_file, make_df

STATEMENT = SCHEMAS["statement_rows"]
INVOICE = SCHEMAS["invoice_rows"]
PAYMENT = ledger.INVOICE_PAYMENT
LANDED = datetime(2024, 7, 1)


def bank(
    account: int,
    date_str: str,
    transaction_id: str | None,
    description: str,
    amount: float,
) -> tuple:
    return account, date_str, amount, transaction_id, description, "s.csv", LANDED


def card(account: int, due: str, title: str | None, amount: float) -> tuple:
    return account, date(2024, 4, 20), title, amount, f"Fatura_{due}.csv", LANDED


# Rows are identified by amount. Account 1 pays a known invoice, account 2 does so without a transaction ID,
# and account 3's invoice contains no valid purchases.
BANK_ROWS = [
    bank(1, "20/05/2024", "p", PAYMENT, -1.0),
    bank(1, "20/06/2024", "q", PAYMENT, -2.0),
    bank(1, "21/05/2024", "p", "Tarifa", -3.0),
    bank(1, "21/05/2024", None, "Tarifa", -4.0),
    bank(1, "22/05/2024", "r", "Tarifa", -5.0),
    bank(1, "22/05/2024", "r", "Tarifa", -5.0),
    bank(2, "01/05/2024", None, PAYMENT, -6.0),
    bank(2, "02/05/2024", "s", "Tarifa", -7.0),
    bank(3, "20/05/2024", "p", PAYMENT, -8.0),
    bank(3, "31/02/2024", None, "Tarifa", -9.0),
]
CARD_ROWS = [
    card(1, "2024-05-10", "Loja - 1/2", 10.0),
    card(2, "2024-05-31", "Loja", 11.0),
    card(3, "2024-05-10", ledger.PAYMENT_RECEIVED, 12.0),
    card(3, "2024-05-10", None, 13.0),
]


def make_silver_dfs(spark, bank_rows: list[tuple], card_rows: list[tuple]):
    return (
        silver.clean_statements(make_df(spark, STATEMENT, bank_rows)),
        silver.clean_invoices(make_df(spark, INVOICE, card_rows)),
    )


def sorted_expense_amounts(df) -> list[float]:
    return sorted(-row.valor for row in df.collect())


def test_paid_invoice_is_not_double_counted(either):
    assert sorted_expense_amounts(
        ledger.build_ledger(*make_silver_dfs(either, BANK_ROWS, CARD_ROWS))
    ) == [2, 5, 8, 9, 10, 11]


def test_null_safe_ledger_does_not_drop_rows_due_to_null_ids(either):
    assert sorted_expense_amounts(
        ledger.build_ledger(
            *make_silver_dfs(either, BANK_ROWS, CARD_ROWS), null_safe=True
        )
    ) == [2, 4, 5, 7, 8, 9, 10, 11]


def test_reports_reason_for_each_excluded_row(spark):
    assert dict(
        ledger.find_excluded_rows(*make_silver_dfs(spark, BANK_ROWS, CARD_ROWS))
        .select("valor", "reason")
        .collect()
    ) == {
        -1: "matched_payment",
        -3: "shares_payment_id",
        -4: "no_id",
        -6: "matched_payment",
        -7: "payment_without_id",
        -12: "payment_received",
        -13: "no_description",
    }


def test_silver_standardizes_statements_and_invoices(spark):
    statements_df, invoices_df = make_silver_dfs(
        spark,
        [bank(1, "02/05/2024", "t", "Pix - Ana - 1", float("nan"))],
        [card(1, "2024-05-10", "Loja - 1/2", 0.0)],
    )
    payment_date = date(2024, 5, 2)
    purchase_date = date(2024, 4, 20)
    due_date = date(2024, 5, 10)
    assert_same_rows(
        statements_df,
        [
            (
                1,
                "t",
                payment_date,
                payment_date,
                "Pix - Ana - 1",
                "Debito",
                "RECEBIDO",
                float("nan"),
                "Ana ",
            )
        ],
    )
    assert_same_rows(
        invoices_df,
        [(1, purchase_date, due_date, "Loja - 1/2", "Credito", "PAGO", 0.0, "Loja")],
    )
    assert str(invoices_df.first().valor) == "0.0"


def test_pipeline_resumes_after_last_completed_stage(spark, lake, awkward_dir):
    exports_df = read_input(spark, awkward_dir, "export_files")
    with crash_before_marking("runs/nightly/silver"):
        medallion.run_pipeline(lake, "nightly", exports_df)
    with pytest.raises(LookupError):
        lake.read(medallion.GOLD_LEDGER)

    with mock.patch.object(
        medallion, "build_bronze", wraps=medallion.build_bronze
    ) as build_bronze_spy:
        for run_id, expected_calls in (("nightly", 0), ("next-night", 1)):
            gold_df = medallion.run_pipeline(lake, run_id, exports_df)
            assert build_bronze_spy.call_count == expected_calls
            assert_matches_sql(
                gold_df, connect(awkward_dir), ledger_sql.EXPORTS_TO_LEDGER
            )


def test_refresh_rewrites_only_changed_accounts_and_recovers_from_crash(spark, lake):
    live_ledger.load_history(
        lake, make_df(spark, STATEMENT, BANK_ROWS), make_df(spark, INVOICE, CARD_ROWS)
    )
    late_invoice = (
        "1/Fatura_2024-06-10.csv",
        1,
        "fatura",
        LANDED,
        "date,title,amount\n2024-05-20,Loja,14",
    )
    duplicate = (
        "3/s.csv",
        3,
        "extrato",
        LANDED,
        f"Data,Valor,Identificador,Descricao\n20/05/2024,-8,p,{PAYMENT}",
    )
    exports_df = make_df(spark, SCHEMAS["export_files"], [late_invoice, duplicate])
    with crash_before_marking("/gold/"):
        live_ledger.refresh(lake, exports_df)
    for _ in range(2):
        gold_table = live_ledger.refresh(lake, exports_df)
        assert sorted_expense_amounts(gold_table.read()) == [5, 8, 9, 10, 11, 14]
    load_label = gold_table.last_label()
    assert {row.account_id for row in gold_table.written(load_label).collect()} == {1}


def test_streaming_ledger_retracts_rows_on_late_arriving_invoice(spark, lake):
    def run_stream():
        streams = file_stream(spark, lake.folder("bank"), STATEMENT), file_stream(
            spark, lake.folder("card"), INVOICE
        )
        return StreamedLedger(lake).run(*streams).read()

    write_parquet_file(lake.folder("bank"), STATEMENT, BANK_ROWS)
    assert sorted_expense_amounts(run_stream()) == [1, 2, 3, 4, 5, 6, 7, 8, 9]
    write_parquet_file(lake.folder("card"), INVOICE, CARD_ROWS)
    with crash_before_marking("/gold/"):
        run_stream()
    assert StreamedLedger(lake).gold.read().count() == 9
    assert sorted_expense_amounts(run_stream()) == [2, 5, 8, 9, 10, 11]


def test_streaming_ledger_matches_full_rebuild_after_each_micro_batch(either):
    rng = Random(8)
    tables = awkward.tables(seed=2)
    streaming_ledger = StreamedLedger(Lake.fresh(either))
    bank_rows, card_rows = [], []
    for batch_id, (bank_count, card_count) in enumerate([(200, 2), (0, 20), (200, 40)]):
        bank_batch = rng.sample(tables["statement_rows"], bank_count)
        card_batch = rng.sample(tables["invoice_rows"], card_count)
        bank_rows = bank_rows + bank_batch
        card_rows = card_rows + card_batch
        streaming_ledger.apply(
            make_df(either, STATEMENT, bank_batch),
            make_df(either, INVOICE, card_batch),
            f"batch-{batch_id}",
        )
        expected_df = ledger.build_ledger(
            *make_silver_dfs(either, bank_rows, card_rows)
        )
        assert_same_rows(streaming_ledger.gold.read().drop(WITHDRAWAL_KEY), expected_df)


def test_silver_deduplicates_rows_arriving_years_late(spark, lake):
    folder = lake.folder("bank")
    late_landed_at = datetime(2030, 1, 1)
    for rows in (BANK_ROWS[8:], [(*row[:-1], late_landed_at) for row in BANK_ROWS[7:]]):
        write_parquet_file(folder, STATEMENT, rows)
        silver_table = clean_new_statements(lake, file_stream(spark, folder, STATEMENT))
    assert_same_rows(
        silver_table.read().select("valor", "first_landed_at"),
        [(-7.0, late_landed_at), (-8.0, LANDED), (-9.0, LANDED)],
    )


def test_upsert_corrections_is_idempotent_and_independent_of_batching(
    spark, lake, awkward_dir
):
    rows = [
        tuple(row) for row in read_input(spark, awkward_dir, "statement_rows").collect()
    ]
    for batch_id, batch_rows in enumerate([rows[200:], rows[:250], rows[100:300]]):
        current_table = upsert_corrections(
            lake, make_df(spark, STATEMENT, batch_rows), f"load-{batch_id}"
        )
    reference_sql = statements_sql.STATEMENT_CORRECTIONS_UPSERT
    assert_matches_sql(
        current_table.read().drop("landed_at"), connect(awkward_dir), reference_sql
    )
