"""Incremental streaming pipeline from raw exports to the ledger."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.operators.incremental import unseen
from tallylake.operators.skew import join_on
from tallylake.plans import ledger, silver
from tallylake.plans.landing import get_raw_folder
from tallylake.plans.live_ledger import AppendOnlyBronze, AppendOnlySilver
from tallylake.plans.medallion import GOLD_LEDGER, SILVER_STATEMENTS
from tallylake.session import run_concurrently
from tallylake.sources.feeds import (
    INVOICES,
    STATEMENTS,
    Feed,
    get_export_lines,
    with_account_id,
)
from tallylake.sources.files import split_lines, strip_bom_and_trailing_cr
from tallylake.storage.keyed_table import KeyedTable
from tallylake.storage.lake import Lake
from tallylake.streaming.files import process_available_batches, read_whole_file_stream

# Name suffix for the tables maintained by these streams.
STREAMED_SUFFIX = "_streamed"
# Key column used to delete bank rows from the streamed ledger: '#<id>', or '' if the id is null.
WITHDRAWAL_KEY = "withdrawal_key"

_ACCOUNT_MONTH_KEYS = ["account_id", "month"]


def ingest_new_files(
    lake: Lake, feed: Feed, exports: DataFrame | None = None
) -> KeyedTable:
    """Append each file that has arrived since the last run to the feed's streamed bronze table.

    Files are read from ``exports``, a stream of archive rows, or by default from the feed's raw folder. Each
    file is read whole, so for gigabyte-sized files use the batch job ``plans.landing.land``, which splits them.
    """
    lines = (
        _read_line_stream(lake, feed)
        if exports is None
        else get_export_lines(exports, feed)
    )
    bronze = AppendOnlyBronze(lake, feed, STREAMED_SUFFIX)
    process_available_batches(
        lake.folder("checkpoints", bronze.rows.name), bronze.absorb, lines
    )
    return lake.publish(bronze.rows)


def clean_new_statements(lake: Lake, statement_rows: DataFrame) -> KeyedTable:
    """Clean and deduplicate a stream of bronze rows, appending each transaction to silver on first arrival.

    Duplicates can arrive months apart, so they are checked against the stored table rather than
    streaming state, which a watermark would expire.
    """
    table = lake.keyed(
        f"{SILVER_STATEMENTS}_arrivals",
        f"{silver.STATEMENT_SCHEMA}, first_landed_at timestamp_ntz",
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        table.append(
            silver.clean_statements(
                batch_df, known=table.read(), with_first_landing=True
            ),
            label,
        )

    process_available_batches(
        lake.folder("checkpoints", table.name), process_batch, statement_rows
    )
    return lake.publish(table)


class StreamedLedger:
    """Ledger built incrementally from two bronze streams, either of which may be ahead of the other.

    Matched payments are append-only, so an excluded bank row is never restored. Each batch therefore
    writes only its own rows and the keys of the rows it deletes, regardless of how much history its
    accounts have. New matches are looked up in two small state tables: the ``invoiced`` months and
    the payments that are still ``unmatched``.
    """

    def __init__(self, lake: Lake):
        self.lake = lake
        self.silver = AppendOnlySilver(lake, STREAMED_SUFFIX)
        self.invoiced = lake.keyed(
            "state.invoiced_months", "account_id bigint, month date"
        )
        self.unmatched = lake.keyed(
            "state.unmatched_payments",
            "account_id bigint, month date, identificador string",
            _ACCOUNT_MONTH_KEYS,
        )
        self.matches = lake.keyed(
            "state.matched_payments", "account_id bigint, identificador string"
        )
        self.gold = lake.keyed(
            GOLD_LEDGER + STREAMED_SUFFIX,
            f"{ledger.LEDGER_SCHEMA}, {WITHDRAWAL_KEY} string",
            ["account_id", WITHDRAWAL_KEY],
        )

    def run(self, statement_rows: DataFrame, invoice_rows: DataFrame) -> KeyedTable:
        """Process all available data from both streams and publish the gold ledger."""
        process_available_batches(
            self.lake.folder("checkpoints", self.gold.name),
            self.apply,
            statement_rows,
            invoice_rows,
        )
        return self.lake.publish(self.gold)

    def apply(
        self, statement_rows: DataFrame, invoice_rows: DataFrame, label: str
    ) -> None:
        """Process one micro-batch. Gold is written last, and retries with the same ``label`` are idempotent."""
        statements, invoices = self.silver.absorb(statement_rows, invoice_rows, label)
        self._match_payments(statements, invoices, label)

        bank_rows = ledger.exclude_matched_payment_ids(
            statements, self.matches.read(near=statements.select("account_id"))
        )
        new_rows = _with_withdrawal_key(bank_rows).unionByName(
            ledger.get_card_rows(invoices), allowMissingColumns=True
        )
        self.gold.replace(self._withdrawn(label), new_rows, label)

    def _match_payments(
        self, statements: DataFrame, invoices: DataFrame, label: str
    ) -> None:
        """Match the batch's payments against all invoiced months, and its months against earlier unmatched payments."""
        batch_months = ledger.get_invoice_months(invoices).dropna()
        payments = (
            ledger.get_invoice_payments(statements)
            .select(self.unmatched.schema.names)
            .dropna(subset="month")
        )
        existing_months = self.invoiced.read(
            near=payments.select(_ACCOUNT_MONTH_KEYS).union(batch_months), without=label
        )
        invoiced_months = existing_months.union(batch_months)
        candidates = payments.union(
            self.unmatched.read(near=batch_months, without=label)
        ).distinct()
        matched_df = join_on(
            candidates, invoiced_months, _ACCOUNT_MONTH_KEYS, "left_semi"
        ).drop("month")
        unmatched_df = join_on(
            payments.distinct(), invoiced_months, _ACCOUNT_MONTH_KEYS, "left_anti"
        )
        run_concurrently(
            self.lake.spark,
            lambda: self.invoiced.append(
                join_on(
                    batch_months, existing_months, _ACCOUNT_MONTH_KEYS, "left_anti"
                ),
                label,
            ),
            lambda: self.unmatched.replace(
                join_on(batch_months, candidates, _ACCOUNT_MONTH_KEYS, "left_semi"),
                unmatched_df,
                label,
            ),
            lambda: self.matches.append(
                unseen(matched_df, self.matches.read(), matched_df.columns), label
            ),
        )

    def _withdrawn(self, label: str) -> DataFrame:
        """Return the keys of the bank rows to delete because of the batch's matched payments."""
        matches = self.matches.written(label)
        null_id_keys = matches.withColumn("identificador", F.lit(None))
        # A matched payment with a null id excludes every bank row of its account.
        excluded_accounts = matches.filter("identificador IS NULL").select("account_id")
        excluded_keys = matches.union(null_id_keys)
        if not excluded_accounts.isEmpty():
            bank_keys = self.silver.statements.read(near=excluded_accounts).select(
                matches.columns
            )
            excluded_keys = excluded_keys.union(
                join_on(bank_keys, excluded_accounts, ["account_id"], "left_semi")
            )
        return _with_withdrawal_key(excluded_keys).select(self.gold.key).distinct()


def follow_exports(lake: Lake) -> KeyedTable:
    """Ingest new files from both feeds' raw folders and apply their rows to the streamed ledger."""
    streamed_ledger = StreamedLedger(lake)
    feeds = (STATEMENTS, INVOICES)

    def process_batch(
        statement_lines: DataFrame, invoice_lines: DataFrame, label: str
    ) -> None:
        ingest_tasks = [
            partial(AppendOnlyBronze(lake, feed, "_followed").absorb, lines, label)
            for feed, lines in zip(feeds, (statement_lines, invoice_lines))
        ]
        streamed_ledger.apply(*run_concurrently(lake.spark, *ingest_tasks), label)

    process_available_batches(
        lake.folder("checkpoints", "exports"),
        process_batch,
        *[_read_line_stream(lake, feed) for feed in feeds],
    )
    return lake.publish(streamed_ledger.gold)


def _read_line_stream(lake: Lake, feed: Feed) -> DataFrame:
    folder = get_raw_folder(lake, feed)
    return split_lines(
        with_account_id(
            strip_bom_and_trailing_cr(read_whole_file_stream(lake.spark, folder)),
            folder,
        )
    )


def _with_withdrawal_key(bank_rows: DataFrame) -> DataFrame:
    return bank_rows.withColumn(
        WITHDRAWAL_KEY, F.expr("coalesce('#' || identificador, '')")
    )
