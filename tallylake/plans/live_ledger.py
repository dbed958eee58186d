"""Incrementally load new exports into the bronze, silver and gold tables."""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame

from tallylake.operators.incremental import bloom_prefilter, unseen
from tallylake.operators.skew import skew_join
from tallylake.plans import ledger, silver
from tallylake.plans.medallion import GOLD_LEDGER, SILVER_INVOICES, SILVER_STATEMENTS
from tallylake.session import run_concurrently
from tallylake.sources.feeds import (
    INVOICES,
    STATEMENTS,
    Feed,
    parse_and_validate_lines,
    get_export_lines,
)
from tallylake.storage.keyed_table import KeyedTable
from tallylake.storage.lake import Lake
from tallylake.storage.scratch import Scratch

# Distinguishes the incremental tables maintained by ``refresh`` from the fully rebuilt ones.
LIVE_SUFFIX = "_live"

_HISTORY_LABEL = "history"


class AppendOnlyBronze:
    """Append-only bronze table for a feed."""

    def __init__(self, lake: Lake, feed: Feed, suffix: str):
        self.lake = lake
        self.feed = feed
        self.name = feed.name + suffix
        self.rows = lake.keyed(f"bronze.{self.name}", feed.landed_schema)

    def absorb(self, lines: DataFrame, label: str) -> DataFrame:
        """Parse and append the numbered ``lines`` of new files, quarantine rejects, and return the appended rows."""
        valid_rows, rejects = parse_and_validate_lines(lines, self.feed)
        run_concurrently(
            self.lake.spark,
            lambda: self.rows.append(valid_rows, label),
            lambda: self.lake.quarantine(self.name, rejects, label),
        )
        return self.rows.written(label)


class AppendOnlySilver:
    """Append-only silver tables for statements and invoices."""

    def __init__(self, lake: Lake, suffix: str):
        self.statements = lake.keyed(
            SILVER_STATEMENTS + suffix, silver.STATEMENT_SCHEMA
        )
        self.invoices = lake.keyed(SILVER_INVOICES + suffix, silver.INVOICE_SCHEMA)

    def absorb(
        self, statement_rows: DataFrame, invoice_rows: DataFrame, label: str
    ) -> tuple[DataFrame, DataFrame]:
        """Clean new bronze rows, then append and return the statements and invoices not already in silver."""
        statements = self.statements
        invoices = self.invoices
        run_concurrently(
            statements.spark,
            lambda: statements.append(
                silver.clean_statements(statement_rows, known=statements.read()), label
            ),
            lambda: invoices.append(
                silver.clean_invoices(invoice_rows, known=invoices.read()), label
            ),
        )
        return statements.written(label), invoices.written(label)


def load_history(
    lake: Lake,
    statement_rows: DataFrame,
    invoice_rows: DataFrame,
    null_safe: bool = False,
) -> KeyedTable:
    """Bootstrap the live bronze, silver and gold tables from previously ingested rows."""
    run_concurrently(
        lake.spark,
        lambda: AppendOnlyBronze(lake, STATEMENTS, LIVE_SUFFIX).rows.append(
            statement_rows, _HISTORY_LABEL
        ),
        lambda: AppendOnlyBronze(lake, INVOICES, LIVE_SUFFIX).rows.append(
            invoice_rows, _HISTORY_LABEL
        ),
        lambda: _recompute_accounts(
            lake, statement_rows, invoice_rows, _HISTORY_LABEL, null_safe
        ),
    )
    return lake.publish(_get_gold_table(lake))


def refresh(lake: Lake, exports: DataFrame, null_safe: bool = False) -> KeyedTable:
    """Ingest the new files in ``exports`` and incrementally update the ledger.

    Each load first records its files in a manifest. If it is interrupted, the next refresh resumes it
    with the same files, so every file is ingested exactly once.
    """
    manifest = lake.keyed("state.landed_files", "file_path string")

    def process_pending_load() -> None:
        label = manifest.last_label()
        if label in (None, _get_gold_table(lake).last_label()):
            return
        paths = manifest.written(label)
        pending_files = bloom_prefilter(exports, paths).join(
            paths, "file_path", "left_semi"
        )
        ingest_tasks = [
            partial(
                AppendOnlyBronze(lake, feed, LIVE_SUFFIX).absorb,
                get_export_lines(pending_files, feed),
                label,
            )
            for feed in (STATEMENTS, INVOICES)
        ]
        statement_rows, invoice_rows = run_concurrently(lake.spark, *ingest_tasks)
        _recompute_accounts(lake, statement_rows, invoice_rows, label, null_safe)

    process_pending_load()
    new_files = unseen(exports.select("file_path"), manifest.read(), ["file_path"])
    if not new_files.isEmpty():
        manifest.append(new_files, f"load-{uuid4().hex}")
        process_pending_load()
    return lake.publish(_get_gold_table(lake))


def _get_gold_table(lake: Lake) -> KeyedTable:
    return lake.keyed(
        GOLD_LEDGER + LIVE_SUFFIX, ledger.LEDGER_SCHEMA, key=["account_id"]
    )


def _recompute_accounts(
    lake: Lake,
    statement_rows: DataFrame,
    invoice_rows: DataFrame,
    label: str,
    null_safe: bool,
) -> None:
    """Load new bronze rows into silver and rebuild the ledger for each affected account.

    An account's ledger depends only on its own rows, so this also removes earlier bank payments
    matched by a late-arriving invoice. Gold is written last, and retries with the same ``label`` are
    idempotent: they only complete the unfinished steps.
    """
    silver_tables = AppendOnlySilver(lake, LIVE_SUFFIX)
    gold = _get_gold_table(lake)
    new_statements, new_invoices = silver_tables.absorb(
        statement_rows, invoice_rows, label
    )
    if not gold.exists():
        gold.overwrite(
            ledger.build_ledger(
                silver_tables.statements.read(),
                silver_tables.invoices.read(),
                null_safe,
            ),
            label,
        )
        return
    with Scratch(lake.spark) as scratch:
        affected_ids = new_statements.select("account_id").union(
            new_invoices.select("account_id")
        )
        accounts = scratch.keep_if_large(affected_ids.distinct())
        statements, invoices = (
            scratch.keep_if_large(
                skew_join(
                    table.read(near=accounts), accounts, ["account_id"], "left_semi"
                )
            )
            for table in (silver_tables.statements, silver_tables.invoices)
        )
        gold.replace(
            accounts, ledger.build_ledger(statements, invoices, null_safe), label
        )
