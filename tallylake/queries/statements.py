"""Queries for bank statements and transfers between accounts."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallylake.plans import statements, transfers
from tallylake.queries.tables import get_cleaned_invoices, get_cleaned_statements
from tallylake.sources.inputs import read_input
from tallylake.sources.replay import split_loads_at
from tallylake.storage.lake import Lake


def file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each statement file, counting the entries not seen in any earlier file.

    A file with no new entries contains only duplicates of earlier exports.
    """
    return statements.file_lineage(read_input(spark, data_dir, "statement_rows"))


def statement_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of consecutive months for which an account has no statement.

    These months need a backfill. Periods before an account's first row or after its last do not count as gaps.
    """
    return statements.find_coverage_gaps(read_input(spark, data_dir, "statement_rows"))


def statement_corrections_upsert(
    spark: SparkSession, data_dir: str, cut: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Upsert the rows landed before ``cut``, then the rest, and return the latest version of each transaction.

    Banks amend amounts and descriptions in later exports, which silver would keep as separate rows. ``amended``
    flags transactions whose versions differ.
    """
    lake = Lake.fresh(spark)
    for label, batch_df in split_loads_at(
        read_input(spark, data_dir, "statement_rows"), cut
    ).items():
        table = statements.upsert_corrections(lake, batch_df, label)
    return table.read().drop("landed_at")


def daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's running balance and rolling 30-day spending for every day with transactions.

    Statements have no opening balance, so the running balance starts at zero.
    """
    return statements.compute_daily_balances(get_cleaned_statements(spark, data_dir))


def internal_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transfers whose debit and credit legs are both in the lake.

    Legs are matched on transaction id. Ids with more than two legs are ambiguous and are excluded.
    """
    return transfers.pair_transfers(read_input(spark, data_dir, "statement_rows"))


def transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to its connected component in the transfer graph.

    Each group, such as a household, is the unit for a consolidated ledger. The group id is its smallest
    account id.
    """
    statements_df = read_input(spark, data_dir, "statement_rows")
    return transfers.group_connected_accounts(
        statements_df, transfers.pair_transfers(statements_df)
    )


def household_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly inflows and outflows per account group, reporting internal transfers separately.

    Summing per-account cash flows would count each internal transfer as both income and spending.
    """
    return transfers.compute_group_cash_flow(
        read_input(spark, data_dir, "statement_rows"),
        get_cleaned_invoices(spark, data_dir),
    )


def transfer_trace(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 1, 1),
    origin: int | None = None,
) -> DataFrame:
    """Find the accounts reachable from ``origin`` (by default the most frequent sender) since ``start``.

    Each transfer in a path must be sent no earlier than the previous one arrived. Amounts are ignored.
    """
    return transfers.trace_transfers(internal_transfers(spark, data_dir), start, origin)
