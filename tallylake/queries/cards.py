"""Queries on card invoices and merchants."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallylake.plans import cards, merchants
from tallylake.queries.tables import (
    card_purchases,
    get_cleaned_invoices,
    get_cleaned_statements,
)
from tallylake.sources.inputs import read_input
from tallylake.sources.replay import split_loads_at
from tallylake.storage.lake import Lake


def collapsed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeated purchases collapsed by silver deduplication, with the amount undercounted.

    Identical rows within one invoice delivery are real purchases; a redelivered invoice adds none.
    """
    return cards.collapsed_purchases(read_input(spark, data_dir, "invoice_rows"))


def invoice_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each month's card invoice was paid in full.

    Also reports payments with no matching invoice, whose purchases are therefore missing from the ledger.
    """
    return cards.reconcile_invoices(
        get_cleaned_statements(spark, data_dir), get_cleaned_invoices(spark, data_dir)
    )


def card_debt_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate card spending by purchase month and by due month.

    The running difference is the amount spent but not yet due, which bank balances do not reflect.
    """
    return cards.debt_by_month(get_cleaned_invoices(spark, data_dir))


def installment_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each installment plan with its billed and remaining amounts.

    Invoices show only 'merchant - k/n', so installments are grouped into a plan by their implied first
    month.
    """
    return cards.installment_plans(get_cleaned_invoices(spark, data_dir))


def installment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the amounts that open installment plans will add to each account's upcoming invoices.

    These amounts are already committed, so they are the baseline for those months' budgets.
    """
    return cards.installment_schedule(get_cleaned_invoices(spark, data_dir))


def recurring_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect subscriptions: charges that recur for at least three consecutive months.

    A skipped month or a price change starts a new run, which exposes cancellations and price increases.
    """
    return cards.recurring_charges(card_purchases(spark, data_dir))


def unusual_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases above five times the account's mean over the preceding 90 days.

    Requires at least ten purchases in that window. Only earlier days count, so later purchases never change a flag.
    """
    return cards.flag_unusual_purchases(read_input(spark, data_dir, "invoice_rows"))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the purchase it reverses.

    Invoices do not link the two. Each refund is matched to the latest purchase with the same merchant and amount
    in the preceding 60 days that is not already matched to an earlier refund.
    """
    return cards.match_refunds(read_input(spark, data_dir, "invoice_rows"))


def merchant_directory(
    spark: SparkSession, data_dir: str, cut: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Build the merchant table in two batches: rows landed before ``cut``, then the rest.

    Merchant names are matched case-insensitively. Merchant ids are stable, so other tables can reference
    them.
    """
    lake = Lake.fresh(spark)
    for label, batch_df in split_loads_at(
        read_input(spark, data_dir, "invoice_rows"), cut
    ).items():
        merchant_table = merchants.update_directory(lake, batch_df, label)
    return merchant_table.read()


def merchant_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each merchant name to the canonical spelling of its cluster.

    Typos split one merchant's purchases across several names. Names connected by single-character edits are
    clustered under the most frequent spelling.
    """
    return merchants.cluster_merchant_names(read_input(spark, data_dir, "invoice_rows"))
