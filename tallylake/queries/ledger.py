"""Queries for the silver tables, the gold ledger and the ledger reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallylake.plans import ledger, ledger_reports, live_ledger, medallion
from tallylake.queries.tables import (
    get_cleaned_invoices,
    get_cleaned_statements,
    create_lake_with_bronze,
    get_unified_ledger,
)
from tallylake.sources.inputs import read_input
from tallylake.storage.lake import Lake


def silver_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table of bank transactions.

    Exports overlap, so transactions are deduplicated. Each row gets a parsed date, a direction and a
    counterparty name.
    """
    return medallion.build_silver_statements(create_lake_with_bronze(spark, data_dir))


def silver_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table of card charges.

    Due dates are parsed from the file name and amounts follow the ledger's sign convention, so charges can be
    unioned with bank rows.
    """
    return medallion.build_silver_invoices(create_lake_with_bronze(spark, data_dir))


def gold_ledger(
    spark: SparkSession, data_dir: str, null_safe: bool = False
) -> DataFrame:
    """Build the gold ledger from bank and card rows without double-counting card spending.

    When an account has an invoice for a month, the ledger includes its purchases and excludes the
    corresponding bank payment.
    """
    lake = create_lake_with_bronze(spark, data_dir)
    medallion.build_silver(lake)
    return medallion.build_gold(lake, null_safe)


def gold_ledger_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold ledger so that a null transaction ID does not exclude other rows.

    In the default ledger, one matched invoice payment with a null ID drops all bank rows for its account.
    """
    return gold_ledger(spark, data_dir, null_safe=True)


def exports_to_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the raw exports and return the gold ledger.

    Each stage reads the tables written by the previous one, and an interrupted run resumes after its last
    completed stage.
    """
    return medallion.run_pipeline(
        Lake.fresh(spark), "initial", read_input(spark, data_dir, "export_files")
    )


def ledger_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger from previously ingested rows, then refresh it incrementally with the new exports.

    Only accounts with new rows are recomputed, but the result matches a full rebuild: a late-arriving invoice
    removes the existing bank payment for its month.
    """
    lake = Lake.fresh(spark)
    live_ledger.load_history(
        lake,
        read_input(spark, data_dir, "statement_rows"),
        read_input(spark, data_dir, "invoice_rows"),
    )
    return live_ledger.refresh(lake, read_input(spark, data_dir, "export_files")).read()


def invoice_payment_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bank payments that match a card invoice due in the same month.

    These rows would double-count card spending. Within an account, matching uses only the month, not the day
    or the amount.
    """
    matched_df = ledger.matched_payments(
        get_cleaned_statements(spark, data_dir), get_cleaned_invoices(spark, data_dir)
    )
    return matched_df.select("account_id", "identificador", "data", "valor", "month")


def ledger_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver rows excluded from the ledger, each with its exclusion reason.

    Together with the ledger, these account for every row in both silver tables.
    """
    lake = create_lake_with_bronze(spark, data_dir)
    medallion.build_silver(lake)
    return ledger.find_excluded_rows(
        lake.read(medallion.SILVER_STATEMENTS), lake.read(medallion.SILVER_INVOICES)
    )


def ledger_as_of(
    spark: SparkSession, data_dir: str, time: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Reconstruct the ledger as of ``time``, with each row's current status.

    This makes historical reports reproducible. A bank row is marked as withdrawn when the invoice it paid, or
    a statement containing a payment with the same ID, arrives later.
    """
    statements_df, invoices_df = (
        read_input(spark, data_dir, name) for name in ("statement_rows", "invoice_rows")
    )
    return ledger.build_ledger_as_of(statements_df, invoices_df, time)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and accounts in each table from bronze to gold.

    This is a post-load sanity check: cleaning and combining the tables never increases the overall counts.
    """
    lake = create_lake_with_bronze(spark, data_dir)
    medallion.build_silver(lake)
    medallion.build_gold(lake)
    return medallion.count_table_rows(lake)


def monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inflows and outflows per account and month.

    Rows are grouped by payment month, so a card purchase counts in the month its invoice is due.
    """
    return ledger_reports.monthly_cash_flow(get_unified_ledger(spark, data_dir))


def ledger_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold summary table for dashboards.

    The table is a cube over month, source (bank or card) and direction, with 'all' marking a rolled-up
    dimension. Subtotals are precomputed because distinct account counts are not additive.
    """
    summary_df = ledger_reports.compute_subtotals(get_unified_ledger(spark, data_dir))
    return Lake.fresh(spark).overwrite(ledger_reports.LEDGER_SUMMARY, summary_df)


def top_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five payees by amount paid for each account and year.

    Bank and card payments are combined. Name matching ignores case and leading or trailing spaces.
    """
    return ledger_reports.top_payees(get_unified_ledger(spark, data_dir))
