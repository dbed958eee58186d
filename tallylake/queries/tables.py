"""Input readers and derived tables shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.plans import cards, ledger, medallion, silver
from tallylake.plans.snapshots import get_full_load_folder
from tallylake.sources.inputs import SCHEMAS, input_path, read_input
from tallylake.sources.registry import CUSTOMERS, MOVEMENTS, SourceTable
from tallylake.sources.replay import restore_snapshots
from tallylake.sources.snapshots import clean_snapshot, get_latest_snapshot
from tallylake.storage.lake import Lake

_ARCHIVE_PREFIXES = {CUSTOMERS: "customer", MOVEMENTS: "movement"}


def get_cleaned_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silver statement rows without writing them to a table."""
    return silver.clean_statements(read_input(spark, data_dir, "statement_rows"))


def get_cleaned_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silver invoice rows without writing them to a table."""
    return silver.clean_invoices(read_input(spark, data_dir, "invoice_rows"))


def get_unified_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gold ledger rows without writing them to a table."""
    bronze_df = read_input(spark, data_dir, "statement_rows")
    return ledger.build_ledger(
        silver.clean_statements(bronze_df),
        get_cleaned_invoices(spark, data_dir),
        like=bronze_df,
    )


def card_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct purchases across all invoices."""
    return cards.purchases(read_input(spark, data_dir, "invoice_rows"))


def read_archived_snapshots(
    spark: SparkSession, data_dir: str, table: SourceTable
) -> DataFrame:
    """Read all archived snapshots of a source table."""
    return read_input(spark, data_dir, f"{_ARCHIVE_PREFIXES[table]}_snapshots")


def read_archived_changes(
    spark: SparkSession, data_dir: str, table: SourceTable
) -> DataFrame:
    """Read all archived CDC records of a source table."""
    return read_input(spark, data_dir, f"{_ARCHIVE_PREFIXES[table]}_changes")


def read_current_rows(
    spark: SparkSession, data_dir: str, table: SourceTable
) -> DataFrame:
    """Read and clean the latest snapshot of a source table."""
    return clean_snapshot(
        get_latest_snapshot(read_archived_snapshots(spark, data_dir, table)),
        table.schema(),
        table.key,
    )


def create_lake_with_bronze(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake with the landed statement and invoice rows attached as bronze tables."""
    lake = Lake.fresh(spark)
    for table, name in (
        (medallion.BRONZE_STATEMENTS, "statement_rows"),
        (medallion.BRONZE_INVOICES, "invoice_rows"),
    ):
        lake.attach(table, input_path(data_dir, name), SCHEMAS[name])
    return lake


def create_lake_with_snapshots(
    spark: SparkSession, data_dir: str, table: SourceTable, newest_only: bool = True
) -> Lake:
    """Create a lake and restore the latest snapshot of ``table``, or all snapshots, to its full-load folder."""
    lake = Lake.fresh(spark)
    snapshots_df = read_archived_snapshots(spark, data_dir, table)
    if newest_only:
        snapshots_df = snapshots_df.filter(
            F.col("taken_at") == snapshots_df.select(F.max("taken_at")).scalar()
        )
    restore_snapshots(snapshots_df, get_full_load_folder(lake, table))
    return lake
