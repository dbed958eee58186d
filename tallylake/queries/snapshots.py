"""Queries for source database snapshots and the tables derived from them."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.operators.conform import to_string_schema
from tallylake.plans import movements, snapshots
from tallylake.queries.tables import read_current_rows, create_lake_with_snapshots
from tallylake.sources.inputs import read_input
from tallylake.sources.registry import CUSTOMERS, MOVEMENTS, SALES_TABLES
from tallylake.sources.snapshots import export_snapshot
from tallylake.storage.lake import Lake


def snapshot_export(
    spark: SparkSession, data_dir: str, table: str = "orders"
) -> DataFrame:
    """Export a source table to a new all-string snapshot and read it back.

    Strings decouple the raw zone from the source's data types. All values round-trip exactly, including nulls.
    """
    folder = Lake.fresh(spark).folder("raw", "core", "full_load", table)
    source_df = read_input(spark, data_dir, table)
    return spark.read.schema(to_string_schema(source_df.schema)).parquet(
        export_snapshot(source_df, folder)
    )


def full_load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of all sales tables and return per-column counts.

    Each table is exported to an all-string snapshot, then loaded into a typed bronze table. Counts are computed
    on bronze for reconciliation against the source.
    """
    bronze_tables = snapshots.full_load(
        Lake.fresh(spark),
        SALES_TABLES,
        lambda table: read_input(spark, data_dir, table.name),
    )
    return snapshots.compute_column_counts(bronze_tables)


def snapshot_load_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all customer snapshots into a single bronze table.

    Each customer appears once per snapshot, typed but not cleaned. The result is intended for inspection, not
    for use as a replica.
    """
    lake = create_lake_with_snapshots(spark, data_dir, CUSTOMERS, newest_only=False)
    return snapshots.load_all_snapshots(lake, CUSTOMERS).read()


def snapshot_load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the customer replica from the latest snapshot.

    Placeholder strings such as 'None' are converted to nulls. Rows without a valid id are quarantined, since no
    change record could ever match them.
    """
    return snapshots.load_newest_snapshot(
        create_lake_with_snapshots(spark, data_dir, CUSTOMERS), CUSTOMERS
    ).read()


def snapshot_load_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the movement replica from the latest snapshot.

    Ids, dates and amounts remain strings in bronze, per the registered schema, so malformed values are preserved.
    """
    return snapshots.load_newest_snapshot(
        create_lake_with_snapshots(spark, data_dir, MOVEMENTS), MOVEMENTS
    ).read()


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive movement snapshots.

    This provides snapshot-based CDC for sources without a change feed.
    """
    return snapshots.diff_successive_snapshots(
        read_input(spark, data_dir, "movement_snapshots"), ["id"]
    )


def movements_without_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan movements, whose customer is definitely absent from the same snapshot.

    Follows SQL ``NOT IN`` semantics: an unparseable id on either side is null and does not prove a mismatch.
    """
    return snapshots.find_orphan_movements(
        read_input(spark, data_dir, "movement_snapshots"),
        read_input(spark, data_dir, "customer_snapshots"),
    )


def silver_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table of typed movements enriched with customer details.

    Unmatched movements are kept; ``customer_status`` distinguishes a null customer id from an unmatched one.
    """
    return Lake.fresh(spark).overwrite(
        f"silver.{MOVEMENTS.lake_name}", _get_cleaned_movements(spark, data_dir)
    )


def city_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate movements by city and month, and rank cities by total within each month.

    Uses the customer's current city. Movements without a known city are grouped under '(unknown)', so the
    totals are complete.
    """
    return movements.compute_city_totals(_get_cleaned_movements(spark, data_dir))


def _get_cleaned_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.clean_movements(
        read_current_rows(spark, data_dir, MOVEMENTS),
        read_current_rows(spark, data_dir, CUSTOMERS),
    )
