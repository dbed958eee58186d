"""Batch queries over the source database's change data capture (CDC) feeds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallylake.operators.conform import conform, to_string_schema
from tallylake.operators.merge import preview_merge
from tallylake.plans import change_audits, changes, movements
from tallylake.queries.tables import (
    read_archived_changes,
    read_archived_snapshots,
    read_current_rows,
)
from tallylake.sources.inputs import read_input
from tallylake.sources.registry import CUSTOMERS, MOVEMENTS
from tallylake.sources.snapshots import (
    clean_snapshot,
    get_latest_snapshot,
    get_earliest_snapshot,
)
from tallylake.storage.lake import Lake


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast movement changes to the registered silver schema and list the columns that failed to parse.

    Invalid values become null instead of failing the load. ``failed_columns`` distinguishes them from source nulls.
    """
    silver_schema = MOVEMENTS.schema("silver")
    raw_df = read_input(
        spark, data_dir, "movement_changes", to_string_schema(silver_schema)
    )
    return conform(raw_df, silver_schema, failed_column="failed_columns")


def latest_change_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change for each customer by write time.

    This deduplicates a batch before it is merged. Commit order breaks ties, and changes with a null timestamp
    rank last.
    """
    latest_df = changes.get_latest_by_write_time(
        read_archived_changes(spark, data_dir, CUSTOMERS), CUSTOMERS
    )
    return latest_df.select(*CUSTOMERS.schema().names, "seq")


def merge_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the per-customer outcome of merging all customer changes into the latest snapshot.

    Nothing is written, so a batch can be inspected before it is applied.
    """
    target_df = read_current_rows(spark, data_dir, CUSTOMERS)
    return preview_merge(
        target_df, latest_change_per_key(spark, data_dir), [CUSTOMERS.key]
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history table of customer names and cities.

    A replica holds only the current state. Here each version records the changes that opened and closed it.
    A change that alters neither value does not create a version.
    """
    history_df = changes.build_customer_history(
        read_archived_changes(spark, data_dir, CUSTOMERS)
    )
    return Lake.fresh(spark).overwrite(
        f"silver.{CUSTOMERS.lake_name}_history", history_df
    )


def change_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the before and after images of each movement change.

    With both images, a downstream total can be adjusted by ``delta_cents`` without reading the table.
    """
    return changes.build_before_after_images(
        read_archived_changes(spark, data_dir, MOVEMENTS)
    )


def change_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the feed to one net change per movement and write it to a new directory.

    A new replica can catch up from the compacted files instead of the full feed, which is left unmodified.
    """
    output_dir = Lake.fresh(spark).folder(
        "raw", MOVEMENTS.database, "compacted", MOVEMENTS.name
    )
    return changes.compact_changes(
        read_archived_changes(spark, data_dir, MOVEMENTS), MOVEMENTS.key, output_dir
    )


def change_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable values per feed, day and column.

    Replicas silently convert invalid values to null, so this report is where capture problems become visible.
    """
    customer_quality_df = change_audits.profile_value_quality(
        read_archived_changes(spark, data_dir, CUSTOMERS),
        "customers",
        CUSTOMERS.key,
        change_audits.CUSTOMER_TYPES,
    )
    movement_quality_df = change_audits.profile_value_quality(
        read_archived_changes(spark, data_dir, MOVEMENTS),
        "movements",
        MOVEMENTS.key,
        change_audits.MOVEMENT_TYPES,
    )
    return customer_quality_df.union(movement_quality_df)


def late_and_resent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movement changes that were redelivered or arrived after a newer change for the same key.

    Applying them in arrival order would revert a replica to stale values. If there are any, replicate in
    source order.
    """
    return change_audits.find_late_and_resent_changes(
        read_archived_changes(spark, data_dir, MOVEMENTS), MOVEMENTS.key
    )


def change_sequence_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movement changes that imply an earlier change was not captured.

    Examples include an insert of an existing row and an update of a deleted or unknown row.
    """
    return change_audits.find_sequence_violations(
        read_archived_changes(spark, data_dir, MOVEMENTS),
        read_archived_snapshots(spark, data_dir, MOVEMENTS),
        MOVEMENTS.key,
    )


def replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute source-to-lake replication lag per feed and day.

    Files are captured every ten minutes, so a longer lag counts as overdue. The percentiles are exact.
    """
    customer_lag_df = change_audits.compute_daily_lag(
        read_archived_changes(spark, data_dir, CUSTOMERS), "customers"
    )
    return customer_lag_df.union(
        change_audits.compute_daily_lag(
            read_archived_changes(spark, data_dir, MOVEMENTS), "movements"
        )
    )


def movements_as_of(
    spark: SparkSession, data_dir: str, time: datetime = datetime(2025, 3, 8)
) -> DataFrame:
    """Reconstruct the movement table from the data that had landed by ``time``.

    Later arrivals are ignored, as required for an audit or a rollback.
    """
    snapshots_df = read_archived_snapshots(spark, data_dir, MOVEMENTS)
    return movements.get_state_as_of(
        snapshots_df, read_archived_changes(spark, data_dir, MOVEMENTS), time
    )


def replica_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movements that differ between the replayed change feed and the latest snapshot.

    Replaying the feed on the earliest snapshot should reproduce the latest, so each mismatch indicates a lost
    or corrupted change.
    """
    snapshots_df = read_archived_snapshots(spark, data_dir, MOVEMENTS)
    return movements.reconcile(
        snapshots_df, read_archived_changes(spark, data_dir, MOVEMENTS)
    )


def month_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how each month's total has changed since the latest snapshot.

    Movements can be backdated, corrected and deleted, so previously reported totals may have changed.
    """
    snapshot_df = get_latest_snapshot(
        read_archived_snapshots(spark, data_dir, MOVEMENTS)
    )
    return movements.compute_restatements(
        snapshot_df, read_archived_changes(spark, data_dir, MOVEMENTS)
    )


def movement_city_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each inserted movement to its customer's city as of the insert.

    Joining to current customers would reassign historical movements whenever a customer changes city.
    """
    earliest_snapshot_df = get_earliest_snapshot(
        read_archived_snapshots(spark, data_dir, CUSTOMERS)
    )
    return movements.join_customer_city_as_of(
        read_archived_changes(spark, data_dir, MOVEMENTS),
        read_archived_changes(spark, data_dir, CUSTOMERS),
        clean_snapshot(earliest_snapshot_df, CUSTOMERS.schema(), CUSTOMERS.key),
    )
