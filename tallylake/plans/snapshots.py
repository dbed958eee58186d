"""Bootstrap replicas from full snapshots, and compare snapshots."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.values import LONG_TYPE, quoted, cast_from_text
from tallylake.operators.conform import conform
from tallylake.operators.diff import diff
from tallylake.operators.membership import not_in
from tallylake.session import run_concurrently
from tallylake.sources.registry import SourceTable
from tallylake.sources.snapshots import (
    clean_snapshot,
    export_snapshot,
    list_snapshot_paths,
)
from tallylake.storage.keyed_table import KeyedTable
from tallylake.storage.lake import Lake


def get_full_load_folder(lake: Lake, table: SourceTable) -> str:
    """Return the folder that stores a table's full snapshots."""
    return lake.folder("raw", table.database, "full_load", table.name)


def get_replica(lake: Lake, table: SourceTable) -> KeyedTable:
    """Return the bronze replica of a source table."""
    return lake.keyed(f"bronze.{table.lake_name}", table.row_schema(), [table.key])


def read_snapshots(
    lake: Lake, table: SourceTable, newest_only: bool, file_format: str = "parquet"
) -> DataFrame:
    """Read the latest snapshot, or all snapshots, from a table's full-load folder without casting types."""
    folder = get_full_load_folder(lake, table)
    paths = list_snapshot_paths(lake.spark, folder)
    if not paths:
        raise FileNotFoundError(f"no complete snapshot in {folder}")
    return lake.spark.read.load(
        paths[-1:] if newest_only else paths, file_format, header=True
    )


def load_newest_snapshot(
    lake: Lake,
    table: SourceTable,
    file_format: str = "parquet",
    into: KeyedTable | None = None,
) -> KeyedTable:
    """Overwrite a table's replica, or the target table ``into``, with the latest snapshot.

    Rows with a null or unparseable key are quarantined.
    """
    snapshot_df = read_snapshots(lake, table, newest_only=True, file_format=file_format)
    replica = into or get_replica(lake, table)
    typed_key = cast_from_text(table.key, replica.schema[table.key].dataType)
    run_concurrently(
        lake.spark,
        lambda: replica.overwrite(
            clean_snapshot(snapshot_df, replica.schema, table.key)
        ),
        lambda: lake.quarantine(
            f"{table.lake_name}_snapshot", snapshot_df.filter(F.isnull(typed_key))
        ),
    )
    return lake.publish(replica)


def load_all_snapshots(
    lake: Lake, table: SourceTable, file_format: str = "parquet"
) -> KeyedTable:
    """Overwrite a table's bronze replica with the rows of all snapshots, cast to its schema but not cleaned."""
    replica = get_replica(lake, table)
    snapshots_df = read_snapshots(
        lake, table, newest_only=False, file_format=file_format
    )
    replica.overwrite(conform(snapshots_df, replica.schema))
    return lake.publish(replica)


def full_load(
    lake: Lake,
    tables: Sequence[SourceTable],
    read_source: Callable[[SourceTable], DataFrame],
) -> dict[str, DataFrame]:
    """Snapshot each of ``tables``, overwrite its bronze replica, and return the bronze DataFrames by table name.

    All snapshots are named with the same timestamp. They contain real nulls, so no cleaning is applied and each
    bronze table matches its source row for row.
    """
    taken_at = datetime.now(timezone.utc)

    def load_table(table: SourceTable) -> DataFrame:
        replica = get_replica(lake, table)
        export_snapshot(read_source(table), get_full_load_folder(lake, table), taken_at)
        replica.overwrite(
            conform(read_snapshots(lake, table, newest_only=True), replica.schema)
        )
        return lake.publish(replica).read()

    loaded_dfs = run_concurrently(
        lake.spark, *[partial(load_table, table) for table in tables]
    )
    return {table.name: df for table, df in zip(tables, loaded_dfs)}


def compute_column_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, non-null and distinct counts for every column of each table.

    Each column is scanned and aggregated separately, which suits columnar storage. With multiple distinct counts
    in one aggregation, Spark would expand every row, at the table's full width, once per distinct count.
    """

    def profile_column(table: str, column_name: str) -> DataFrame:
        value_counts_df = (
            tables[table]
            .groupBy(F.col(quoted(column_name)).alias("value"))
            .agg(F.count("*").alias("rows"))
        )
        return value_counts_df.select(
            F.lit(table).alias("source_table"),
            F.lit(column_name).alias("column_name"),
            F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
            F.coalesce(
                F.sum(F.when(F.isnotnull("value"), F.col("rows"))), F.lit(0)
            ).alias("filled"),
            F.count("value").alias("distinct_values"),
        )

    return reduce(
        DataFrame.union,
        [
            profile_column(table, name)
            for table, df in tables.items()
            for name in df.columns
        ],
    )


def diff_successive_snapshots(
    snapshots_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the changes between consecutive snapshots, labeled with the later snapshot's ``taken_at``."""
    value_cols = [
        name for name in snapshots_df.columns if name not in ("taken_at", *key_cols)
    ]
    # The array holds only one timestamp per snapshot.
    snapshot_times = snapshots_df.select(
        F.sort_array(F.collect_set("taken_at"))
    ).scalar()
    next_time = F.get(
        snapshot_times, F.array_position(snapshot_times, F.col("taken_at")).cast("int")
    )
    before_df = snapshots_df.withColumn("taken_at", next_time).filter(
        "taken_at IS NOT NULL"
    )
    after_df = snapshots_df.filter(F.col("taken_at") > F.get(snapshot_times, 0))
    return diff(before_df, after_df, ["taken_at", *key_cols], value_cols)


def find_orphan_movements(
    movements_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Return movements with no matching customer at the same ``taken_at``, using SQL NOT IN null semantics."""
    customer_id = cast_from_text("cliente_id", LONG_TYPE).alias("cliente_id")
    return not_in(
        movements_df.select("taken_at", "id", customer_id, "valor"),
        customers_df.select("taken_at", customer_id),
        "cliente_id",
        scope=["taken_at"],
    )
