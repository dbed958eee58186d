"""Bronze replicas of source tables: an initial snapshot load, then incremental loads from CDC files."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.functions.values import cast_from_text
from tallylake.operators.conform import to_string_schema
from tallylake.operators.incremental import prune_by_range
from tallylake.operators.merge import INSERT, OPERATION_COLUMN, effective_changes
from tallylake.plans import routing
from tallylake.plans.changes import is_delete, get_latest_by_write_time
from tallylake.plans.snapshots import load_newest_snapshot, get_replica
from tallylake.session import run_concurrently
from tallylake.sources.files import file_modification_time
from tallylake.sources.registry import SourceTable
from tallylake.storage.datasets import NAME_COLUMNS, member
from tallylake.storage.keyed_table import DELETED, KeyedTable
from tallylake.storage.lake import Lake
from tallylake.storage.scratch import Scratch
from tallylake.streaming.capture import has_routed_log
from tallylake.streaming.files import process_available_batches, file_stream
from tallylake.streaming.log_replica import RoutedReplica

log = logging.getLogger(__name__)

# Modification time of a change's source file, which determines the order in which streams process files.
ARRIVAL_COLUMN = "arrived_at"


@dataclass(frozen=True)
class ChangeFiles:
    """Storage format of a table's change files.

    If ``as_text`` is set, all registered columns are stored as strings; otherwise they use their declared types.
    """

    format: str = "parquet"
    as_text: bool = True


def change_folder(lake: Lake, table: SourceTable) -> str:
    """Return the landing directory for a table's change files."""
    return routing.get_table_folder(lake, table.database, table.name)


def read_change_stream(
    lake: Lake,
    table: SourceTable,
    files: ChangeFiles = ChangeFiles(),
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream a table's changes with its registered columns, the operation, the position and ``ARRIVAL_COLUMN``.

    The position is ``seq``, or ``captured_at`` and ``doc_path`` for a merged JSON change. A missing
    ``landed_at`` falls back to the capture time, then to the file modification time.
    """
    if has_routed_log(lake, table.database):
        raise ValueError(
            f"the changes of {table.database} come from a log, and cannot be applied one by one"
        )
    row_schema = (
        to_string_schema(table.row_schema()) if files.as_text else table.row_schema()
    )
    may_be_merged = files == ChangeFiles()
    metadata_ddl = [
        f"{OPERATION_COLUMN} string",
        routing.SEQUENCE_COLUMNS,
        routing.DOCUMENT_COLUMNS,
        *[NAME_COLUMNS] * may_be_merged,
    ]
    schema = StructType([*row_schema, *StructType.fromDDL(", ".join(metadata_ddl))])
    changes = file_stream(
        lake.spark, change_folder(lake, table), schema, files.format, max_batch_bytes
    )
    column_names = [*row_schema.names, OPERATION_COLUMN]
    derived_columns = {
        **{name: member(name, column_names) for name in column_names if may_be_merged},
        "landed_at": F.coalesce("landed_at", "captured_at", file_modification_time()),
        ARRIVAL_COLUMN: F.col("_metadata.file_modification_time"),
    }
    return changes.withColumns(derived_columns).drop("members", "renamed")


def merge_batch(
    lake: Lake,
    table: SourceTable,
    batch: DataFrame,
    batch_label: str,
    insert_replaces: bool = False,
) -> None:
    """Merge the latest change per key into the replica, and quarantine changes with a null or invalid key.

    The batch is deduplicated once, and only INSERT keys are looked up in the replica. If the source uses
    auto-incrementing keys, these exceed all stored keys, so the lookup prunes all older files.
    """
    replica = get_replica(lake, table)
    key = cast_from_text(table.key, replica.schema[table.key].dataType)

    def merge() -> None:
        with Scratch(lake.spark) as scratch:
            latest_changes = scratch.keep_if_large(
                get_latest_by_write_time(batch, table)
            )
            insert_keys = latest_changes.filter(
                F.col(OPERATION_COLUMN) == INSERT
            ).select(table.key)
            existing_rows = prune_by_range(
                replica.read(near=insert_keys), insert_keys, table.key
            )
            changes = effective_changes(
                existing_rows, latest_changes, [table.key], insert_replaces
            )
            replica.upsert(changes.withColumn(DELETED, is_delete()), batch_label)

    null_key_rows = batch.filter(F.isnull(key))
    run_concurrently(
        lake.spark,
        merge,
        lambda: lake.quarantine(
            f"{table.lake_name}_changes", null_key_rows, batch_label
        ),
    )


def upsert_changes(
    lake: Lake,
    table: SourceTable,
    files: ChangeFiles = ChangeFiles(),
    insert_replaces: bool = False,
) -> KeyedTable:
    """Merge all pending change files into the table's replica as a single batch.

    Only the latest change per key in a batch is applied, so splitting the batch would change the result.
    A change is applied even if it is older than the stored row. ``streaming.ordered`` avoids both
    limitations at the cost of keeping tombstones. Files routed from a change log follow the log's semantics.
    """
    if has_routed_log(lake, table.database):
        return RoutedReplica(lake, table, "").run()
    process_available_batches(
        lake.folder("checkpoints", table.lake_name),
        lambda batch, batch_label: merge_batch(
            lake, table, batch, batch_label, insert_replaces
        ),
        read_change_stream(lake, table, files),
    )
    return lake.publish(get_replica(lake, table))


def replicate(
    lake: Lake,
    table: SourceTable,
    files: ChangeFiles = ChangeFiles(),
    insert_replaces: bool = False,
) -> int:
    """Load the latest snapshot if the replica does not exist yet; otherwise apply pending changes.

    Returns the replica's row count after the run.
    """
    if get_replica(lake, table).exists():
        replica = upsert_changes(lake, table, files, insert_replaces)
    else:
        replica = load_newest_snapshot(lake, table, files.format)
    row_count = replica.read().count()
    log.info("%s has %d rows", replica.name, row_count)
    return row_count
