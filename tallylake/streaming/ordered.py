"""Replicas that apply changes in source order.

Change files are ordered by ``seq``, and JSON changes by capture time. Each stored row tracks its latest
position in both orderings, and deleted keys are retained as tombstones. A change is applied only if it is
newer within its own ordering, so late, duplicate and out-of-order files are safe. The two orderings are
not comparable, so conflicts between them are resolved in favor of the file that arrives later.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.functions.values import quoted, cast_from_text
from tallylake.operators.conform import conform
from tallylake.plans.changes import SOURCE_ORDER, is_delete, is_valid
from tallylake.plans.snapshots import load_newest_snapshot
from tallylake.session import run_concurrently
from tallylake.sources.registry import SourceTable
from tallylake.storage.keyed_table import DELETED, KeyedTable
from tallylake.storage.lake import Lake
from tallylake.streaming.capture import has_routed_log
from tallylake.streaming.files import process_available_batches
from tallylake.streaming.log_replica import RoutedReplica
from tallylake.streaming.replica import ARRIVAL_COLUMN, ChangeFiles, read_change_stream

# Positions of the latest sequenced change and the latest JSON change seen for a row; null if there was none.
_POSITION_SCHEMA = "last_seq bigint, last_landed_at timestamp_ntz, captured_at timestamp_ntz, doc_path string"
POSITION_COLUMNS = ("last_seq", "last_landed_at", "captured_at", "doc_path")

# For each kind of change, maps its ``POSITION_COLUMNS`` to their source columns in the change record.
_ORDERINGS = {
    "_numbered": dict(zip(POSITION_COLUMNS[:2], SOURCE_ORDER)),
    "_captured": dict(zip(POSITION_COLUMNS[2:], POSITION_COLUMNS[2:])),
}
_TABLE_SUFFIX = "_ordered"


def get_ordered_table(
    lake: Lake, name: str, schema: StructType | str, key: str
) -> KeyedTable:
    """Return a keyed table with the columns of ``schema`` plus ``POSITION_COLUMNS``."""
    row_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return lake.keyed(
        name, StructType([*row_schema, *StructType.fromDDL(_POSITION_SCHEMA)]), [key]
    )


def prepare_upserts(table: KeyedTable, changes: DataFrame) -> DataFrame:
    """Return each key's latest valid change as an upsert row, if it is newer than the stored position for its kind.

    The ``stored`` column holds the row or tombstone being replaced, or null for a new key.
    """
    (key,) = table.key
    valid_df = conform(changes, table.schema).filter(is_valid(key))
    change_struct = F.struct([quoted(name) for name in valid_df.columns if name != key])
    # Break ties between duplicates by earliest arrival, matching the result when they arrive in separate batches.
    arrival_tiebreaker = -F.unix_micros(ARRIVAL_COLUMN)

    def get_latest_change(order_by: list[str]) -> Column:
        return F.max_by(
            change_struct,
            F.when(F.isnotnull(order_by[0]), F.struct(*order_by, arrival_tiebreaker)),
        )

    def nullify_if_stale(kind: str) -> Column:
        change_position = [
            F.col(kind)[source].alias(name) for name, source in _ORDERINGS[kind].items()
        ]
        return F.when(
            F.struct(change_position)
            > F.struct([f"stored.{name}" for name in _ORDERINGS[kind]]),
            F.col(kind),
        )

    seq_change, json_change = map(F.col, _ORDERINGS)
    selected_change = F.when(
        seq_change[ARRIVAL_COLUMN] > json_change[ARRIVAL_COLUMN], seq_change
    ).otherwise(F.coalesce(json_change, seq_change))
    position_updates = {
        name: F.when(F.isnull(kind), F.col("stored")[name]).otherwise(
            F.col(kind)[source]
        )
        for kind, ordering in _ORDERINGS.items()
        for name, source in ordering.items()
    }
    stored_df = table.read(near=valid_df.select(key), deleted=True)
    return (
        valid_df.groupBy(key)
        .agg(
            *[
                get_latest_change(list(ordering.values())).alias(kind)
                for kind, ordering in _ORDERINGS.items()
            ]
        )
        .join(stored_df.select(key, F.struct("*").alias("stored")), key, "left")
        .withColumns({kind: nullify_if_stale(kind) for kind in _ORDERINGS})
        .select("*", F.inline(F.array_compact(F.array(selected_change))))
        .withColumns({**position_updates, DELETED: is_delete()})
        .drop(*_ORDERINGS)
    )


def replicate_in_order(
    lake: Lake,
    table: SourceTable,
    files: ChangeFiles = ChangeFiles(),
    schema: StructType | None = None,
    max_batch_bytes: int | None = None,
) -> KeyedTable:
    """Update a table's ordered replica, seeding it from the latest snapshot if it does not exist yet.

    Changes without a key or a known operation, or with neither a ``seq`` nor a capture time, are
    quarantined. ``schema`` overrides the registered column types for the replica.
    ``max_batch_bytes`` splits a backlog into micro-batches without affecting the result. Files routed
    from a log are applied in log order.
    """
    replica = get_ordered_table(
        lake,
        f"bronze.{table.lake_name}{_TABLE_SUFFIX}",
        schema or table.row_schema(),
        table.key,
    )
    if not replica.exists():
        load_newest_snapshot(lake, table, files.format, into=replica)
    if has_routed_log(lake, table.database):
        if schema:
            raise ValueError(
                "a replica of a routed log has the registered column types"
            )
        return RoutedReplica(lake, table, _TABLE_SUFFIX).run(max_batch_bytes)

    def process_batch(changes: DataFrame, label: str) -> None:
        typed_key = cast_from_text(table.key, replica.schema[table.key].dataType)
        rejected_df = changes.filter(
            ~is_valid(typed_key) | (F.isnull("seq") & F.isnull("captured_at"))
        )
        run_concurrently(
            lake.spark,
            lambda: replica.upsert(prepare_upserts(replica, changes), label),
            lambda: lake.quarantine(
                table.lake_name + _TABLE_SUFFIX, rejected_df, label
            ),
        )

    process_available_batches(
        lake.folder("checkpoints", replica.name),
        process_batch,
        read_change_stream(lake, table, files, max_batch_bytes),
    )
    return lake.publish(replica)
