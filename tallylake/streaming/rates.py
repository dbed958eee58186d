"""Source write counts per 10-minute window, updated incrementally from the change stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.dates import seconds_between
from tallylake.functions.values import TIMESTAMP_TYPE, cast_from_text
from tallylake.operators.incremental import unseen, prune_by_range
from tallylake.operators.merge import INSERT, OPERATION_COLUMN, UPDATE
from tallylake.sources.registry import SourceTable
from tallylake.storage.keyed_table import KeyedTable
from tallylake.storage.lake import Lake
from tallylake.streaming.files import process_available_batches
from tallylake.streaming.replica import ChangeFiles, read_change_stream

LATE_AFTER_SECONDS = 3600

_COUNT_COLUMNS = ("inserts", "updates", "other_changes", "late_changes")
_RATES_SCHEMA = "interval_start timestamp_ntz, " + ", ".join(
    f"{name} bigint" for name in _COUNT_COLUMNS
)
_COUNTED_CHANGES_SCHEMA = f"seq bigint, landed_at timestamp_ntz, written_at timestamp_ntz, {OPERATION_COLUMN} string"


def update_change_rates(
    lake: Lake, table: SourceTable, files: ChangeFiles = ChangeFiles()
) -> KeyedTable:
    """Add the pending changes of ``table`` to the counts for their event-time windows.

    A watermark would drop late changes and delay the newest windows. Instead, counted changes are
    kept in a state table, so redeliveries are deduplicated no matter how late they arrive.
    """
    state_table = lake.keyed(
        f"state.{table.lake_name}_counted", _COUNTED_CHANGES_SCHEMA
    )
    rates_table = lake.keyed(
        f"gold.{table.lake_name}_rates", _RATES_SCHEMA, key=["interval_start"]
    )

    def process_batch(changes: DataFrame, batch_label: str) -> None:
        incoming = changes.select(
            "seq",
            "landed_at",
            cast_from_text(table.time_column, TIMESTAMP_TYPE).alias("written_at"),
            OPERATION_COLUMN,
        )
        state_table.append(
            unseen(
                incoming, prune_by_range(state_table.read(), changes, "seq"), ["seq"]
            ),
            batch_label,
        )
        new_counts = _count_changes_by_interval(state_table.written(batch_label))
        existing_counts = rates_table.read().join(
            new_counts, "interval_start", "left_semi"
        )
        combined = existing_counts.unionByName(new_counts)
        rates_table.upsert(
            combined.groupBy("interval_start").agg(
                *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
            ),
            batch_label,
        )

    process_available_batches(
        lake.folder("checkpoints", rates_table.name),
        process_batch,
        read_change_stream(lake, table, files),
    )
    return lake.publish(rates_table)


def _count_changes_by_interval(changes: DataFrame) -> DataFrame:
    operation = F.col(OPERATION_COLUMN)
    change_type = (
        F.when(
            seconds_between("written_at", "landed_at") > LATE_AFTER_SECONDS,
            "late_changes",
        )
        .when(operation == INSERT, "inserts")
        .when(operation == UPDATE, "updates")
        .otherwise("other_changes")
    )
    return (
        changes.select(
            F.window("written_at", "10 minutes")["start"].alias("interval_start"),
            change_type.alias("kind"),
        )
        .groupBy("interval_start")
        .agg(
            *[F.count_if(F.col("kind") == name).alias(name) for name in _COUNT_COLUMNS]
        )
    )
