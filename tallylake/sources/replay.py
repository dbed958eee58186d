"""Replay an archive by restoring its rows to the raw zone as the files they arrived in.

This allows the lake to be rebuilt or backfilled by the same jobs that process live deliveries. No
rows are added, modified or dropped.
"""

from collections.abc import Iterator
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.dates import timestamp_ntz_literal
from tallylake.functions.values import TIMESTAMP_TYPE, cast_to_text
from tallylake.sources.snapshots import SUCCESS_MARKER, export_snapshot
from tallylake.storage.folders import Folder, ManagedFolder

_DELIVERY_COLUMN = "delivery"


def restore_snapshots(archive_df: DataFrame, folder: str) -> None:
    """Restore each archived snapshot to a full-load folder. An empty archive produces one empty snapshot."""
    snapshot_name = F.translate(
        cast_to_text(F.col("taken_at"), TIMESTAMP_TYPE), " -:.", "T"
    )
    staging_dir = _stage_deliveries(
        archive_df.withColumn(_DELIVERY_COLUMN, snapshot_name).drop("taken_at"), folder
    )
    if not staging_dir.names():
        export_snapshot(archive_df.drop("taken_at"), folder)
    for partition in staging_dir.names():
        (staging_dir / partition).mark(SUCCESS_MARKER)
        (staging_dir / partition).move_to(
            Folder(archive_df.sparkSession, folder) / partition.split("=")[1]
        )
    staging_dir.remove()


def deliveries(df: DataFrame, batch_number: Column, folder: str) -> Iterator[None]:
    """Deliver ``df`` to ``folder`` one batch at a time, ordered by ``batch_number``.

    The iterator yields after each batch so the caller can run its job. For empty input it yields
    once, so the job still runs.
    """
    staging_dir = _stage_deliveries(
        df.withColumn(_DELIVERY_COLUMN, batch_number), folder
    )

    def publish_batches() -> Iterator[None]:
        partitions = sorted(
            staging_dir.names(), key=lambda partition: int(partition.split("=")[1])
        )
        for partition in partitions:
            (staging_dir / partition).move_to(
                Folder(df.sparkSession, folder) / f"{_DELIVERY_COLUMN}-{uuid4().hex}"
            )
            yield
        if not partitions:
            yield
        staging_dir.remove()

    return publish_batches()


def replay_in_batches(
    df: DataFrame, order_column: str, folder: str, num_batches: int = 3
) -> Iterator[None]:
    """Replay ``df`` in ``num_batches`` batches of roughly equal size, ordered by ``order_column``."""
    percentiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = df.select(F.percentile_approx(order_column, percentiles, 100)).scalar()
    batch_number = sum(
        (F.col(order_column) > F.get(boundaries, i)).cast("int")
        for i in range(len(percentiles))
    )
    return deliveries(df, F.lit(batch_number), folder)


def split_loads_at(df: DataFrame, cutoff: datetime) -> dict[str, DataFrame]:
    """Split ``df`` into two labeled loads for a batch job: rows landed before ``cutoff``, and the rest."""
    is_before_cutoff = F.col("landed_at") < timestamp_ntz_literal(cutoff)
    return {
        "before-cut": df.filter(is_before_cutoff),
        "after-cut": df.filter(~is_before_cutoff),
    }


def _stage_deliveries(df: DataFrame, folder: str) -> ManagedFolder:
    """Write all deliveries in a single pass to a staging folder next to the target ``folder``."""
    Folder(df.sparkSession, folder).create()
    staging_dir = ManagedFolder(
        df.sparkSession, f"{folder.rstrip('/')}-staged-{uuid4().hex}"
    )
    df.write.parquet(staging_dir.path, partitionBy=_DELIVERY_COLUMN)
    return staging_dir
