"""Helpers for reading folders as file streams and processing streams in micro-batches."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallylake.sources.files import read_whole_files
from tallylake.storage.folders import Folder

# By default Spark ignores files over a week older than the newest one. Raise the limit so late files are never skipped.
_MAX_FILE_AGE = "36500d"


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    file_format: str = "parquet",
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Read the files under ``folder`` as a stream. ``max_batch_bytes`` splits a backlog into micro-batches."""
    return _create_stream_reader(spark, folder, max_batch_bytes).load(
        folder, file_format, schema, header=True
    )


def read_whole_file_stream(
    spark: SparkSession, folder: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream one (file_path, landed_at, content) row per text file under ``folder``."""
    return read_whole_files(
        _create_stream_reader(spark, folder, max_batch_bytes), folder
    )


def process_available_batches(
    checkpoint_dir: str, process_batch: Callable[..., object], *streams: DataFrame
) -> None:
    """Call ``process_batch(*batches, label)`` for each available micro-batch of ``streams``, then stop.

    Progress is tracked in ``checkpoint_dir``. An interrupted batch is retried with the same rows and
    label, which keyed tables use to make writes idempotent. Multiple streams run as a single query
    so that their batches never write concurrently.
    """
    stream_names = [f"stream_{i}" for i in range(len(streams))]
    tagged_streams = [
        stream.select(F.struct("*").alias(name))
        for stream, name in zip(streams, stream_names)
    ]
    combined_stream = (
        streams[0] if len(streams) == 1 else reduce(_side_by_side, tagged_streams)
    )

    def dispatch_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids restart with a new checkpoint, but the query id changes too, so labels stay unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batches = (
            [batch_df]
            if len(streams) == 1
            else [_select_stream_rows(batch_df, name) for name in stream_names]
        )
        process_batch(*batches, f"{query_id}-{batch_id}")

    writer = combined_stream.writeStream.foreachBatch(dispatch_batch).trigger(
        availableNow=True
    )
    writer.start(checkpointLocation=checkpoint_dir).awaitTermination()


def _create_stream_reader(
    spark: SparkSession, folder: str, max_batch_bytes: int | None
) -> DataStreamReader:
    """Return a recursive file stream reader, creating ``folder`` if it does not exist yet."""
    Folder(spark, folder).create()
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else reader
    )


def _side_by_side(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right, allowMissingColumns=True)


def _select_stream_rows(batch_df: DataFrame, stream_name: str) -> DataFrame:
    return batch_df.filter(F.isnotnull(stream_name)).select(f"{stream_name}.*")
