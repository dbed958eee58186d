"""Helpers for the operators' staging tables and temporary columns."""

import math
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.storage.scratch import Scratch

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
_active_writers: Counter[SparkSession] = Counter()
_previous_settings: dict[SparkSession, str] = {}


class Staging(Scratch):
    """Scratch space for steps that shuffle full document text.

    A step's shuffle files are cleaned up as soon as its table is written. Spark would otherwise retain
    them until a later garbage collection, and disk usage would accumulate across all steps.
    """

    def keep(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        with _shuffle_cleanup_enabled(df.sparkSession):
            return super().keep(df, partition_by)


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{prefix}_{uuid4().hex[:12]}"


def text_key() -> Column:
    """Hash ``text`` to distinguish different texts that share a doc_id."""
    return F.xxhash64("text")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select doc_id, text_key and text, cast to the types that tasks expect."""
    return docs.select(
        F.col("doc_id").cast("long"),
        text_key().alias("text_key"),
        F.col("text").cast("string"),
    )


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so Spark does not broadcast a corpus-scale table based on its compressed size."""
    return df.hint("merge")


def estimate_num_partitions(
    spark: SparkSession, total_size: float, max_partition_size: int
) -> int:
    """Choose a partition count that respects ``max_partition_size`` and uses all cores unless partitions get tiny."""
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(8 * total_size / max_partition_size),
    )
    return max(1, parallelism, math.ceil(total_size / max_partition_size))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for the session while any of its threads is inside this context."""
    with _lock:
        if not _active_writers[spark]:
            _previous_settings[spark] = spark.conf.get(_CLEANUP_SETTING)
            spark.conf.set(_CLEANUP_SETTING, "true")
        _active_writers[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_writers[spark] -= 1
            if not _active_writers[spark]:
                del _active_writers[spark]
                spark.conf.set(_CLEANUP_SETTING, _previous_settings.pop(spark))
