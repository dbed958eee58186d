"""Size checks for choosing between equivalent query plans.

The checks use Spark's plan statistics and trigger no jobs. Thresholds derive from a session config, so
a cluster tuned for larger or smaller tasks needs no separate configuration.
"""

import re

from pyspark.sql import DataFrame, SparkSession

TASK_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Conservative estimates of the in-memory to Parquet size ratio, and of the size of a wide row.
_EXPANSION_FACTOR = 8
_ROW_BYTES = 512
# Shuffling a table up to this multiple of the batch size costs about as much as processing the batch.
_COMPARABLE_SIZE_RATIO = 4
_UNKNOWN_BYTES = 2**63 - 1


def rows_per_task(spark: SparkSession) -> int:
    """Return the target maximum number of rows per task."""
    return max(1, _get_conf_bytes(spark, TASK_SIZE_SETTING) // _ROW_BYTES)


def is_small(df: DataFrame) -> bool:
    """Return whether each input of ``df`` fits in one task. An input of unknown size counts as large."""
    max_bytes = _get_conf_bytes(df.sparkSession, TASK_SIZE_SETTING) // _EXPANSION_FACTOR
    return all(size <= max_bytes for size in _get_input_sizes(df))


def may_be_much_larger(stored: DataFrame, batch: DataFrame) -> bool:
    """Return whether the inputs of ``stored`` may be much larger than the largest known input of ``batch``."""
    largest = max(
        (size for size in _get_input_sizes(batch) if size < _UNKNOWN_BYTES), default=0
    )
    return sum(_get_input_sizes(stored)) > _COMPARABLE_SIZE_RATIO * largest


def spread(df: DataFrame, column: str) -> DataFrame:
    """Repartition a small input across all cores before expensive work. A large one already has enough partitions."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism, column)
        if is_small(df)
        else df
    )


def _get_input_sizes(df: DataFrame) -> list[int]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())]


def _get_conf_bytes(spark: SparkSession, name: str) -> int:
    number, unit = re.fullmatch(
        r"(-?[0-9]+)([kmgtp]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
