"""Joins that handle data skew by salting hot keys."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tallylake.functions.values import quoted
from tallylake.operators.sizes import is_small, rows_per_task

# Any key beyond this limit has under 0.1% of the rows. In a join, it is left to adaptive query execution.
MAX_HOT_KEYS = 1000

# Expected sample count for a key that exactly fills a task; enough to estimate its size within 10%.
_SAMPLED_PER_TASK = 200
# Salt buckets are hash-partitioned across tasks, so several per task are needed to balance the load.
_PARTS_PER_TASK = 8
_MIN_PARTS_LIMIT = 1024
_SALT = "_salt"
_FIXED_WIDTH = (NumericType, DateType, TimestampNTZType, TimestampType)


@dataclass(frozen=True)
class HotKeys:
    """The ``hashes`` of the values of ``key`` that are too frequent for one task.

    ``parts`` is the number of salt buckets for their rows. Both are estimates that only affect
    partitioning, never the result.
    """

    key: tuple[str, ...]
    hashes: tuple[int, ...] = ()
    parts: int = 1

    @classmethod
    def of(cls, rows: DataFrame, key: Sequence[str]) -> "HotKeys":
        """Detect hot keys from a sample of ``rows``. A small input has none."""
        return cls.of_each(rows, key)[0]

    @classmethod
    def of_each(cls, rows: DataFrame, *keys: Sequence[str]) -> list["HotKeys"]:
        """Detect the hot values of several ``keys`` from a single sample."""
        if is_small(rows):
            return [cls(tuple(key)) for key in keys]
        spark = rows.sparkSession
        samples_per_task = min(_SAMPLED_PER_TASK, rows_per_task(spark))
        top_counts = (
            key_sample(rows)
            .select(
                F.posexplode(F.array([F.xxhash64(*key) for key in keys])).alias(
                    "key", "hash"
                )
            )
            .groupBy("key", "hash")
            .agg(F.count("*").alias("rows"))
            .filter(F.col("rows") > samples_per_task)
            .withColumn(
                "rank",
                F.row_number().over(Window.partitionBy("key").orderBy(F.desc("rows"))),
            )
            .filter(F.col("rank") <= MAX_HOT_KEYS)
            .collect()
        )
        hot_keys = []
        for i, key in enumerate(keys):
            counts = {row.hash: row.rows for row in top_counts if row.key == i}
            num_buckets = (
                math.ceil(sum(counts.values()) / samples_per_task) * _PARTS_PER_TASK
            )
            hot_keys.append(
                cls(
                    tuple(key),
                    tuple(counts),
                    max(1, min(num_buckets, _max_salt_buckets(spark))),
                )
            )
        return hot_keys

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def is_full(self) -> bool:
        """Whether there may be more hot keys than are listed."""
        return len(self.hashes) >= MAX_HOT_KEYS

    def holds(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return F.expr(
            f"xxhash64({', '.join(map(quoted, self.key))}) IN ({', '.join(map(str, self.hashes))})"
        )


def key_sample(rows: DataFrame) -> DataFrame:
    """Sample just enough of ``rows`` to detect keys that would overload a task."""
    return rows.sample(
        min(1.0, _SAMPLED_PER_TASK / rows_per_task(rows.sparkSession)), seed=0
    )


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "left",
    *,
    like: DataFrame | HotKeys | None = None,
    nulls_match: bool = False,
    where: str = "true",
) -> DataFrame:
    """Apply ``join_on`` to potentially skewed ``rows`` and a ``lookup`` with few rows per key.

    Rows with a hot key, including null, are salted into buckets, and only their lookup rows are replicated
    to every bucket. ``like`` supplies the hot keys, or a cheaper DataFrame with a similar key distribution
    to detect them from. Broadcast decisions are left to Spark, as is any join with a small side.
    """
    if not is_small(rows) and not is_small(lookup):
        if hot_keys := (
            like
            if isinstance(like, HotKeys)
            else HotKeys.of(rows if like is None else like, key)
        ):
            rows, lookup = _salt_hot_keys(rows, lookup, hot_keys)
            key = [*key, _SALT]
    return join_on(rows, lookup, key, how, nulls_match=nulls_match, where=where).drop(
        _SALT
    )


def join_on(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str,
    *,
    nulls_match: bool = False,
    where: str = "true",
) -> DataFrame:
    """Equi-join on ``key``, returning the columns of ``rows`` followed by the non-key columns of ``lookup``.

    Args:
        how: 'left', 'inner', 'left_semi' or 'left_anti'.
        nulls_match: use null-safe equality for the join key.
        where: an additional join condition, in SQL.
    """
    key_aliases = {name: f"_fact_{name}" for name in key}
    equality_op = "<=>" if nulls_match else "="
    conditions = [
        f"{quoted(name)} {equality_op} {quoted(alias)}"
        for name, alias in key_aliases.items()
    ]
    joined = rows.join(
        lookup.withColumnsRenamed(key_aliases),
        F.expr(" AND ".join([*conditions, f"({where})"])),
        how,
    )
    return joined.drop(*key_aliases.values())


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to ``df`` so that neither side of the join is broadcast.

    Spark estimates size from compressed files, so it could otherwise collect tables far above its broadcast threshold.
    """
    return df.hint("merge")


def _salt_hot_keys(
    rows: DataFrame, lookup: DataFrame, hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Assign each hot-key row to one salt bucket, and replicate hot-key lookup rows to all buckets.

    The salt is derived from a row's non-key values and input partition ID. This also spreads exact
    duplicates, and is deterministic across task retries. String columns are only hashed if there are no
    fixed-width ones, so that unused string columns can still be pruned.
    """
    value_types = {
        quoted(field.name): field.dataType
        for field in rows.schema
        if field.name not in hot_keys.key
    }
    fixed_width_columns = [
        name
        for name, data_type in value_types.items()
        if isinstance(data_type, _FIXED_WIDTH)
    ]
    string_columns = [
        name
        for name, data_type in value_types.items()
        if isinstance(data_type, StringType)
    ]
    num_buckets = F.when(hot_keys.holds(), hot_keys.parts).otherwise(1)
    row_salt = F.pmod(
        F.hash(F.spark_partition_id(), *(fixed_width_columns or string_columns)),
        num_buckets,
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    # Equal keys only produce the same hash if their types match.
    lookup = lookup.withColumns(
        {
            name: F.col(quoted(name)).cast(rows.schema[name].dataType)
            for name in hot_keys.key
        }
    )
    return rows.withColumn(_SALT, row_salt), lookup.withColumn(_SALT, all_salts)


def _max_salt_buckets(spark: SparkSession) -> int:
    """Return the salt bucket limit. Once every shuffle partition is covered, more buckets add no benefit."""
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return max(_MIN_PARTS_LIMIT, int(partitions) if partitions.isdigit() else 0)
