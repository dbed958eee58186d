"""Compare a batch with a much larger stored table without shuffling that table."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.values import quoted
from tallylake.operators.sizes import may_be_much_larger, is_small

# The Bloom filter has at most this many rows of two longs, regardless of batch size. Its false
# positive rate is about 1% for a batch of five million keys, and 20% for twenty million.
FILTER_WORDS = 2**20


def bloom_prefilter(stored: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return the rows of ``stored`` that match ``wanted`` on its columns, plus some false positives.

    A Bloom filter built from ``wanted`` is applied during the scan of ``stored``, so the subsequent exact
    join shuffles little more than its matches. Matching is null-safe. A small table is returned unfiltered.
    """
    return stored if is_small(stored) else _filtered(stored, wanted, "left_semi")


def sparse_join(
    stored: DataFrame, lookup: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Perform a 'left' or 'left_anti' join where few rows match. Definite non-matches bypass the shuffle."""
    if is_small(stored):
        return stored.join(lookup, list(key), how)
    candidates, unmatched = (
        _filtered(stored, lookup.select(*key), join_type)
        for join_type in ("left_semi", "left_anti")
    )
    return candidates.join(lookup, list(key), how).unionByName(
        unmatched, allowMissingColumns=True
    )


def _filtered(stored: DataFrame, wanted: DataFrame, how: str) -> DataFrame:
    """Return the rows that pass ('left_semi') or fail ('left_anti') a Bloom filter built from ``wanted``."""
    digest = f"xxhash64({', '.join(map(quoted, wanted.columns))})"
    # A row's hash selects one word of the filter and three bits within it.
    word_index = f"pmod(shiftright({digest}, 18), {FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({digest}, {offset}) & 63))"
        for offset in (0, 6, 12)
    )
    word_column, bits_column = (f"_{name}_{uuid4().hex}" for name in ("word", "bits"))
    bloom_filter = (
        wanted.withColumns(
            {
                name: F.col(quoted(name)).cast(stored.schema[name].dataType)
                for name in wanted.columns
            }
        )
        .groupBy(F.expr(word_index).alias(word_column))
        .agg(F.bit_or(F.expr(bitmask)).alias(bits_column))
    )
    # With an inner join, Spark would push a later semi or anti join, and its shuffle, below this one.
    return stored.join(
        F.broadcast(bloom_filter),
        F.expr(f"{word_column} = {word_index} AND (~{bits_column} & ({bitmask})) = 0"),
        how,
    )


def prune_by_range(stored: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Drop the rows of ``stored`` whose ``column`` is outside its min/max range in ``batch``.

    If ``column`` increases over time, Parquet statistics let the scan skip all older files. A small
    table is returned unfiltered.
    """
    if is_small(stored):
        return stored
    # Collect the bounds as strings, since Python cannot represent every date that Spark can.
    bounds = batch.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    lower, upper = (
        F.lit(bound).cast(stored.schema[column].dataType) for bound in bounds
    )
    return stored.filter(F.col(column).between(lower, upper) | F.isnull(column))


def unseen(batch: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row per ``key`` that is in ``batch`` but not in ``stored``, using null-safe comparison.

    Among duplicates, the row that sorts first by the non-key columns, in column order, is kept. One
    aggregate handles both deduplication and comparison, so there is a single shuffle with no skew.
    ``stored`` is prefiltered only if much larger than ``batch``; otherwise the filter costs more than it saves.
    """
    value_columns = [name for name in batch.columns if name not in key]
    existing_keys = stored.select(*key)
    if may_be_much_larger(stored, batch):
        existing_keys = bloom_prefilter(existing_keys, batch.select(*key))
    # Spark can hash-aggregate a single numeric or time column, but a struct requires a sort aggregate.
    min_values = [
        (
            F.min(F.struct(value_columns))[name]
            if len(value_columns) > 1
            else F.min(name)
        ).alias(name)
        for name in value_columns
    ]
    return (
        batch.unionByName(
            existing_keys.withColumn("_known", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*key)
        .agg(F.bool_or("_known").alias("_known"), *min_values)
        .filter("_known IS NULL")
        .select(batch.columns)
    )
