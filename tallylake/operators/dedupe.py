"""Deduplication to one row per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.values import quoted


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    Uses an aggregate rather than a window, so partial aggregation reduces a hot key to one row per task
    before the shuffle.
    """
    return _deduplicate_by_key(df, key, order_by, F.max_by)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order_by`` values for each key."""
    return _deduplicate_by_key(df, key, order_by, F.min_by)


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = [quoted(name) for name in df.columns if name not in key]
    deduplicated = df.groupBy(*key).agg(
        agg_func(F.struct(*value_columns), F.struct(*order_by)).alias("_picked")
    )
    return deduplicated.select(
        [name if name in key else f"_picked.{quoted(name)}" for name in df.columns]
    )
