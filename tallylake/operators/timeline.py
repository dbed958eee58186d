"""Skew-aware running aggregates over the ordered rows of each key.

Lag, lead, as-of joins and ranks can all be expressed as a max, min or sum over the preceding or
following rows. These aggregates can be computed per slice and then merged, so the history of a hot
key can be range-partitioned across multiple tasks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.operators.skew import HotKeys, key_sample

# Sentinel order value that sorts before every bigint.
MIN_ORDER = Decimal(-(2**63) - 1)

# Window frame bounds extend one past the minimum and maximum order values, which can overflow a bigint.
_WIDE_ORDER_TYPE = "decimal(20,0)"
_SLICE_COLUMN = "_slice"


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """An aggregate of ``value`` over the rows strictly before, or strictly after, each row."""

    value: Column
    aggregate: Callable[[str], Column]
    looks_back: bool

    def over(self, column: str, partition_by: Sequence[str], order_by: str) -> Column:
        """Return the running aggregate of ``column`` as a window expression."""
        # Reverse the sort for forward-looking aggregates so Spark can evaluate the frame in a single pass.
        direction = F.asc_nulls_first if self.looks_back else F.desc_nulls_first
        ordering = direction(F.col(order_by).cast(_WIDE_ORDER_TYPE))
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(ordering)
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        return self.aggregate(column).over(window)


def max_before(value: Column) -> RunningAggregate:
    """Build a max over preceding rows. Acts as a lag for a struct whose first field is the order column."""
    return RunningAggregate(value, F.max, looks_back=True)


def min_after(value: Column) -> RunningAggregate:
    """Build a min over following rows. Acts as a lead for a struct whose first field is the order column."""
    return RunningAggregate(value, F.min, looks_back=False)


def sum_before(value: Column) -> RunningAggregate:
    """Build a sum over preceding rows, which is null if there are none."""
    return RunningAggregate(value, F.sum, looks_back=True)


def sum_after(value: Column) -> RunningAggregate:
    """Build a sum over following rows, which is null if there are none."""
    return RunningAggregate(value, F.sum, looks_back=False)


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by key and sorted by ``order``, a non-null bigint or ``MIN_ORDER``.

    Rows of ``hot`` keys are split into slices at the range boundaries in ``cuts``. If there are too many hot
    keys to list, all keys are sliced. The choice of hot keys and boundaries does not affect the results.
    """

    hot: HotKeys
    order: str
    cuts: tuple[int, ...] = ()

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str], order_by: str) -> "Timeline":
        """Detect the hot keys in ``df`` and compute boundaries that split their rows into roughly equal slices.

        ``df`` may be a cheaper DataFrame than the one passed to ``add``, such as its unfiltered input.
        """
        hot_keys = HotKeys.of(df, key)
        if not hot_keys:
            return cls(hot_keys, order_by)
        probabilities = [i / hot_keys.parts for i in range(1, hot_keys.parts)]
        bounds = (
            key_sample(df)
            .filter(_is_sliced(hot_keys))
            .approxQuantile(order_by, probabilities, 0.25 / hot_keys.parts)
        )
        return cls(hot_keys, order_by, tuple(sorted({int(bound) for bound in bounds})))

    def add(self, df: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add a column to ``df`` for each named running aggregate."""

        def apply_windows(
            input_df: DataFrame, partition_by: Sequence[str], order_by: str
        ) -> DataFrame:
            return input_df.withColumns(
                {
                    name: agg.over(name, partition_by, order_by)
                    for name, agg in columns.items()
                }
            )

        key = self.hot.key
        values = df.withColumns({name: agg.value for name, agg in columns.items()})
        if not self.cuts:
            return apply_windows(values, key, self.order)

        sliced = values.withColumn(
            _SLICE_COLUMN,
            F.when(_is_sliced(self.hot), self._slice_number()).otherwise(0),
        )
        slice_totals = (
            sliced.filter(_is_sliced(self.hot))
            .groupBy(*key, _SLICE_COLUMN)
            .agg(*[agg.aggregate(name).alias(name) for name, agg in columns.items()])
        )
        # Seed each slice with a row that carries the aggregates from the key's other slices. Its order
        # value is null, so it sorts first in either direction.
        seeded = sliced.unionByName(
            apply_windows(slice_totals, key, _SLICE_COLUMN), allowMissingColumns=True
        )
        return (
            apply_windows(seeded, [*key, _SLICE_COLUMN], self.order)
            .filter(F.isnotnull(self.order))
            .drop(_SLICE_COLUMN)
        )

    def _slice_number(self) -> Column:
        """Return the number of slice boundaries below a row's order value, using binary search."""
        bounds = F.expr(f"array({', '.join(map(str, self.cuts))})")
        strides = [1 << bit for bit in reversed(range(len(self.cuts).bit_length()))]

        def advance(index: Column, stride: Column) -> Column:
            exceeds_bound = F.get(bounds, index + stride - 1) < F.col(self.order)
            return F.when(exceeds_bound, index + stride).otherwise(index)

        return F.aggregate(F.lit(strides), F.lit(0), advance)


def _is_sliced(hot_keys: HotKeys) -> Column:
    return F.lit(True) if hot_keys.is_full else hot_keys.holds()
