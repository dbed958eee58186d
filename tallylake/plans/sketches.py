"""Approximate aggregations using sketches: fixed-size summaries built per task and then merged."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.dates import month_start

MONTHLY_SKETCHES = "gold.banco_extrato_sketches"

# With 2^14 entries, counts are exact up to 16,384 and have a standard error of 0.8% above that.
_LOG2_ENTRIES = 14
# The rank error is at most 1/2000 of a month's purchase count.
_RANK_ACCURACY = 2000
_SKETCH_COLUMNS = ("entities", "accounts", "transactions")


def build_monthly_sketches(statements_df: DataFrame) -> DataFrame:
    """Build monthly theta sketches of the counterparties, accounts and transaction ids in silver statements.

    A theta sketch retains the smallest hashes of a set, so duplicates and row order do not affect it.
    """

    def build_sketch(column: Column) -> Column:
        # Hash the values first because sketches ignore empty strings.
        return F.theta_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), _LOG2_ENTRIES
        )

    input_cols = (
        F.nullif("entidade", F.lit("")),
        F.col("account_id"),
        F.col("identificador"),
    )
    return (
        statements_df.filter("data IS NOT NULL")
        .groupBy(month_start("data").alias("month"))
        .agg(
            *[
                build_sketch(column).alias(name)
                for name, column in zip(_SKETCH_COLUMNS, input_cols)
            ]
        )
    )


def estimate_distinct_by_period(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct counts per month, per year and overall ('all') by merging the monthly sketches."""
    month = F.col("month").cast("string")
    periods = F.array(F.substring(month, 1, 7), F.substring(month, 1, 4), F.lit("all"))
    return (
        sketches_df.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            *[
                F.theta_sketch_estimate(F.theta_union_agg(name, _LOG2_ENTRIES)).alias(
                    name
                )
                for name in _SKETCH_COLUMNS
            ]
        )
    )


def estimate_amount_quantiles(
    purchases_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return approximate purchase amount percentiles, with one row per month and percentile."""
    amounts = F.percentile_approx(
        "cents", [percentile / 100 for percentile in percentiles], _RANK_ACCURACY
    )
    amount_by_percentile = F.map_from_arrays(
        F.lit(list(percentiles)).cast("array<bigint>"), "amounts"
    )
    return (
        purchases_df.groupBy(month_start("date").alias("month"))
        .agg(F.count("*").alias("purchases"), amounts.alias("amounts"))
        .select(
            "month",
            "purchases",
            F.explode(amount_by_percentile).alias("percent", "cents"),
        )
        .select("month", "percent", "purchases", "cents")
    )


def find_heavy_hitters(
    df: DataFrame, column: str, inverse_support: int = 200
) -> DataFrame:
    """Return (column, count, total) for values that make up at least ``1 / inverse_support`` of non-null values.

    A Misra-Gries summary yields at most ``2 * inverse_support`` candidates, including every heavy hitter. A
    second pass counts the candidates exactly and groups all other values into a single bucket.
    """
    values_df = df.select(column).dropna()
    frequent_items_df = values_df.freqItems([column], support=0.5 / inverse_support)
    candidates_df = frequent_items_df.select(
        F.explode(frequent_items_df.columns[0]).alias("candidate")
    )
    counts_df = (
        values_df.join(
            F.broadcast(candidates_df), F.col(column) == F.col("candidate"), "left"
        )
        .groupBy("candidate")
        .count()
    )
    return (
        counts_df.agg(
            F.collect_list(F.struct("candidate", "count")).alias("counts"),
            F.sum("count").alias("total"),
        )
        .select(F.inline("counts"), "total")
        .filter(
            F.isnotnull("candidate")
            & (F.col("count") * inverse_support >= F.col("total"))
        )
        .withColumnRenamed("candidate", column)
    )
