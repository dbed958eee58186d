"""Data quality checks for CDC feeds: invalid values, late and duplicate files, missing changes and ingestion lag."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tallylake.functions.dates import epoch_micros, seconds_between
from tallylake.functions.money import total
from tallylake.functions.values import (
    AMOUNT_TYPE,
    DATE,
    TIMESTAMP_TYPE,
    LONG_TYPE,
    cast_from_text,
)
from tallylake.operators.merge import DELETE, INSERT, OPERATION_COLUMN, OPERATIONS
from tallylake.operators.skew import skew_join
from tallylake.operators.timeline import (
    MIN_ORDER,
    Timeline,
    max_before,
    sum_after,
    sum_before,
)
from tallylake.plans.changes import SOURCE_ORDER, deduplicate_changes, is_valid
from tallylake.storage.scratch import Scratch

# Source data types of the non-text columns.
CUSTOMER_TYPES = {"cliente_id": LONG_TYPE, "modificado_em": TIMESTAMP_TYPE}
MOVEMENT_TYPES = {
    "id": LONG_TYPE,
    "data_movimento": DATE,
    "valor": AMOUNT_TYPE,
    **CUSTOMER_TYPES,
}

CAPTURE_INTERVAL_SECONDS = 600


def profile_value_quality(
    changes: DataFrame, source: str, key: str, column_types: Mapping[str, DataType]
) -> DataFrame:
    """Count the checked, missing and unparseable values per arrival day and column.

    A DELETE carries only its key, so its other columns are not checked.
    """
    validity_checks = {
        name: F.isnotnull(cast_from_text(name, data_type))
        for name, data_type in column_types.items()
    }
    validity_checks[OPERATION_COLUMN] = F.col(OPERATION_COLUMN).isin(*OPERATIONS)
    has_image = ~F.col(OPERATION_COLUMN).eqNullSafe(DELETE)

    def build_column_metrics(name: str) -> Column:
        should_check = F.lit(True) if name in (key, OPERATION_COLUMN) else has_image
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(should_check).alias("checked"),
            F.count_if(should_check & F.isnull(name)).alias("missing"),
            F.count_if(should_check & F.isnotnull(name) & ~validity_checks[name]).alias(
                "unreadable"
            ),
        )

    return (
        changes.groupBy(_arrival_day())
        .agg(
            F.array([build_column_metrics(name) for name in validity_checks]).alias(
                "columns"
            )
        )
        .select(F.lit(source).alias("source"), "day", F.inline("columns"))
    )


def find_late_and_resent_changes(changes: DataFrame, key: str) -> DataFrame:
    """Find changes that were redelivered ('resent') or arrived after a newer change to their key ('overtaken').

    Both issues are detected on aggregates: per ``seq``, and per key and arrival time. Only the few
    affected groups are joined back to the change records.
    """
    deliveries = changes.select(
        *SOURCE_ORDER, key, OPERATION_COLUMN, epoch_micros("landed_at").alias("arrival")
    )
    resent = (
        changes.groupBy("seq")
        .agg(
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .filter("first_landed_at < last_landed_at")
    )
    seq_ranges = (
        deliveries.filter(F.isnotnull(key))
        .groupBy(key, "arrival")
        .agg(F.min("seq").alias("low"), F.max("seq").alias("high"))
    )
    timeline = Timeline.of(deliveries, [key], "arrival")
    out_of_order = timeline.add(seq_ranges, known_seq=max_before(F.col("high"))).filter(
        "known_seq > low"
    )

    newer_seq = F.when(F.col("known_seq") > F.col("seq"), F.col("known_seq"))
    problem = F.when(F.col("landed_at") > F.col("first_landed_at"), "resent").when(
        F.isnotnull(newer_seq), "overtaken"
    )
    return (
        skew_join(
            skew_join(deliveries, resent, ["seq"]),
            out_of_order,
            [key, "arrival"],
            like=deliveries,
        )
        .select(
            *SOURCE_ORDER,
            key,
            OPERATION_COLUMN,
            problem.alias("problem"),
            newer_seq.alias("newer_seq")
        )
        .filter("problem IS NOT NULL")
        .distinct()
    )


def find_sequence_violations(
    changes: DataFrame, snapshots: DataFrame, key: str
) -> DataFrame:
    """Find inserts of existing rows, and updates or deletes of deleted or unknown rows."""
    valid_changes = deduplicate_changes(
        changes.select(*SOURCE_ORDER, key, OPERATION_COLUMN)
    ).filter(is_valid(key))
    # Add each snapshot key to the timeline as a baseline event with a null operation.
    snapshot_keys = snapshots.select(key, F.lit(MIN_ORDER).alias("seq"))
    events = valid_changes.unionByName(snapshot_keys, allowMissingColumns=True)
    with_previous = Timeline.of(changes, [key], "seq").add(
        events, previous=max_before(F.struct("seq", OPERATION_COLUMN))
    )

    is_insert = F.col(OPERATION_COLUMN) == INSERT
    was_deleted = F.col("previous")[OPERATION_COLUMN] == DELETE
    violation = (
        F.when(is_insert & ~was_deleted, "insert_of_live_row")
        .when(~is_insert & was_deleted, "change_of_deleted_row")
        .when(~is_insert & F.isnull("previous"), "unknown_row")
    )
    previous_seq = F.col("previous.seq").try_cast("long").alias("previous_seq")
    checked = with_previous.select(
        F.col("seq").try_cast("long"),
        key,
        OPERATION_COLUMN,
        previous_seq,
        violation.alias("fault"),
    )
    return checked.filter("fault IS NOT NULL")


def compute_daily_lag(changes: DataFrame, source: str) -> DataFrame:
    """Compute exact ingestion lag statistics, in seconds, per arrival day.

    Percentiles use a histogram with one-second buckets, so only each day's distinct lag values are ranked.
    """
    lag = F.floor(
        seconds_between(cast_from_text("modificado_em", TIMESTAMP_TYPE), "landed_at")
    ).cast("long")
    histogram = Scratch(changes.sparkSession).keep_if_large(
        deduplicate_changes(changes.select(*SOURCE_ORDER, lag.alias("lag")))
        .filter("lag IS NOT NULL")
        .groupBy(_arrival_day(), "lag")
        .count()
    )
    count = F.col("count")
    ranked = Timeline.of(histogram, ["day"], "lag").add(
        histogram, below=sum_before(count), above=sum_after(count)
    )
    rank = F.zeroifnull("below") + count

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(rank * 100 >= (rank + F.zeroifnull("above")) * percent, F.col("lag"))
        )

    return ranked.groupBy(F.lit(source).alias("source"), "day").agg(
        F.sum(count).alias("changes"),
        percentile(50).alias("median_seconds"),
        percentile(99).alias("p99_seconds"),
        F.max("lag").alias("max_seconds"),
        total(F.when(F.col("lag") > CAPTURE_INTERVAL_SECONDS, count)).alias("overdue"),
    )


def _arrival_day() -> Column:
    return F.col("landed_at").cast("date").alias("day")
