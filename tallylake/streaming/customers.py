"""Customer and movement tables, updated incrementally from the change streams in commit order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.money import cents, total
from tallylake.operators.dedupe import last_per_key
from tallylake.operators.skew import skew_join
from tallylake.plans.movements import join_customers
from tallylake.sources.registry import CUSTOMERS, MOVEMENTS
from tallylake.storage.keyed_table import DELETED, KeyedTable
from tallylake.storage.lake import Lake
from tallylake.storage.scratch import Scratch
from tallylake.streaming.files import process_available_batches
from tallylake.streaming.ordered import (
    POSITION_COLUMNS,
    prepare_upserts,
    get_ordered_table,
)
from tallylake.streaming.replica import ChangeFiles, read_change_stream

_MOVEMENT_VALUE_COLUMNS = ("data_movimento", "valor", "cliente_id")
_MOVEMENT_SCHEMA = (
    "id string, data_movimento date, valor decimal(10,2), cliente_id bigint"
)
_REPLACED_SCHEMA = (
    "replaced struct<data_movimento: date, valor: decimal(10,2), cliente_id: bigint>"
)
_CUSTOMER_SCHEMA = "cliente_id bigint, nome string, cidade string, differs boolean"
_JOINED_SCHEMA = f"{_MOVEMENT_SCHEMA}, has_customer boolean, nome string, cidade string"
_TOTALS_SCHEMA = (
    "cliente_id bigint, movements bigint, total_cents bigint, last_date date, "
    "days array<struct<day: date, movements: bigint, cents: bigint>>"
)


def update_customer_totals(
    lake: Lake, files: ChangeFiles = ChangeFiles()
) -> KeyedTable:
    """Incrementally update the count, total and latest date of each customer's non-deleted movements.

    Each batch adds its movements and subtracts the versions they replace, which avoids re-aggregating
    a customer's history. The latest date cannot be updated by subtraction, so ``days`` stores daily
    totals. That array is bounded by the number of calendar days, not the number of movements.
    """
    movements = get_ordered_table(
        lake,
        "state.customer_totals_movements",
        f"{_MOVEMENT_SCHEMA}, {_REPLACED_SCHEMA}",
        "id",
    )
    totals = lake.keyed("gold.customer_totals", _TOTALS_SCHEMA, key=["cliente_id"])

    def process_batch(changes: DataFrame, label: str) -> None:
        previous_values = F.when(
            ~F.col("stored")[DELETED],
            F.struct(*[f"stored.{name}" for name in _MOVEMENT_VALUE_COLUMNS]),
        )
        movements.upsert(
            prepare_upserts(movements, changes).withColumn("replaced", previous_values),
            label,
        )
        deltas = _compute_daily_deltas(movements.written(label))
        affected_ids = deltas.select("cliente_id").distinct()
        current_totals = totals.read(near=affected_ids).join(
            affected_ids, "cliente_id", "left_semi"
        )
        totals.upsert(
            _aggregate_customer_totals(
                current_totals.select("cliente_id", F.inline("days")).unionByName(
                    deltas
                )
            ),
            label,
        )

    process_available_batches(
        lake.folder("checkpoints", totals.name),
        process_batch,
        read_change_stream(lake, MOVEMENTS, files),
    )
    return lake.publish(totals)


def update_movements_with_customers(
    lake: Lake, files: ChangeFiles = ChangeFiles()
) -> KeyedTable:
    """Incrementally update the table of movements enriched with each customer's current name and city.

    Each batch rewrites its own movements, plus those of customers who were inserted, were deleted,
    or changed name or city in that batch.
    """
    customers = get_ordered_table(
        lake, "state.joined_customers", _CUSTOMER_SCHEMA, "cliente_id"
    )
    joined = get_ordered_table(
        lake, "gold.movements_with_customers", _JOINED_SCHEMA, "id"
    )
    movement_columns = ["id", *_MOVEMENT_VALUE_COLUMNS, *POSITION_COLUMNS, DELETED]

    def process_batch(
        movement_changes: DataFrame, customer_changes: DataFrame, label: str
    ) -> None:
        has_changed = F.expr(
            f"(nome, cidade, {DELETED}) != (stored.nome, stored.cidade, stored.{DELETED})"
        )
        customers.upsert(
            prepare_upserts(customers, customer_changes).withColumn(
                "differs", has_changed
            ),
            label,
        )
        changed_ids = customers.written(label).filter("differs").select("cliente_id")
        stale_df = skew_join(
            joined.read(near=changed_ids, deleted=True),
            changed_ids,
            ["cliente_id"],
            "left_semi",
        )
        versions = (
            prepare_upserts(joined, movement_changes)
            .select(movement_columns)
            .union(stale_df.select(movement_columns))
        )
        with Scratch(lake.spark) as scratch:
            latest_df = scratch.keep_if_large(
                last_per_key(versions, ["id"], POSITION_COLUMNS)
            )
            joined.upsert(
                join_customers(
                    latest_df, customers.read(near=latest_df.select("cliente_id"))
                ),
                label,
            )

    streams = [
        read_change_stream(lake, table, files) for table in (MOVEMENTS, CUSTOMERS)
    ]
    process_available_batches(
        lake.folder("checkpoints", joined.name), process_batch, *streams
    )
    return lake.publish(joined)


def _compute_daily_deltas(movements: DataFrame) -> DataFrame:
    """Return (cliente_id, day) deltas: positive for new movement versions, negative for the ones they replace."""
    additions = movements.filter(f"NOT {DELETED}").select(
        *_MOVEMENT_VALUE_COLUMNS, F.lit(1).alias("sign")
    )
    retractions = movements.select("replaced.*", F.lit(-1))
    return (
        additions.union(retractions)
        .filter("cliente_id IS NOT NULL")
        .select(
            "cliente_id",
            F.col("data_movimento").alias("day"),
            F.col("sign").alias("movements"),
            (F.col("sign") * cents("valor")).alias("cents"),
        )
    )


def _aggregate_customer_totals(entries: DataFrame) -> DataFrame:
    """Aggregate ``entries`` into one totals row per customer, flagged as deleted if no movements remain."""
    daily_totals = entries.groupBy("cliente_id", "day").agg(
        F.sum("movements").alias("movements"), total("cents").alias("cents")
    )
    has_movements = F.col("movements") > 0
    totals = daily_totals.groupBy("cliente_id").agg(
        F.sum("movements").alias("movements"),
        F.sum("cents").alias("total_cents"),
        F.max(F.when(has_movements, F.col("day"))).alias("last_date"),
        F.collect_list(
            F.when(has_movements, F.struct("day", "movements", "cents"))
        ).alias("days"),
    )
    return totals.withColumn(DELETED, ~has_movements)
