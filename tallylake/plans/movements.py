"""Point-in-time state, customer enrichment and totals for the source database's money movements."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.functions.dates import timestamp_ntz_literal, month_start
from tallylake.functions.money import cents, total
from tallylake.functions.values import (
    AMOUNT_TYPE,
    DATE,
    TIMESTAMP_TYPE,
    LONG_TYPE,
    cast_from_text,
)
from tallylake.operators.conform import conform
from tallylake.operators.diff import diff
from tallylake.operators.merge import (
    DELETE,
    INSERT,
    OPERATION_COLUMN,
    UPDATE,
    apply_effective_changes,
)
from tallylake.operators.skew import skew_join
from tallylake.operators.timeline import Timeline, max_before, sum_before
from tallylake.plans.changes import (
    SOURCE_ORDER,
    deduplicate_changes,
    is_delete,
    is_valid,
    get_latest_by_commit_order,
)
from tallylake.sources.snapshots import get_latest_snapshot, get_earliest_snapshot
from tallylake.storage.scratch import Scratch

# Keep the id as a string so that different ids that parse to the same number remain distinct.
TYPED_MOVEMENT_SCHEMA = (
    StructType()
    .add("id", "string")
    .add("data_movimento", DATE)
    .add("valor", AMOUNT_TYPE)
    .add("cliente_id", LONG_TYPE)
    .add("modificado_em", TIMESTAMP_TYPE)
)

_FINDING_BY_OPERATION = {INSERT: "missing", DELETE: "extra", UPDATE: "different"}


def apply_changes_to_snapshot(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` to a snapshot in commit order and return the typed rows."""
    return conform(
        apply_effective_changes(
            snapshot, get_latest_by_commit_order(changes, "id"), ["id"]
        ),
        TYPED_MOVEMENT_SCHEMA,
    )


def get_state_as_of(
    snapshots: DataFrame, changes: DataFrame, as_of: datetime
) -> DataFrame:
    """Reconstruct the table from the data that had arrived by ``as_of``, with each row's ``origin``."""
    base_snapshot = get_latest_snapshot(
        snapshots.filter(F.col("taken_at") <= timestamp_ntz_literal(as_of))
    )
    landed_changes = changes.filter(F.col("landed_at") <= timestamp_ntz_literal(as_of))
    return apply_changes_to_snapshot(
        base_snapshot.withColumn("origin", F.lit("snapshot")),
        landed_changes.withColumn("origin", F.lit("change")),
    )


def reconcile(snapshots: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the ids where the latest snapshot differs from the earliest one plus the changes in between.

    Changes are applied up to the highest ``seq`` that had arrived when the latest snapshot was taken,
    including late arrivals, so a finding indicates a lost or corrupt change rather than a late one.
    """
    taken_at = snapshots.select(F.max("taken_at")).scalar()
    cutoff_seq = (
        changes.filter(F.col("landed_at") <= taken_at).select(F.max("seq")).scalar()
    )
    replica = apply_changes_to_snapshot(
        get_earliest_snapshot(snapshots), changes.filter(F.col("seq") <= cutoff_seq)
    )
    expected = conform(get_latest_snapshot(snapshots), TYPED_MOVEMENT_SCHEMA)
    return (
        diff(replica, expected, ["id"], TYPED_MOVEMENT_SCHEMA.names[1:])
        .replace(_FINDING_BY_OPERATION, subset=OPERATION_COLUMN)
        .selectExpr(
            "id",
            f"{OPERATION_COLUMN} AS finding",
            "changed_columns AS differing_columns",
        )
    )


def compute_restatements(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute monthly totals before and after ``changes``, with counts of added, removed and revalued ids."""
    entry = F.struct(
        month_start(cast_from_text("data_movimento", DATE)).alias("month"),
        cents(cast_from_text("valor", AMOUNT_TYPE)).alias("cents"),
    )
    latest_changes = get_latest_by_commit_order(
        changes.select("id", OPERATION_COLUMN, *SOURCE_ORDER, entry.alias("new")), "id"
    )
    final_entry = F.when(F.isnull(OPERATION_COLUMN), F.col("old")).when(
        ~is_delete(), F.col("new")
    )
    amount_pairs = (
        snapshot.select("id", entry.alias("old"))
        .join(latest_changes, "id", "full")
        .select("old", final_entry.alias("new"))
        .withColumn(
            "month", F.explode(F.array_distinct(F.array("old.month", "new.month")))
        )
        .selectExpr(
            "month",
            "if(old.month = month, old.cents, null) AS before",
            "if(new.month = month, new.cents, null) AS after",
        )
        .filter("before IS NOT NULL OR after IS NOT NULL")
    )
    return amount_pairs.groupBy("month").agg(
        total("before").alias("before_cents"),
        total("after").alias("after_cents"),
        F.count_if(F.isnull("before")).alias("added"),
        F.count_if(F.isnull("after")).alias("removed"),
        F.count_if(F.expr("before != after")).alias("revalued"),
    )


def join_customers(movements: DataFrame, customers: DataFrame) -> DataFrame:
    """Enrich ``movements`` with a ``has_customer`` flag and the customer's name and city."""
    customer_lookup = customers.select(
        "cliente_id", F.lit(True).alias("has_customer"), "nome", "cidade"
    )
    return skew_join(movements, customer_lookup, ["cliente_id"]).fillna(
        False, "has_customer"
    )


def clean_movements(movements: DataFrame, customers: DataFrame) -> DataFrame:
    """Build silver movements from the two bronze tables. ``customer_status`` is 'found', 'unknown' or 'none'."""
    typed = conform(movements.drop("modificado_em"), TYPED_MOVEMENT_SCHEMA)
    status = (
        F.when(F.col("has_customer"), "found")
        .when(F.isnull("cliente_id"), "none")
        .otherwise("unknown")
    )
    return join_customers(typed, customers).select(
        *typed.columns, status.alias("customer_status"), "nome", "cidade"
    )


def compute_city_totals(silver_movements: DataFrame) -> DataFrame:
    """Aggregate movements, customers and amounts by city and month, and rank each month's cities by amount."""
    totals = (
        silver_movements.dropna(subset=["data_movimento", "valor"])
        .groupBy(
            F.coalesce("cidade", F.lit("(unknown)")).alias("city"),
            month_start("data_movimento").alias("month"),
        )
        .agg(
            F.count("*").alias("movements"),
            F.count_distinct("cliente_id").alias("customers"),
            F.sum(cents("valor")).alias("total_cents"),
        )
        .withColumn("descending", -F.col("total_cents"))
    )
    totals = Scratch(totals.sparkSession).keep_if_large(totals)
    ranked = Timeline.of(totals, ["month"], "descending").add(
        totals, ahead=sum_before(F.lit(1))
    )
    return ranked.withColumn("place", F.zeroifnull("ahead") + 1).drop(
        "descending", "ahead"
    )


def join_customer_city_as_of(
    movement_changes: DataFrame, customer_changes: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join each inserted movement to its customer's state and city at that point in the commit order.

    ``customers`` is the snapshot before the first change. This as-of join unions both feeds into one
    timeline per customer, so a movement never matches more than one change.
    """
    customer_id = cast_from_text("cliente_id", LONG_TYPE).alias("cliente_id")
    inserts = (
        deduplicate_changes(
            movement_changes.select(*SOURCE_ORDER, OPERATION_COLUMN, "id", customer_id)
        )
        .filter(F.col(OPERATION_COLUMN) == INSERT)
        .select("seq", "cliente_id", "id")
    )
    state = F.struct(
        "seq",
        F.when(is_delete(), "deleted").otherwise("live").alias("state"),
        F.when(~is_delete(), F.col("cidade")).alias("cidade"),
    )
    customer_states = (
        deduplicate_changes(
            customer_changes.select(
                *SOURCE_ORDER, OPERATION_COLUMN, "cidade", customer_id
            )
        )
        .filter(is_valid("cliente_id"))
        .select("seq", "cliente_id", state.alias("change"))
    )
    combined_feeds = movement_changes.select("seq", customer_id).union(
        customer_changes.select("seq", customer_id)
    )
    enriched_inserts = (
        Timeline.of(combined_feeds, ["cliente_id"], "seq")
        .add(
            inserts.unionByName(customer_states, allowMissingColumns=True),
            last=max_before(F.col("change")),
        )
        .filter("change IS NULL")
    )
    initial_states = customers.selectExpr(
        "cliente_id", "'snapshot' AS initial_state", "cidade AS initial_city"
    )
    return skew_join(
        enriched_inserts, initial_states, ["cliente_id"], like=combined_feeds
    ).selectExpr(
        "seq",
        "id",
        "cliente_id",
        "last.seq AS customer_seq",
        "coalesce(last.state, initial_state, 'unseen') AS customer_state",
        "if(last IS NULL, initial_city, last.cidade) AS cidade",
    )
