"""Change data capture (CDC) transformations: deduplication, row history and net changes.

Each change has ``seq``, its position in the source commit order, and ``landed_at``, the arrival time
of its file. Files can arrive late or be redelivered, so commit order and arrival order can differ.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.money import cents
from tallylake.functions.values import AMOUNT_TYPE, LONG_TYPE, cast_from_text
from tallylake.operators.conform import conform
from tallylake.operators.dedupe import first_per_key, last_per_key
from tallylake.operators.merge import (
    DELETE,
    INSERT,
    OPERATION_COLUMN,
    OPERATIONS,
    UPDATE,
)
from tallylake.operators.timeline import Timeline, max_before, min_after, sum_before
from tallylake.sources.registry import CUSTOMERS, SourceTable

SOURCE_ORDER = ("seq", "landed_at")


def is_valid(key: Column | str) -> Column:
    """Return whether a change has a non-null key and a supported operation. The result is never null."""
    return (
        F.isnotnull(key)
        & F.isnotnull(OPERATION_COLUMN)
        & F.col(OPERATION_COLUMN).isin(*OPERATIONS)
    )


def is_delete() -> Column:
    """Return whether a change is a DELETE."""
    return F.col(OPERATION_COLUMN) == DELETE


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes by ``seq``, keeping the earliest arrival."""
    return first_per_key(changes, ["seq"], ["landed_at"])


def get_latest_by_write_time(changes: DataFrame, table: SourceTable) -> DataFrame:
    """Return the latest change per key by write time, cast to the table's registered schema.

    Writes in the same transaction share a timestamp, so source order breaks ties. A DELETE has no
    timestamp, so any timestamped change takes precedence; ``get_latest_by_commit_order`` avoids this.
    """
    conformed = conform(changes, table.schema()).filter(F.isnotnull(table.key))
    return last_per_key(conformed, [table.key], [table.time_column, *SOURCE_ORDER])


def get_latest_by_commit_order(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest valid change per key in commit order, which fully determines the row's state."""
    return last_per_key(changes.filter(is_valid(key)), [key], SOURCE_ORDER)


def build_customer_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of customer name and city, with each version's start and end ``seq``."""
    schema = CUSTOMERS.schema()
    timeline = Timeline.of(conform(changes, schema), ["cliente_id"], "seq")
    # Deletes have a null row image. No-op changes, which leave the image unchanged, are filtered out.
    images = (
        conform(deduplicate_changes(changes), schema)
        .filter(is_valid("cliente_id"))
        .select(
            "cliente_id",
            "seq",
            "modificado_em",
            F.when(~is_delete(), F.struct("nome", "cidade")).alias("image"),
        )
    )
    events = (
        timeline.add(images, previous=max_before(F.struct("seq", "image")))
        .filter("NOT image <=> previous.image")
        .drop("previous")
    )
    starts_version = F.isnotnull("image")
    versions = timeline.add(
        events,
        earlier_versions=sum_before(starts_version.cast("long")),
        closing=min_after(F.struct("seq", starts_version.alias("opens"))),
    )
    state = (
        F.when(F.isnull("closing"), "current")
        .when(F.col("closing.opens"), "replaced")
        .otherwise("deleted")
    )
    return versions.filter(starts_version).select(
        "cliente_id",
        F.expr("coalesce(earlier_versions, 0) + 1").alias("version_no"),
        "image.*",
        F.col("seq").alias("from_seq"),
        F.col("closing.seq").alias("to_seq"),
        F.col("modificado_em").alias("valid_from"),
        state.alias("state"),
    )


def build_before_after_images(changes: DataFrame) -> DataFrame:
    """Build before and after images of the amount and customer for each valid movement change."""
    after_images = (
        deduplicate_changes(
            changes.select(*SOURCE_ORDER, "id", OPERATION_COLUMN, "valor", "cliente_id")
        )
        .filter(is_valid("id"))
        .select(
            "seq",
            "id",
            OPERATION_COLUMN,
            F.when(~is_delete(), cast_from_text("valor", AMOUNT_TYPE)).alias(
                "valor_after"
            ),
            F.when(~is_delete(), cast_from_text("cliente_id", LONG_TYPE)).alias(
                "cliente_after"
            ),
        )
    )
    before_image = max_before(F.struct("seq", "valor_after", "cliente_after"))
    after_cents, before_cents = (
        F.zeroifnull(cents(column))
        for column in ("valor_after", "previous.valor_after")
    )
    return (
        Timeline.of(changes, ["id"], "seq")
        .add(after_images, previous=before_image)
        .select(
            "seq",
            "id",
            OPERATION_COLUMN,
            F.col("previous.seq").alias("previous_seq"),
            F.col("previous.valor_after").alias("valor_before"),
            "valor_after",
            F.col("previous.cliente_after").alias("cliente_before"),
            "cliente_after",
            (after_cents - before_cents).alias("delta_cents"),
        )
    )


def compute_net_changes(changes: DataFrame, key: str) -> DataFrame:
    """Collapse each key's valid changes into a single equivalent net change."""
    value_columns = [
        name
        for name in changes.columns
        if name not in (key, OPERATION_COLUMN, *SOURCE_ORDER)
    ]
    per_key = (
        deduplicate_changes(changes)
        .filter(is_valid(key))
        .groupBy(key)
        .agg(
            F.min_by(OPERATION_COLUMN, "seq").alias("opening"),
            F.max_by(F.when(~is_delete(), F.struct(*value_columns)), "seq").alias(
                "image"
            ),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count("*").alias("changes"),
        )
    )
    # A row inserted and deleted in the same batch still emits a DELETE, since a snapshot may contain it.
    operation = (
        F.when(F.isnull("image"), DELETE)
        .when(F.col("opening") == INSERT, INSERT)
        .otherwise(UPDATE)
    )
    return per_key.select(
        key,
        operation.alias(OPERATION_COLUMN),
        "image.*",
        "first_seq",
        "last_seq",
        "changes",
    )


def compact_changes(changes: DataFrame, key: str, output_path: str) -> DataFrame:
    """Write the net changes to a new ``output_path`` as a few evenly sized Parquet files, and return them."""
    net_changes = compute_net_changes(changes, key)
    net_changes.hint("rebalance").write.parquet(output_path)
    return changes.sparkSession.read.schema(net_changes.schema).parquet(output_path)
