"""Reports on the raw change log: fields, transactions, schema drift and primary key changes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.values import LONG_TYPE, cast_from_text
from tallylake.operators.dedupe import last_per_key
from tallylake.operators.graph import resolve_chains
from tallylake.operators.merge import (
    DELETE,
    INSERT,
    OPERATION_COLUMN,
    OPERATIONS,
    UPDATE,
)
from tallylake.operators.skew import skew_join
from tallylake.operators.timeline import Timeline, min_after
from tallylake.sources import changelog
from tallylake.sources.changelog import OLD_KEY, ROW, ChangeFields
from tallylake.sources.registry import SourceTable
from tallylake.storage.scratch import Scratch


def explode_fields(log: DataFrame) -> DataFrame:
    """Return one row per field of each distinct change, or one row with ``field_no`` 0 if it has no fields."""
    fields = ChangeFields("tokens")
    position = F.col("place")
    return (
        changelog.decode(changelog.deduplicate_lines(log))
        .withColumns(
            {
                fields.column: F.concat(OLD_KEY.column, ROW.column),
                "row_start": F.size(OLD_KEY.column),
            }
        )
        .withColumn("place", F.explode_outer(fields.places()))
        .select(
            "line_no",
            F.zeroifnull(fields.number(position)).alias("field_no"),
            "xid",
            "source_table",
            OPERATION_COLUMN,
            F.expr("coalesce(place < row_start, false)").alias("old_key"),
            fields.name(position).alias("column_name"),
            fields.type(position).alias("column_type"),
            changelog.value_of(fields.token(position)).alias("value"),
            changelog.is_unchanged(fields.token(position)).alias("unchanged"),
        )
    )


def transactions(log: DataFrame) -> DataFrame:
    """Summarize each transaction: line range, commit status, and counts of changes, malformed lines and duplicates."""
    is_relevant = (
        changelog.starts_with("BEGIN")
        | changelog.is_commit()
        | changelog.is_change_line()
    )
    operation = F.col(OPERATION_COLUMN)
    lines = (
        changelog.deduplicate_lines(log.filter(is_relevant))
        .withColumn(
            OPERATION_COLUMN,
            F.when(changelog.is_well_formed(), changelog.parse_operation()),
        )
        .withColumn(
            "source_table", F.when(F.isnotnull(operation), changelog.source_table())
        )
    )
    return lines.groupBy("xid").agg(
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.bool_or(changelog.is_commit()).alias("committed"),
        F.count_if(operation == INSERT).alias("inserts"),
        F.count_if(operation == UPDATE).alias("updates"),
        F.count_if(operation == DELETE).alias("deletes"),
        F.count_if(~operation.isin(*OPERATIONS)).alias("other_changes"),
        F.count_if(changelog.is_change_line() & F.isnull(operation)).alias("malformed"),
        F.count_distinct("source_table").alias("tables_touched"),
        F.sum(F.col("deliveries") - 1).alias("resent_lines"),
    )


def detect_schema_drift(log: DataFrame) -> DataFrame:
    """Classify each (column, type) pair in the log as 'original', 'added' or 'retyped'."""
    column_key = ["source_table", "column_name"]
    type_stats = (
        explode_fields(log)
        .filter(
            F.col(OPERATION_COLUMN).isin(INSERT, UPDATE)
            & F.expr("field_no > 0 AND NOT old_key")
        )
        .groupBy(*column_key, "column_type")
        .agg(
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
            F.count("*").alias("fields"),
            F.count_if(F.expr("value IS NULL AND NOT unchanged")).alias("null_fields"),
        )
    )
    first_line = F.col("first_line")
    status = (
        F.when(
            first_line == F.min(first_line).over(Window.partitionBy("source_table")),
            "original",
        )
        .when(
            first_line == F.min(first_line).over(Window.partitionBy(column_key)),
            "added",
        )
        .otherwise("retyped")
    )
    return type_stats.select(
        *column_key,
        "column_type",
        status.alias("status"),
        "first_line",
        "last_line",
        "fields",
        "null_fields",
    )


def resolve_key_chains(log: DataFrame, table: SourceTable) -> DataFrame:
    """Resolve each committed change of a table's integer key to the final id in its chain of key changes."""
    scratch = Scratch(log.sparkSession)
    key_updates = _get_committed_changes(
        log, f"table {table.name}: {UPDATE}: old-key: "
    )
    id_changes = scratch.keep(
        _parse_ids(
            key_updates,
            old_id=OLD_KEY.token_of(table.key),
            new_id=ROW.token_of(table.key),
        )
    )

    # Link each key change to the next one whose old id matches its new id.
    id_events = id_changes.filter("old_id != new_id").selectExpr(
        "*", "stack(2, old_id, true, new_id, false) AS (id, leaves)"
    )
    links = (
        Timeline.of(id_events, ["id"], "line_no")
        .add(id_events, next=min_after(F.when(F.col("leaves"), F.col("line_no"))))
        .filter("NOT leaves")
        .selectExpr("line_no AS node", "next", "new_id AS value", "old_id", "new_id")
    )
    return resolve_chains(links, scratch).selectExpr(
        "node AS line_no", "old_id", "new_id", "value AS final_id", "hops"
    )


def find_stale_references(
    log: DataFrame, child: SourceTable, parent: SourceTable
) -> DataFrame:
    """Return the live ``child`` rows that reference a ``parent`` row whose id has since changed.

    The foreign key is the child column with the same name as the parent's key. ``written_id`` is its
    value in the row's last write, at ``line_no``, and ``current_id`` is that parent's current id. A
    reference is not stale if another parent reused the id before the write.
    """
    scratch = Scratch(log.sparkSession)
    changes = _parse_ids(
        _get_committed_changes(log, f"table {child.name}: ").filter(
            F.col(OPERATION_COLUMN).isin(*OPERATIONS)
        ),
        key=ROW.token_of(child.key),
        old_key=OLD_KEY.token_of(child.key),
        id=F.when(F.col(OPERATION_COLUMN) != DELETE, ROW.token_of(parent.key)),
    )
    # Deleted rows and the old keys of rekeyed rows no longer reference a parent.
    writes = changes.selectExpr(
        "line_no",
        "stack(2, key, id, if(old_key != key, old_key, null), null) AS (key, id)",
    )
    references = last_per_key(
        writes.filter("key IS NOT NULL"), ["key"], ["line_no"]
    ).filter("id IS NOT NULL")
    parent_key_changes = resolve_key_chains(log, parent).selectExpr(
        "line_no", "old_id AS id", "struct(line_no, final_id) AS move"
    )
    events = scratch.keep_if_large(
        references.unionByName(parent_key_changes, allowMissingColumns=True)
    )
    return (
        Timeline.of(events, ["id"], "line_no")
        .add(events, next=min_after(F.col("move")))
        .filter("key IS NOT NULL AND next.final_id != id")
        .selectExpr(
            f"key AS {child.key}",
            "line_no",
            "id AS written_id",
            "next.final_id AS current_id",
        )
    )


def _get_committed_changes(log: DataFrame, prefix: str) -> DataFrame:
    """Deduplicate and decode the committed change lines that start with ``prefix``."""
    matching_lines = log.filter(changelog.starts_with(prefix))
    committed = changelog.get_committed_transactions(log)
    return changelog.decode(
        skew_join(
            changelog.deduplicate_lines(matching_lines),
            committed,
            ["xid"],
            "left_semi",
            like=matching_lines,
        )
    )


def _parse_ids(changes: DataFrame, **tokens: Column) -> DataFrame:
    """Select ``line_no`` and each named value token parsed as a long."""
    id_columns = [
        cast_from_text(changelog.value_of(F.col(name)), LONG_TYPE).alias(name)
        for name in tokens
    ]
    return changes.withColumns(tokens).select("line_no", *id_columns)
