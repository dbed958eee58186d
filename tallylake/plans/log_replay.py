"""Replay decoded change log records to compute final row state without iterating over them.

A change sets every column except those the log marks as unchanged, so a key's final row is an
aggregate: the last value written to each column. Only when a line also changes the key must an
unchanged value be looked up under the old key, possibly through a chain of key changes.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.functions.values import quoted, cast_from_text, cast_to_text
from tallylake.operators.conform import conform
from tallylake.operators.graph import resolve_chains
from tallylake.operators.merge import DELETE, OPERATION_COLUMN, OPERATIONS
from tallylake.operators.skew import skew_join, force_shuffle_join
from tallylake.operators.timeline import Timeline, max_before
from tallylake.sources.changelog import OLD_KEY, ROW, is_unchanged, value_of
from tallylake.storage.keyed_table import DELETED
from tallylake.storage.scratch import Scratch

# Column holding the number of the last log line that modified a row.
LAST_LINE_COLUMN = "last_line_no"

# Sentinel line number for snapshot rows that no log line has modified.
_MIN_LINE_NO = -(2**63)


class LogReplay:
    """Applies log changes to a table with the given ``schema`` and primary ``key`` column."""

    def __init__(self, schema: StructType, key: str):
        self.schema = schema
        self.key = schema[key]
        self.values = [field for field in schema if field.name != key]

    @property
    def change_schema(self) -> str:
        """DDL schema of the columns added by ``changes``."""
        key_type = self.key.dataType.simpleString()
        return f"key {key_type}, old_key {key_type}, deletes boolean, row array<struct<value: string, unchanged: boolean>>"

    def changes(
        self,
        df: DataFrame,
        operation: Column,
        get_field: Callable[[str], Column],
        old_key: Column,
    ) -> DataFrame:
        """Filter ``df`` to inserts, updates and deletes, and add the ``change_schema`` columns.

        ``get_field`` maps a column name to its (value, unchanged) struct, and ``old_key`` is a string
        column. In the result, ``key`` is null if it cannot be parsed, and ``old_key`` is null unless it
        differs from ``key``. ``row`` has one element per non-key column.
        """
        raw_columns = {
            "key": get_field(self.key.name)["value"],
            "old_key": old_key,
            "deletes": operation == DELETE,
            "row": F.array([get_field(column.name) for column in self.values]),
        }
        return (
            df.filter(operation.isin(*OPERATIONS))
            .withColumns(raw_columns)
            .withColumns(
                {
                    name: cast_from_text(name, self.key.dataType)
                    for name in ("key", "old_key")
                }
            )
            .withColumn("old_key", F.expr("if(old_key != key, old_key, null)"))
        )

    def logged_changes(self, decoded_lines: DataFrame) -> DataFrame:
        """Convert decoded log lines to the format returned by ``changes``."""

        def get_field(name: str) -> Column:
            token = F.col(f"_token_{self.schema.names.index(name)}")
            return F.struct(
                value_of(token).alias("value"), is_unchanged(token).alias("unchanged")
            )

        # Project the tokens as columns so each lookup runs once, however often it is referenced.
        tokens = {
            f"_token_{index}": ROW.token_of(name)
            for index, name in enumerate(self.schema.names)
        }
        with_tokens = decoded_lines.withColumns(
            {**tokens, "_old_token": OLD_KEY.token_of(self.key.name)}
        )
        return self.changes(
            with_tokens,
            F.col(OPERATION_COLUMN),
            get_field,
            value_of(F.col("_old_token")),
        )

    def final_rows(
        self, changes: DataFrame, stored_rows: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Return the final row for each key after applying ``changes`` to its stored row, if any.

        Keys that no longer have a row are flagged ``DELETED``.
        """
        writes = self._writes(changes).unionByName(self._stored_writes(stored_rows))
        inheriting_changes = changes.filter(inherits_from_old_key())
        if not inheriting_changes.isEmpty():
            writes = writes.unionByName(
                self._inherited_writes(writes, inheriting_changes, scratch),
                allowMissingColumns=True,
            )

        def get_latest_value(index: int) -> Column:
            cell = F.get("cells", index)
            return F.max_by(cell["value"], F.when(~cell["inherited"], F.col("line_no")))

        latest_rows = writes.groupBy(F.col("key").alias(self.key.name)).agg(
            *[
                get_latest_value(index).alias(field.name)
                for index, field in enumerate(self.values)
            ],
            F.max("line_no").alias(LAST_LINE_COLUMN),
            F.max_by("deletes", "line_no").alias(DELETED),
        )
        return conform(latest_rows, self.schema)

    def _writes(self, changes: DataFrame) -> DataFrame:
        """Return (key, line_no, deletes, cells) for each change, plus a tombstone for any old key.

        A cell is (value, inherited), or null if the column keeps its current value. A delete sets all
        of the row's columns to null.
        """
        cleared_cells = F.expr(
            "transform(row, field -> struct(string(null) AS value, false AS inherited))"
        )
        cells = F.expr(
            "transform(row, field -> if(field.unchanged AND old_key IS NULL, null, "
            "struct(field.value AS value, field.unchanged AS inherited)))"
        )
        write = F.struct(
            "key",
            "deletes",
            F.when(F.col("deletes"), cleared_cells).otherwise(cells).alias("cells"),
        )
        tombstone = F.struct(
            F.col("old_key").alias("key"),
            F.lit(True).alias("deletes"),
            cleared_cells.alias("cells"),
        )
        return changes.select("line_no", F.inline(F.array(write, tombstone))).filter(
            "key IS NOT NULL"
        )

    def _stored_writes(self, stored_rows: DataFrame) -> DataFrame:
        cells = [
            _make_cell(cast_to_text(F.col(quoted(field.name)), field.dataType))
            for field in self.values
        ]
        return stored_rows.select(
            F.col(quoted(self.key.name)).alias("key"),
            F.coalesce(LAST_LINE_COLUMN, F.lit(_MIN_LINE_NO)).alias("line_no"),
            F.col(DELETED).alias("deletes"),
            F.array(cells).alias("cells"),
        )

    def _inherited_writes(
        self, writes: DataFrame, inheriting_changes: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Return one write per cell inherited from an old key, with its value resolved."""
        indices = range(len(self.values))
        old_keys = inheriting_changes.select(F.col("old_key").alias("key")).distinct()
        old_key_writes = scratch.keep_if_large(
            skew_join(writes, old_keys, ["key"], "left_semi")
        )
        last_cells = {
            f"last_{index}": max_before(_with_line_no(F.get("cells", index)))
            for index in indices
        }
        previous_states = (
            Timeline.of(old_key_writes, ["key"], "line_no")
            .add(old_key_writes, **last_cells)
            .select(
                F.col("key").alias("old_key"),
                "line_no",
                F.array(*last_cells).alias("last"),
            )
        )
        # If the source cell was also inherited, link to the line that inherited it.
        links = (
            inheriting_changes.join(
                force_shuffle_join(previous_states), ["old_key", "line_no"]
            )
            .select(
                "key", "line_no", "row", F.posexplode("last").alias("place", "source")
            )
            .filter("get(row, place).unchanged")
            .selectExpr(
                "struct(line_no, place) AS node",
                "if(source.cell.inherited, struct(source.line_no, place), null) AS next",
                "source.cell.value",
                "key",
            )
        )
        cells = F.array(
            [
                F.when(F.col("node.place") == index, _make_cell(F.col("value")))
                for index in indices
            ]
        )
        resolved = resolve_chains(links, scratch)
        return resolved.select(
            "key", "node.line_no", F.lit(False).alias("deletes"), cells.alias("cells")
        )


def inherits_from_old_key() -> Column:
    """Return whether a change inherits an unchanged value from its old key."""
    return F.expr(
        "old_key IS NOT NULL AND NOT deletes AND array_contains(row.unchanged, true)"
    )


def get_affected_keys(changes: DataFrame) -> DataFrame:
    """Return (key, line_no) for each non-null key and old key in ``changes``."""
    return changes.select(
        F.explode(F.array("key", "old_key")).alias("key"), "line_no"
    ).filter("key IS NOT NULL")


def _make_cell(value: Column) -> Column:
    return F.struct(value.alias("value"), F.lit(False).alias("inherited"))


def _with_line_no(cell: Column) -> Column:
    return F.when(F.isnotnull(cell), F.struct("line_no", cell.alias("cell")))
