"""A merge-on-read Parquet table with atomic batch commits.

Plain Parquet has no MERGE, and the cost of rewriting a table for every batch grows with its size.
Instead, each write stores only the changed rows in a new folder (a part), and is committed once a new
state file lists that folder. Reads use a single anti-join to exclude rows superseded by a later write
to the same key. A table has at most ``MAX_PARTS`` active parts, regardless of the length of its history.

Every write has a label, and repeating the last write is a no-op, so retrying a batch after a crash
is idempotent. A table supports one writer at a time and any number of readers.
"""

import json
import logging
from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from tallylake.functions.values import quoted, sql_string_literal
from tallylake.operators.incremental import bloom_prefilter
from tallylake.operators.skew import join_on, skew_join
from tallylake.storage.folders import Folder

log = logging.getLogger(__name__)

DELETED = "_deleted"
MAX_PARTS = 16

_REPLACES = "_replaces"
_VERSION = "_version"


class _Part(NamedTuple):
    """An active data folder and the label of the write that created it. Compacted parts have no label."""

    folder: str
    label: str | None


class KeyedTable:
    """A table called ``name``, stored at ``path``. Upserts and deletes require a ``key``."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
    ):
        self.spark = spark
        self.name = name
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self._states = Folder(spark, f"{path}/_state")
        self._version = 0
        self._state = {"key": self.key, "parts": []}

    @classmethod
    def found_at(cls, spark: SparkSession, name: str, path: str) -> "KeyedTable | None":
        """Load the table at ``path`` with its stored schema and key, or return None if it does not exist."""
        table = cls(spark, name, path, StructType())
        if not table.exists():
            return None
        table.schema, table.key = (
            StructType.fromJson(table._state["schema"]),
            table._state["key"],
        )
        return table

    def exists(self) -> bool:
        """Check whether the table has any committed writes."""
        return bool(self._parts())

    def last_label(self) -> str | None:
        """Return the label of the latest write."""
        return next((part.label for part in reversed(self._parts())), None)

    def read(
        self,
        *,
        near: DataFrame | None = None,
        without: str | None = None,
        deleted: bool = False,
    ) -> DataFrame:
        """Read the current rows. The result is empty if the table has never been written.

        Args:
            near: values to prefilter by, matched on this DataFrame's columns. A Bloom filter drops most
                non-matching rows during the scan; the caller's join must drop the false positives.
            without: label of the in-progress batch, whose own write is excluded.
            deleted: whether to include the last known rows of deleted keys, flagged in ``DELETED``.
        """
        df = self._unreplaced(
            [part for part in self._parts() if not without or part.label != without],
            near,
        )
        columns = [quoted(name) for name in self.schema.names]
        return (
            df.select(*columns, DELETED)
            if deleted
            else df.filter(f"NOT {DELETED}").select(columns)
        )

    def written(self, label: str) -> DataFrame:
        """Return the rows written by the in-progress batch. If the table has a key, deletes are flagged in ``DELETED``."""
        (part,) = [part for part in self._parts() if part.label == label]
        df = self._scan([part]).drop(_REPLACES, _VERSION)
        return df if self.key else df.drop(DELETED)

    def files(self) -> DataFrame:
        """Return all rows in the active parts, including superseded and deleted rows."""
        return self._scan(self._parts())

    def overwrite(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self._commit(
            self._flagged(df, replaces=False), label or uuid4().hex, whole=True
        )

    def append(self, df: DataFrame, label: str) -> None:
        """Append ``df`` to the table."""
        self._commit(self._flagged(df, replaces=False), label)

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert ``df``, which must have one row per key. Rows flagged ``DELETED`` delete their key."""
        self._commit(self._flagged(df, replaces=True), label)

    def replace(self, keys_df: DataFrame, df: DataFrame, label: str) -> None:
        """Delete all rows for the distinct keys in ``keys_df`` and insert ``df``, with any number of rows per key."""
        tombstones_df = keys_df.select(*self.key, F.lit(True).alias(DELETED))
        self._commit(
            self._flagged(tombstones_df, replaces=True).union(
                self._flagged(df, replaces=False)
            ),
            label,
        )

    def create_view(self, view_name: str, external_table: str) -> None:
        """Create or replace a catalog view over the rows committed so far.

        The view reads from ``external_table``, which has one partition per part.
        """

        def build_subquery(parts: list[_Part]) -> str:
            return f"(SELECT * FROM {external_table} WHERE _part IN ({', '.join(sql_string_literal(p.folder) for p in parts)}))"

        parts = self._parts()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {external_table} ({self._stored_schema().toDDL()}, _part string) "
            f"USING parquet PARTITIONED BY (_part) LOCATION {sql_string_literal(self.path)}"
        )
        partition_specs = [
            f"PARTITION (_part = '{p.folder}') LOCATION {sql_string_literal(self._path_of(p))}"
            for p in parts
        ]
        self.spark.sql(
            f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )

        from_clause = f"{build_subquery(parts)} AS stored"
        if delta_parts := self._patches(parts):
            key_conditions = [
                f"later.{quoted(name)} = stored.{quoted(name)}" for name in self.key
            ]
            join_condition = " AND ".join(
                [
                    *key_conditions,
                    f"later.{_REPLACES}",
                    f"later.{_VERSION} > stored.{_VERSION}",
                ]
            )
            from_clause += f" LEFT ANTI JOIN {build_subquery(delta_parts)} AS later ON {join_condition}"
        columns = ", ".join(map(quoted, self.schema.names))
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS SELECT {columns} FROM {from_clause} WHERE NOT {DELETED}"
        )

    def _parts(self) -> list[_Part]:
        """Return the parts listed in the latest state file, oldest first."""
        version = self._states.last_number(known=self._version)
        if version > self._version:
            self._state, self._version = (
                json.loads(self._states.text_of(str(version))),
                version,
            )
        return [_Part(*part) for part in self._state["parts"]]

    def _patches(self, parts: list[_Part]) -> list[_Part]:
        """Return the delta parts, which can supersede rows in earlier parts."""
        return parts[1:] if self.key else []

    def _path_of(self, part: _Part) -> str:
        return f"{self.path}/{part.folder}"

    def _stored_schema(self) -> StructType:
        schema_with_flags = (
            StructType(list(self.schema))
            .add(DELETED, BooleanType())
            .add(_REPLACES, BooleanType())
        )
        return schema_with_flags.add(_VERSION, LongType()).toNullable()

    def _scan(self, parts: list[_Part]) -> DataFrame:
        if not parts:
            # limit(0) lets the optimizer eliminate joins against a table that has no files yet.
            return self.spark.range(0).to(self._stored_schema()).limit(0)
        return self.spark.read.schema(self._stored_schema()).parquet(
            *map(self._path_of, parts)
        )

    def _unreplaced(
        self, parts: list[_Part], near: DataFrame | None = None
    ) -> DataFrame:
        df = (
            self._scan(parts)
            if near is None
            else bloom_prefilter(self._scan(parts), near)
        )
        if not self._patches(parts):
            return df
        replacements_df = (
            self._scan(self._patches(parts))
            .filter(_REPLACES)
            .select(*self.key, F.col(_VERSION).alias("_later"))
        )
        is_superseded = f"_later > {_VERSION}"
        if near is None:
            return skew_join(
                df, replacements_df, self.key, "left_anti", where=is_superseded
            )
        keys_df = near if set(near.columns) <= set(self.key) else df.select(self.key)
        return join_on(
            df,
            bloom_prefilter(replacements_df, keys_df),
            self.key,
            "left_anti",
            where=is_superseded,
        )

    def _flagged(self, df: DataFrame, replaces: bool) -> DataFrame:
        """Cast ``df`` to the table schema and add the delete and replace flags. Missing columns are set to null."""
        if replaces and not self.key:
            raise ValueError(f"{self.name} has no key to replace rows by")
        input_columns = {name: quoted(name) for name in df.columns}
        cast_exprs = [
            f"CAST({input_columns.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in self.schema
        ]
        deleted = f"{input_columns.get(DELETED, 'NULL')} <=> true AS {DELETED}"
        return df.selectExpr(*cast_exprs, deleted, f"{replaces} AS {_REPLACES}")

    def _commit(self, df: DataFrame, label: str, whole: bool = False) -> None:
        parts, version = self._parts(), self._version + 1
        if any(part.label == label for part in parts):
            log.info("%s already has %s", self.name, label)
            return
        if set(self._state["key"]) != set(self.key):
            raise ValueError(
                f"{self.name} is keyed by {self._state['key']}, not by {self.key}"
            )
        retained_parts = [] if whole else self._with_room(parts)
        new_part = self._write(df.withColumn(_VERSION, F.expr(f"{version}L")), label)
        state = {
            "schema": self.schema.jsonValue(),
            "key": self.key,
            "parts": [*retained_parts, new_part],
        }
        self._states.mark(str(version), json.dumps(state))
        log.info("wrote version %d of %s (%s)", version, self.name, label)

    def _write(self, df: DataFrame, label: str | None) -> _Part:
        part = _Part(uuid4().hex, label)
        df.write.parquet(self._path_of(part))
        return part

    def _with_room(self, parts: list[_Part]) -> list[_Part]:
        """Compact the newest parts on reaching ``MAX_PARTS``, skipping leading parts larger than all later ones combined."""
        if len(parts) < MAX_PARTS:
            return parts
        sizes = [Folder(self.spark, self._path_of(part)).size() for part in parts]
        compact_from = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
            len(parts) - 2,
        )
        return [
            *parts[:compact_from],
            self._write(
                self._unreplaced(parts[compact_from:]).hint("rebalance"), label=None
            ),
        ]
