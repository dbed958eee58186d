"""Data lake rooted at a folder, with each layer registered as a Spark catalog database."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallylake.functions.values import quoted, sql_string_literal
from tallylake.operators.sizes import is_small, spread
from tallylake.storage.folders import Folder, ManagedFolder
from tallylake.storage.keyed_table import KeyedTable
from tallylake.storage.scratch import register_cleanup, get_checkpoint_dir

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lake:
    """Tables named '<layer>.<table>', stored as Parquet in ``<root>/<layer>/<table>``.

    ``prefix`` is prepended to each layer's database name so that several lakes can share a catalog.
    """

    spark: SparkSession
    root: str
    prefix: str = ""

    @classmethod
    def at(cls, spark: SparkSession, root: str, prefix: str = "") -> "Lake":
        """Return the lake at ``root``, which may be relative to the working directory."""
        return cls(spark, Folder(spark, root).url(), prefix)

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Lake":
        """Create an empty, isolated lake in the shared checkpoint directory. It is removed when the run ends."""
        name = f"lake_{uuid4().hex[:12]}"
        folder = ManagedFolder(spark, f"{get_checkpoint_dir(spark)}/{name}")

        def drop_lake() -> None:
            for database in spark.catalog.listDatabases(f"{name}_*"):
                spark.sql(f"DROP DATABASE {quoted(database.name)} CASCADE")
            folder.remove()

        register_cleanup(drop_lake)
        return cls(spark, folder.url(), f"{name}_")

    def folder(self, *parts: str) -> str:
        """Return the path of a folder under the lake root."""
        return "/".join([self.root.rstrip("/"), *parts])

    def path(self, name: str) -> str:
        """Return a table's storage path."""
        return self.folder(*name.split(".", 1))

    def catalog_name(self, name: str) -> str:
        """Return a table's quoted, database-qualified name for use in SQL."""
        layer, table = name.split(".", 1)
        return f"{quoted(self.prefix + layer)}.{quoted(table)}"

    def read(self, name: str) -> DataFrame:
        """Read the current state of a table, refreshing any file listing cached by this session.

        A table written by another application and not registered in this catalog is read
        directly from its path.
        """
        if keyed_table := KeyedTable.found_at(self.spark, name, self.path(name)):
            return keyed_table.read()
        table = self.catalog_name(name)
        if self.spark.catalog.tableExists(table):
            self.spark.catalog.refreshTable(table)
            return self.spark.table(table)
        if Folder(self.spark, self.path(name)).has("_SUCCESS"):
            return self.spark.read.parquet(self.path(name))
        raise LookupError(f"the lake at {self.root} has no table {name}")

    def overwrite(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table, including all its partitions, and return the written data."""
        self._create_layer(name)
        output_df = df
        if partition_by:
            # Both branches limit the files per partition. Rebalancing also splits large partitions across tasks.
            output_df = (
                spread(df, partition_by)
                if is_small(df)
                else df.hint("rebalance", partition_by)
            )
        writer = output_df.write.options(
            path=self.path(name), partitionOverwriteMode="static"
        )
        writer.saveAsTable(
            self.catalog_name(name), "parquet", "overwrite", partition_by
        )
        log.info("wrote %s", name)
        return self.spark.table(self.catalog_name(name)).select(
            [quoted(column) for column in df.columns]
        )

    def quarantine(
        self, table: str, rejected_df: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Write ``rejected_df`` to ``quarantine.<table>`` and return the written rows.

        With a batch ``label``, the rows are appended idempotently. Without one, they overwrite the table.
        """
        # Rejects are rare, so without a shuffle every task of a large input would write a tiny file.
        output_df = (
            rejected_df if is_small(rejected_df) else rejected_df.hint("rebalance")
        )
        name = f"quarantine.{table}"
        if label:
            quarantine_table = self.keyed(name, rejected_df.schema)
            quarantine_table.append(output_df, label)
            written_df = quarantine_table.written(label)
        else:
            written_df = self.overwrite(name, output_df)
        if log.isEnabledFor(logging.INFO):
            log.info("%d rows went to %s", written_df.count(), name)
        return written_df

    def report(self, name: str, metrics_df: DataFrame) -> None:
        """Save and log a single row of run metrics."""
        log.info("%s: %s", name, self.overwrite(name, metrics_df).first().asDict())

    def attach(self, name: str, path: str, schema: str) -> None:
        """Register existing Parquet files as an external table without copying them."""
        self._create_layer(name)
        location = Folder(self.spark, path).url()
        self.spark.catalog.createTable(
            self.catalog_name(name), location, "parquet", StructType.fromDDL(schema)
        )

    def keyed(
        self, name: str, schema: StructType | str, key: Sequence[str] = ()
    ) -> KeyedTable:
        """Return a keyed table, which is updated incrementally rather than overwritten."""
        return KeyedTable(self.spark, name, self.path(name), schema, key)

    def publish(self, table: KeyedTable) -> KeyedTable:
        """Register a keyed table in the catalog as a view of its currently committed data."""
        if table.exists():
            self._create_layer(table.name)
            # Each schema version gets its own backing table so that new columns are picked up.
            schema_hash = sha256(table.schema.simpleString().encode()).hexdigest()[:8]
            table.create_view(
                self.catalog_name(table.name),
                self.catalog_name(f"{table.name}_files_{schema_hash}"),
            )
        return table

    def _create_layer(self, name: str) -> None:
        layer = name.split(".", 1)[0]
        location = sql_string_literal(self.folder(layer))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.prefix + layer)} LOCATION {location}"
        )
