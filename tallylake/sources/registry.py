"""Registry of source database tables and the schema files that define their column types."""

import json
from dataclasses import dataclass
from importlib.resources import files
from pathlib import Path

from pyspark.sql.types import StructType

from tallylake.operators.merge import OPERATION_COLUMN


@dataclass(frozen=True)
class SourceTable:
    """A table in a source ``database``, identified by ``name`` ('schema.table').

    ``time_column`` holds each row's last-modified timestamp. ``schema_dir`` contains the schema files as
    ``<layer>/<lake name>.json`` and defaults to the schemas bundled with the library.
    """

    database: str
    name: str
    key: str
    time_column: str = "modificado_em"
    schema_dir: str | None = None

    @property
    def lake_name(self) -> str:
        """The table's name in the lake, formatted as ``<database>_<schema>_<table>``."""
        return "_".join([self.database, *self.name.split(".")])

    def schema(self, layer: str = "bronze") -> StructType:
        """Load the table's registered schema for the given layer."""
        registry_dir = (
            Path(self.schema_dir) if self.schema_dir else files(__package__) / "schemas"
        )
        schema_file = registry_dir / layer / f"{self.lake_name}.json"
        if not schema_file.is_file():
            raise LookupError(
                f"{self.name} of {self.database} is not registered: there is no {schema_file}"
            )
        schema = StructType.fromJson(
            json.loads(schema_file.read_text(encoding="utf-8"))
        )
        if self.key not in schema.names:
            raise LookupError(
                f"the key {self.key} is not among the columns of {self.name}: {schema.names}"
            )
        return schema

    def row_schema(self) -> StructType:
        """Return the schema of stored rows: the bronze schema without the CDC operation column."""
        return StructType(
            [field for field in self.schema() if field.name != OPERATION_COLUMN]
        )


CUSTOMERS = SourceTable("core", "financeiro.clientes", key="cliente_id")
MOVEMENTS = SourceTable("core", "financeiro.movimentos_financeiros", key="id")
# The same tables in a second database, which delivers its raw replication log rather than change files.
BRANCH_CUSTOMERS = SourceTable("branch", "financeiro.clientes", key="cliente_id")
BRANCH_MOVEMENTS = SourceTable("branch", "financeiro.movimentos_financeiros", key="id")
# Tables with no change feed, which are fully reloaded on every run.
SALES_TABLES = (
    SourceTable("core", "customer", key="c_custkey"),
    SourceTable("core", "orders", key="o_orderkey"),
    SourceTable("core", "lineitem", key="l_orderkey"),
)
