"""Input tables: archives of all data delivered to the lake, each stored as a Parquet table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CUSTOMER_SCHEMA = "cliente_id string, nome string, cidade string, modificado_em string"
_MOVEMENT_SCHEMA = "id string, data_movimento string, valor string, cliente_id string, modificado_em string"

SCHEMAS = {
    "statement_rows": (
        "account_id bigint, data string, valor double, identificador string, descricao string, "
        "arquivo_origem string, landed_at timestamp_ntz"
    ),
    "invoice_rows": (
        "account_id bigint, date date, title string, amount double, "
        "arquivo_origem string, landed_at timestamp_ntz"
    ),
    "export_files": (
        "file_path string, account_id bigint, feed string, landed_at timestamp_ntz, content string"
    ),
    "merchant_labels": "account_id bigint, merchant string, category string, labeled_at timestamp_ntz",
    "customer_snapshots": f"{_CUSTOMER_SCHEMA}, taken_at timestamp_ntz",
    "movement_snapshots": f"{_MOVEMENT_SCHEMA}, taken_at timestamp_ntz",
    "customer_changes": f"seq bigint, {_CUSTOMER_SCHEMA}, operacao string, landed_at timestamp_ntz",
    "movement_changes": f"seq bigint, {_MOVEMENT_SCHEMA}, operacao string, landed_at timestamp_ntz",
    "change_docs": "doc_path string, source_table string, body string",
    "change_log": "line_no bigint, lsn string, xid bigint, data string, polled_at timestamp_ntz",
    "api_pages": "page_path string, endpoint string, fetched_at timestamp_ntz, body string",
}


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path to an input table's Parquet file or folder."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    type_overrides: StructType | None = None,
) -> DataFrame:
    """Read an input table with its declared schema, or infer the schema if none is declared.

    Declared columns that also appear in ``type_overrides`` are read with the overriding type.
    """
    if table_name not in SCHEMAS:
        return spark.read.parquet(input_path(data_dir, table_name))
    schema = SCHEMAS[table_name]
    if type_overrides:
        schema = StructType(
            [
                type_overrides[f.name] if f.name in type_overrides.names else f
                for f in StructType.fromDDL(schema)
            ]
        )
    return spark.read.schema(schema).parquet(input_path(data_dir, table_name))
