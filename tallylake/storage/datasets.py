"""All-string datasets, one per source table, with columns derived from the field names in the rows."""

from collections.abc import Iterable, Sequence
from functools import partial
from itertools import batched
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.functions.values import quoted
from tallylake.session import MAX_CONCURRENT_JOBS, run_concurrently
from tallylake.storage.folders import Folder, ManagedFolder
from tallylake.storage.scratch import Scratch

SOURCE_NAME = "source_name"
# The field names present in a row, and the values of fields whose columns had to be renamed.
NAME_COLUMNS = "members array<string>, renamed map<string,string>"

_TABLE_DIGEST_COLUMN = "table_digest"


def write_by_table(
    df: DataFrame, root: str, batch_name: str, reserved_names: Iterable[str] = ()
) -> list[DataFrame]:
    """Write variable-schema rows to ``<root>/<source table>/<batch_name>`` and read back one DataFrame per schema.

    Each row has a ``source_table``, ``names`` and ``values`` arrays (the last value is used for a duplicate
    name), and any metadata columns, which are preserved. Data columns are renamed to avoid
    ``reserved_names``. Tables with the same schema are written in one job and read back in one scan.
    No folder is created for a table without rows.

    Each dataset is published atomically and existing datasets are left unchanged, so a stream can
    keep reading the folders while an interrupted batch is retried.
    """
    spark = df.sparkSession
    metadata_columns = [name for name in df.columns if name not in ("names", "values")]
    used_names = [
        *metadata_columns,
        *reserved_names,
        *StructType.fromDDL(NAME_COLUMNS).names,
        _TABLE_DIGEST_COLUMN,
    ]
    reversed_fields_df = df.withColumns(
        {
            "names": F.reverse("names"),
            "values": F.reverse("values"),
            _TABLE_DIGEST_COLUMN: F.expr("'t' || sha2(source_table, 256)"),
        }
    )

    def write_schema_group(field_names: list[str], tables: list[Row]) -> DataFrame:
        group_df = staged_df.filter(
            F.col(_TABLE_DIGEST_COLUMN).isin([digest for _, digest in tables])
        )
        output_df = group_df.select(
            _TABLE_DIGEST_COLUMN,
            *metadata_columns,
            *_build_data_columns(_resolve_name_collisions(field_names, used_names)),
        )
        staging_dir = ManagedFolder(spark, f"{root}/_{uuid4().hex}")
        output_df.write.parquet(staging_dir.path, partitionBy=_TABLE_DIGEST_COLUMN)
        table_dirs = {
            digest: Folder(spark, root) / encode_folder_name(table)
            for table, digest in tables
        }
        for digest, table_dir in table_dirs.items():
            if not table_dir.has(batch_name):
                table_dir.create()
                (staging_dir / f"{_TABLE_DIGEST_COLUMN}={digest}").move_to(
                    table_dir / batch_name
                )
        staging_dir.remove()
        paths = [f"{table_dir.path}/{batch_name}" for table_dir in table_dirs.values()]
        return spark.read.schema(output_df.drop(_TABLE_DIGEST_COLUMN).schema).parquet(
            *paths
        )

    with Scratch(spark) as scratch:
        staged_df = scratch.keep(reversed_fields_df, partition_by=_TABLE_DIGEST_COLUMN)
        schema_groups_df = (
            staged_df.select(
                F.struct("source_table", _TABLE_DIGEST_COLUMN).alias("table"),
                F.explode_outer("names").alias("name"),
            )
            .groupBy("table")
            .agg(F.sort_array(F.collect_set("name")).alias("names"))
            .groupBy("names")
            .agg(F.collect_list("table"))
        )
        written_dfs = []
        for groups in batched(schema_groups_df.toLocalIterator(), MAX_CONCURRENT_JOBS):
            written_dfs += run_concurrently(
                spark, *[partial(write_schema_group, *group) for group in groups]
            )
    return written_dfs


def get_column_mapping(schema: StructType) -> dict[str, str]:
    """Map each source field name to its column name in the dataset."""
    return {
        f.metadata[SOURCE_NAME]: f.name for f in schema if SOURCE_NAME in f.metadata
    }


def member(name: str, columns: Sequence[str]) -> Column:
    """Look up the field ``name`` case-sensitively in files read with ``columns`` and ``NAME_COLUMNS``.

    Spark resolves columns case-insensitively, so reading the column directly could return another field's values.
    """
    column_value = F.col(quoted(name)) if name in columns else F.lit(None)
    is_absent = ~F.array_contains("members", name)
    return (
        F.when(is_absent, None)
        .when(F.map_contains_key("renamed", name), F.col("renamed")[name])
        .otherwise(column_value)
    )


def encode_folder_name(table: str) -> str:
    """Encode any table name as a single, non-hidden folder name."""
    encoded_name = quote(table, safe="")
    return encoded_name if encoded_name[:1].isalnum() else f"@{encoded_name}"


def _build_data_columns(column_mapping: dict[str, str]) -> list[Column]:
    """Build ``NAME_COLUMNS`` and one column per field, using the first occurrence of each name in the arrays."""
    values = {
        name: F.get("values", (F.array_position("names", name) - 1).cast("int"))
        for name in column_mapping
    }
    renamed_entries = [
        item
        for name in values
        if column_mapping[name] != name
        for item in (F.lit(name), values[name])
    ]
    return [
        F.array_distinct(F.reverse("names")).alias("members"),
        F.create_map(*renamed_entries).cast("map<string,string>").alias("renamed"),
        *[
            value.alias(column_mapping[name], metadata={SOURCE_NAME: name})
            for name, value in values.items()
        ],
    ]


def _resolve_name_collisions(
    field_names: Iterable[str], reserved_names: Iterable[str]
) -> dict[str, str]:
    """Map field names to unique column names, appending underscores to avoid case-insensitive collisions in Spark."""
    used_names = {"", *(name.lower() for name in reserved_names)}
    column_mapping = {}
    for name in sorted(field_names, key=lambda name: (name != name.lower(), name)):
        column_mapping[name] = name
        while column_mapping[name].lower() in used_names:
            column_mapping[name] += "_"
        used_names.add(column_mapping[name].lower())
    return column_mapping
