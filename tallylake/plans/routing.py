"""Route CDC output, either a multi-table log or individual JSON files, into per-table change files."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.functions.json_text import parse_json_object
from tallylake.functions.money import total
from tallylake.functions.values import TIMESTAMP_TYPE, parse_strict, quoted
from tallylake.operators.merge import DELETE, INSERT, OPERATION_COLUMN
from tallylake.session import run_concurrently
from tallylake.sources import changelog
from tallylake.sources.changelog import OLD_KEY, ROW, ChangeFields
from tallylake.storage.datasets import (
    get_column_mapping,
    encode_folder_name,
    write_by_table,
)
from tallylake.storage.lake import Lake

# Metadata columns of change files, by source type. Each source type has its own ordering, and
# positions are never compared across types.
SEQUENCE_COLUMNS = "seq bigint, landed_at timestamp_ntz"
DOCUMENT_COLUMNS = "captured_at timestamp_ntz, doc_path string"
ROUTED_COLUMNS = (
    "line_no bigint, xid bigint, line_operation string, unchanged array<string>, "
    "old_fields array<struct<name: string, value: string>>"
)

_CAPTURE_FILENAME_PATTERN = (
    r"\A" + "-".join(["([0-9]{2})"] * 6) + r"-([0-9]{6})\.json\z"
)


def get_change_root(lake: Lake, database: str) -> str:
    """Return a source database's CDC root folder, which has one subfolder of change files per table."""
    return lake.folder("raw", database, "cdc")


def get_table_folder(lake: Lake, database: str, table: str) -> str:
    """Return the landing folder for a table's change files."""
    return f"{get_change_root(lake, database)}/{encode_folder_name(table)}"


def get_metadata_columns() -> list[str]:
    """Return the column names reserved for metadata in change files."""
    return [
        "source_table",
        *StructType.fromDDL(
            f"{SEQUENCE_COLUMNS}, {DOCUMENT_COLUMNS}, {ROUTED_COLUMNS}"
        ).names,
    ]


def quarantine_malformed(
    lake: Lake, source_name: str, log: DataFrame, label: str
) -> None:
    """Append malformed change lines to the quarantine for a database or table, once per ``label``."""
    lake.quarantine(
        f"{source_name}_change_log", changelog.get_malformed_lines(log), label
    )


def route(lake: Lake, database: str, lines: DataFrame, label: str) -> list[DataFrame]:
    """Write deduplicated log ``lines`` as one string-typed change dataset per source table, once per ``label``.

    A key change is split into a DELETE of the old key and an INSERT of the new one. The split is
    lossless: the INSERT (but not the DELETE) retains ``line_operation`` and ``old_fields``, and
    ``unchanged`` lists the columns whose values the log omitted.
    """

    def map_fields(fields: ChangeFields, extract: Callable[[Column], Column]) -> Column:
        return F.coalesce(F.transform(fields.places(), extract), F.array())

    def get_old_field(position: Column) -> Column:
        return F.struct(
            OLD_KEY.name(position).alias("name"),
            changelog.value_of(OLD_KEY.token(position)).alias("value"),
        )

    def is_unchanged(name: Column) -> Column:
        position_from_end = F.array_position(F.reverse("names"), name).cast("int")
        return changelog.is_unchanged(
            F.get("tokens", F.size("tokens") - position_from_end)
        )

    routed_fields = ChangeFields("fields")
    is_old_key_delete = F.col("vacates")
    has_old_key = F.size(OLD_KEY.column) > 0
    operation = (
        F.when(is_old_key_delete, DELETE)
        .when(has_old_key, INSERT)
        .otherwise(F.col(OPERATION_COLUMN))
    )
    unchanged_columns = F.when(
        F.exists("tokens", changelog.is_unchanged),
        F.filter(F.array_distinct("names"), is_unchanged),
    )
    changes = (
        changelog.decode(lines)
        .withColumn(
            "vacates",
            F.explode(
                F.when(has_old_key, F.lit([True, False])).otherwise(F.lit([False]))
            ),
        )
        .withColumn(
            routed_fields.column,
            F.when(is_old_key_delete, F.col(OLD_KEY.column)).otherwise(
                F.col(ROW.column)
            ),
        )
        .withColumns(
            {
                "names": map_fields(routed_fields, routed_fields.name),
                "tokens": map_fields(routed_fields, routed_fields.token),
            }
        )
        .select(
            "source_table",
            "line_no",
            "xid",
            F.when(~is_old_key_delete, F.col(OPERATION_COLUMN)).alias("line_operation"),
            F.coalesce(unchanged_columns, F.array()).alias("unchanged"),
            F.when(~is_old_key_delete, map_fields(OLD_KEY, get_old_field)).alias(
                "old_fields"
            ),
            F.array_append("names", OPERATION_COLUMN).alias("names"),
            F.array_append(F.transform("tokens", changelog.value_of), operation).alias(
                "values"
            ),
        )
    )
    datasets, _ = run_concurrently(
        lake.spark,
        lambda: write_by_table(
            changes, get_change_root(lake, database), label, get_metadata_columns()
        ),
        lambda: quarantine_malformed(lake, database, lines, label),
    )
    return datasets


def parse_capture_time(path: Column | str) -> Column:
    """Parse the timestamp from a file name of the form yy-MM-dd-HH-mm-ss-SSSSSS.json, or return null."""
    filename = F.substring_index(path, "/", -1)
    timestamp_text = F.regexp_replace(
        filename, _CAPTURE_FILENAME_PATTERN, "20$1-$2-$3 $4:$5:$6.$7"
    )
    return F.when(
        filename.rlike(_CAPTURE_FILENAME_PATTERN),
        parse_strict(timestamp_text, TIMESTAMP_TYPE),
    )


def merge_documents(
    lake: Lake, database: str, documents: DataFrame, label: str
) -> list[DataFrame]:
    """Write JSON changes (doc_path, source_table, body) as one string-typed dataset per source table.

    Files that are not a single complete JSON object are quarantined with their path. The change order
    is given by ``captured_at``, the timestamp in the file name.
    """
    is_json_object = F.isnotnull(parse_json_object("body"))
    changes = (
        documents.filter(is_json_object)
        .withColumns(
            {
                "captured_at": parse_capture_time("doc_path"),
                "document": F.from_json("body", "map<string,string>"),
            }
        )
        .selectExpr(
            "source_table",
            "doc_path",
            "captured_at",
            "map_keys(document) AS names",
            "map_values(document) AS values",
        )
    )
    datasets, _ = run_concurrently(
        lake.spark,
        lambda: write_by_table(
            changes, get_change_root(lake, database), label, get_metadata_columns()
        ),
        lambda: lake.quarantine(
            f"{database}_change_docs", documents.filter(~is_json_object), label
        ),
    )
    return datasets


def summarize_documents(
    spark: SparkSession, datasets: Sequence[DataFrame], field_names: Sequence[str]
) -> DataFrame:
    """Union the merged documents of all tables, selecting ``field_names`` and a count of the other fields."""

    def summarize_dataset(dataset: DataFrame) -> DataFrame:
        columns_by_name = {
            name: F.col(quoted(column))
            for name, column in get_column_mapping(dataset.schema).items()
        }
        return dataset.select(
            "doc_path",
            "source_table",
            *[
                columns_by_name.get(name, F.lit(None).cast("string")).alias(
                    name, metadata={}
                )
                for name in field_names
            ],
            F.size(F.array_except("members", F.lit(list(field_names))))
            .cast("long")
            .alias("other_members"),
        )

    empty_fallback = [
        spark.sql(
            "SELECT '' AS doc_path, '' AS source_table, array('') AS members WHERE false"
        )
    ]
    return reduce(DataFrame.union, map(summarize_dataset, datasets or empty_fallback))


def profile_columns(spark: SparkSession, datasets: Sequence[DataFrame]) -> DataFrame:
    """Profile each source table's data columns: row, non-null and distinct counts, and total value length."""
    unpivoted_dfs = [
        spark.sql(
            "SELECT '' AS source_table, '' AS column_name, '' AS value WHERE false"
        )
    ]
    for dataset in datasets:
        column_mapping = get_column_mapping(dataset.schema)
        row_map = F.map_from_arrays(
            F.lit(list(column_mapping)),
            F.array([quoted(name) for name in column_mapping.values()]),
        )
        unpivoted_dfs.append(dataset.select("source_table", F.explode(row_map)))
    return (
        reduce(DataFrame.union, unpivoted_dfs)
        .groupBy("source_table", "column_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count("value").alias("filled"),
            F.count_distinct("value").alias("distinct_values"),
            total(F.length("value")).alias("total_length"),
        )
    )
