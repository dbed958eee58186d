"""Full snapshots of source tables, with every value stored as a string.

A table's full-load folder has one entry per snapshot, named by timestamp so names sort chronologically.
An archive instead stores all snapshots in one table, distinguished by ``taken_at``.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tallylake.operators.conform import as_text, conform
from tallylake.operators.dedupe import first_per_key
from tallylake.storage.folders import Folder

SUCCESS_MARKER = "_SUCCESS"
# Placeholders that pandas-based extraction tools write for missing values.
NULL_STRINGS = ("None", "NaT", "nan")


def export_snapshot(
    source_df: DataFrame, folder: str, taken_at: datetime | None = None
) -> str:
    """Write ``source_df`` as a new all-string snapshot alongside the existing ones and return its path."""
    snapshot_name = (taken_at or datetime.now(timezone.utc)).strftime("%Y%m%dT%H%M%S%f")
    snapshot_dir = Folder(source_df.sparkSession, folder) / snapshot_name
    as_text(source_df).write.parquet(snapshot_dir.path)
    if not snapshot_dir.has(SUCCESS_MARKER):
        snapshot_dir.mark(SUCCESS_MARKER)
    return snapshot_dir.path


def list_snapshot_paths(spark: SparkSession, folder: str) -> list[str]:
    """List the snapshots in a full-load folder, oldest first: single files and folders with a success marker."""
    full_load_dir = Folder(spark, folder)
    entries = [full_load_dir / name for name in full_load_dir.names()]
    return [
        entry.path for entry in entries if entry.is_file() or entry.has(SUCCESS_MARKER)
    ]


def get_latest_snapshot(archive_df: DataFrame) -> DataFrame:
    """Return the rows of the latest snapshot in an archive."""
    return archive_df.where(
        F.col("taken_at") == archive_df.select(F.max("taken_at")).scalar()
    ).drop("taken_at")


def get_earliest_snapshot(archive_df: DataFrame) -> DataFrame:
    """Return the rows of the earliest snapshot in an archive."""
    return archive_df.where(
        F.col("taken_at") == archive_df.select(F.min("taken_at")).scalar()
    ).drop("taken_at")


def clean_snapshot(snapshot_df: DataFrame, schema: StructType, key: str) -> DataFrame:
    """Cast a snapshot to ``schema``, convert null placeholders to nulls and drop null or unparseable keys.

    Non-string keys are deduplicated after casting (e.g. '7' and '007'), keeping the row whose raw key sorts first.
    """
    typed_df = conform(snapshot_df.withColumn("_key_text", F.col(key)), schema).where(
        F.isnotnull(key)
    )
    string_columns = [
        field.name
        for field in typed_df.select(snapshot_df.columns).schema
        if field.dataType == StringType()
    ]
    cleaned_df = typed_df.withColumns(
        {
            name: F.when(~F.col(name).isin(*NULL_STRINGS), F.col(name))
            for name in string_columns
            if name != key
        }
    )
    if key not in string_columns:
        cleaned_df = first_per_key(cleaned_df, [key], ["_key_text"])
    return cleaned_df.drop("_key_text")
