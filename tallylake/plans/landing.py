"""Ingest raw files into bronze tables and quarantine invalid records."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.functions.money import cents, total
from tallylake.functions.values import quoted
from tallylake.session import run_concurrently
from tallylake.sources import feeds, files
from tallylake.sources.feeds import Feed
from tallylake.storage.lake import Lake

EXPORT_REJECTS = "export_rejects"


def get_raw_folder(lake: Lake, feed: Feed) -> str:
    """Return the feed's raw input folder, which has one subfolder per account ID."""
    return lake.folder("raw", feed.project, feed.table)


def land(lake: Lake, feed: Feed, exports_df: DataFrame | None = None) -> DataFrame:
    """Overwrite the feed's bronze table with valid rows, quarantine rejects, and return the table.

    Files are read from the archive ``exports_df`` if provided, otherwise from the feed's raw folder.
    CSV and JSON are validated line by line; other formats are loaded with Spark's native reader.
    """
    raw_folder = get_raw_folder(lake, feed)
    if exports_df is not None:
        valid_df, rejects_df = feeds.parse_and_validate_lines(
            feeds.get_export_lines(exports_df, feed), feed
        )
    elif feed.format in feeds.LINE_FORMATS:
        valid_df, rejects_df = feeds.parse_and_validate_lines(
            feeds.with_account_id(files.read_lines(lake.spark, raw_folder), raw_folder),
            feed,
        )
    else:
        valid_df, rejects_df = _read_typed_files(lake, feed)
    bronze_df, _ = run_concurrently(
        lake.spark,
        lambda: lake.overwrite(feed.table_in("bronze"), valid_df, feed.partition_by),
        lambda: lake.quarantine(feed.name, rejects_df),
    )
    return bronze_df


def validate_exports(
    lake: Lake, exports_df: DataFrame, *feeds_to_validate: Feed
) -> DataFrame:
    """Write one quarantine row per rejected file and malformed line, without writing to bronze."""
    reject_dfs = [
        feeds.parse_and_validate_lines(feeds.get_export_lines(exports_df, feed), feed)[
            1
        ]
        for feed in feeds_to_validate
    ]
    errors_df = reduce(DataFrame.union, reject_dfs).filter(
        F.col("reason") != feeds.IN_REJECTED_FILE
    )
    return lake.quarantine(EXPORT_REJECTS, errors_df)


def summarize_partitions(
    bronze_df: DataFrame, partition_col: str, amount: str
) -> DataFrame:
    """Return row, account and file counts and the total amount in cents for each bronze partition."""
    file_totals_df = bronze_df.groupBy(
        partition_col, "account_id", "arquivo_origem"
    ).agg(F.count("*").alias("row_count"), total(cents(amount)).alias("cents"))
    return file_totals_df.groupBy(partition_col).agg(
        F.sum("row_count").alias("row_count"),
        F.count_distinct("account_id").alias("accounts"),
        F.count("*").alias("files"),
        F.sum("cents").alias("total_cents"),
    )


def _read_typed_files(lake: Lake, feed: Feed) -> tuple[DataFrame, DataFrame]:
    """Return the rows from files with an account ID, and one reject record per file without one."""
    data_cols = [quoted(name) for name in StructType.fromDDL(feed.schema).names]
    raw_folder = get_raw_folder(lake, feed)
    raw_df = lake.spark.read.load(
        raw_folder, feed.format, feed.schema, recursiveFileLookup=True
    )
    raw_df = feeds.with_account_id(
        raw_df.select(*data_cols, *files.file_metadata_columns()), raw_folder
    )
    rejects_df = raw_df.filter("account_id IS NULL").selectExpr(
        "file_path",
        "0L AS line_no",
        f"'{feeds.BAD_FOLDER}' AS reason",
        "string(NULL) AS raw_line",
    )
    return (
        feeds.with_lineage(raw_df.filter("account_id IS NOT NULL"), data_cols),
        rejects_df.distinct(),
    )
