"""Read text files as rows, from a folder or from an archive table with one row per file.

Spark's CSV source cannot reject a single file for a bad header and continue with the rest, nor report
the line number of an error. Files are therefore split into numbered lines first, each carrying its
file's first line: (file_path, ..., first_line, line_no, line).
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

_LINE_END = r"\r?\n"


def file_modification_time() -> Column:
    """Return the modification time of each row's source file, in UTC."""
    return F.convert_timezone(None, F.lit("UTC"), "_metadata.file_modification_time")


def file_metadata_columns() -> list[Column]:
    """Return the ``file_path`` and ``landed_at`` columns for each row's source file."""
    return [F.col("_metadata.file_path"), file_modification_time().alias("landed_at")]


def read_whole_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read each non-empty file under ``folder`` as (file_path, landed_at, content), in batch or streaming mode."""
    files_df = reader.text(folder, wholetext=True, recursiveFileLookup=True)
    return files_df.select(*file_metadata_columns(), F.col("value").alias("content"))


def strip_bom_and_trailing_cr(files_df: DataFrame) -> DataFrame:
    """Strip each file's leading byte order mark and trailing carriage return, consistent with ``read_lines``."""
    return files_df.withColumn(
        "content", F.regexp_replace("content", r"\A\uFEFF|\r\z", "")
    )


def parent_folder_name(path_column: str) -> Column:
    """Extract the parent folder name from the file URL in ``path_column``."""
    encoded_name = F.try_element_at(F.split(path_column, "/"), F.lit(-2))
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))


def split_lines(files_df: DataFrame) -> DataFrame:
    """Split file contents into numbered lines. An empty file yields one null line numbered 0."""
    metadata_columns = [name for name in files_df.columns if name != "content"]
    content = F.nullif("content", F.lit(""))
    first_line = F.regexp_extract(content, rf"\A([^\n]*?)(?:{_LINE_END}|\z)", 1)
    return (
        files_df.select(
            *metadata_columns,
            first_line.alias("first_line"),
            F.split(content, _LINE_END).alias("lines"),
        )
        .select(
            *metadata_columns,
            "first_line",
            F.posexplode_outer("lines").alias("index", "line"),
        )
        .selectExpr(
            *metadata_columns,
            "first_line",
            "coalesce(index + 1L, 0L) AS line_no",
            "line",
        )
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under ``folder`` as numbered lines, stripping any leading BOM and trailing carriage returns.

    Files are read block by block, so they can be any size. Lines are numbered within each block, then
    offset by the line count of the file's preceding blocks.
    """
    text_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    block_key = ["file_path", "file_block_start"]
    lines_df = text_df.select(
        *file_metadata_columns(),
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("place"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    block_offsets_df = (
        lines_df.groupBy(block_key)
        .agg(F.count("*").alias("lines"), F.min_by("line", "place").alias("top"))
        .select(
            *block_key,
            (F.sum("lines").over(file_window) - F.col("lines")).alias("lines_before"),
            F.first("top").over(file_window).alias("first_line"),
        )
    )
    numbered_df = lines_df.withColumn(
        "place", F.row_number().over(Window.partitionBy(block_key).orderBy("place"))
    )
    return numbered_df.join(block_offsets_df, block_key).selectExpr(
        "file_path",
        "landed_at",
        "first_line",
        "lines_before + place AS line_no",
        "line",
    )
