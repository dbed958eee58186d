"""Read and parse racing API responses, which wrap nested records in a pagination envelope."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.json_text import parse_json_object
from tallylake.functions.text import file_name
from tallylake.operators.sizes import spread
from tallylake.sources.files import parent_folder_name, read_whole_files

PAGE_SIZE = 1000

_RESPONSE_SCHEMA = """
    MRData struct<
        series: string,
        RaceTable: struct<
            season: string,
            round: string,
            Races: array<struct<
                round: string,
                raceName: string,
                Laps: array<struct<
                    number: string,
                    Timings: array<struct<driverId: string, position: string, time: string>>
                >>,
                PitStops: array<struct<driverId: string, lap: string, duration: string>>
            >>
        >
    >
"""
# Variant preserves the JSON type of these two fields; the API encodes its counts as strings.
_PAGINATION_SCHEMA = "MRData: struct<offset: variant, total: variant>"


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the JSON files under ``folder`` as (page_path, endpoint, fetched_at, body) rows.

    The endpoint is the name of the file's parent folder.
    """
    return read_whole_files(spark.read, folder).select(
        F.col("file_path").alias("page_path"),
        parent_folder_name("file_path").alias("endpoint"),
        F.col("landed_at").alias("fetched_at"),
        F.col("content").alias("body"),
    )


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Parse each response (page_path, endpoint, fetched_at, body) into one row, with its races in ``records``.

    A page is ``readable`` if it is a single complete JSON object with an offset and a total. No fields
    are extracted from other pages, since a truncated response could be mistaken for a short one. Every
    page retains its raw ``body``, so fields outside the schema are preserved.
    """
    pagination_df = spread(pages_df, "page_path").withColumn(
        "paging", parse_json_object("body", _PAGINATION_SCHEMA)["MRData"]
    )
    with_counts_df = pagination_df.withColumns(
        {"offset": _parse_count("paging.offset"), "total": _parse_count("paging.total")}
    )
    is_readable = F.isnotnull("offset") & F.isnotnull("total")
    parsed_df = with_counts_df.withColumn(
        "page", F.from_json(F.when(is_readable, F.col("body")), _RESPONSE_SCHEMA)
    )
    race_table_path = "page.MRData.RaceTable"
    return parsed_df.select(
        "page_path",
        "endpoint",
        file_name("page_path").alias("arquivo_origem"),
        is_readable.alias("readable"),
        "page.MRData.series",
        f"{race_table_path}.season",
        F.col(f"{race_table_path}.round").alias("race_round"),
        F.when(is_readable, F.col("offset")).alias("page_offset"),
        F.when(is_readable, F.col("total")).alias("total"),
        F.array_size(f"{race_table_path}.Races").cast("long").alias("races"),
        "fetched_at",
        F.col(f"{race_table_path}.Races").alias("records"),
        "body",
    )


def _parse_count(field_path: str) -> Column:
    return F.regexp_extract(F.to_json(field_path), r'\A"([0-9]{1,9})"\z', 1).try_cast(
        "long"
    )
