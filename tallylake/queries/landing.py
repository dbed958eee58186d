"""Ingestion queries for CSV exports and API pages."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallylake.plans import landing, racing
from tallylake.sources.api_pages import parse_pages
from tallylake.sources.feeds import INVOICES, STATEMENTS
from tallylake.sources.inputs import read_input
from tallylake.storage.lake import Lake


def land_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest bank statement exports into a bronze table, recording each row's source file.

    Bronze retains what the bank sent, including duplicates, so downstream stages can be rebuilt. Files with an
    invalid header are rejected and malformed lines are loaded with nulls; both are copied to quarantine.
    """
    exports_df = read_input(spark, data_dir, "export_files")
    return landing.land(Lake.fresh(spark), STATEMENTS, exports_df).drop("landed_at")


def land_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest card invoice exports into a bronze table, recording each row's source file.

    The due date appears only in the file name, so silver needs that name. Files and lines are validated in
    the same way as statements.
    """
    exports_df = read_input(spark, data_dir, "export_files")
    return landing.land(Lake.fresh(spark), INVOICES, exports_df).drop("landed_at")


def land_invoices_partitioned(
    spark: SparkSession, data_dir: str, partition_by: str = "date"
) -> DataFrame:
    """Ingest invoices into a partitioned table and summarize each partition.

    Partition pruning lets readers skip days, and the summary shows any skew. Rows with a null partition value
    go into their own partition.
    """
    exports_df = read_input(spark, data_dir, "export_files")
    bronze_df = landing.land(
        Lake.fresh(spark), replace(INVOICES, partition_by=partition_by), exports_df
    )
    return landing.summarize_partitions(bronze_df, partition_by, amount="amount")


def landing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected export file and malformed line with its rejection reason.

    This validates a delivery without ingesting it and identifies the file and line to report to the sender.
    """
    exports_df = read_input(spark, data_dir, "export_files")
    return landing.validate_exports(Lake.fresh(spark), exports_df, STATEMENTS, INVOICES)


def land_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest API responses and their records into a bronze table and return the pagination metadata.

    Every fetch is kept, since a later one may correct an earlier one. Truncated and error responses are marked
    as unreadable and copied to quarantine.
    """
    pages_df = read_input(spark, data_dir, "api_pages")
    return racing.land_pages(Lake.fresh(spark), pages_df).drop(
        "fetched_at", "records", "body"
    )


def api_paging_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing pages for each API request.

    The expected page count comes from the total in the request's latest response. Unreadable pages count as
    missing.
    """
    return racing.find_pagination_gaps(
        parse_pages(read_input(spark, data_dir, "api_pages"))
    )


def api_lap_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table of lap times.

    A lap may span two pages and a page may be refetched, so timings are deduplicated, keeping the latest
    fetch.
    """
    laps_df = racing.extract_lap_times(
        parse_pages(read_input(spark, data_dir, "api_pages"))
    )
    return Lake.fresh(spark).overwrite(racing.SILVER_LAPS, laps_df)


def api_pit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table of pit stops.

    It shares the lap table's key, so a slow lap can be joined to the pit stop that explains it.
    """
    pit_stops_df = racing.pit_stops(
        parse_pages(read_input(spark, data_dir, "api_pages"))
    )
    return Lake.fresh(spark).overwrite(racing.SILVER_PIT_STOPS, pit_stops_df)


def api_pages_to_race_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the raw API pages and return the gold summary per driver and race.

    The summary joins laps, pit stops and the schedule. If a race's pit stops were never fetched, the count is
    null rather than zero.
    """
    return racing.run_chain(Lake.fresh(spark), read_input(spark, data_dir, "api_pages"))


def api_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every endpoint's complete records from the bronze pages as JSON strings.

    Arrays and fields are discovered from the pages, so a new endpoint or field needs no schema or refetch.
    """
    return racing.extract_json_records(
        racing.land_pages(Lake.fresh(spark), read_input(spark, data_dir, "api_pages"))
    )
