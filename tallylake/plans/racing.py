"""Ingest racing API pages, check for pagination gaps and flatten their records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.values import LONG_TYPE, cast_from_text
from tallylake.operators.dedupe import last_per_key
from tallylake.session import run_concurrently
from tallylake.sources.api_pages import PAGE_SIZE, parse_pages, read_pages
from tallylake.storage.lake import Lake

BRONZE_PAGES = "bronze.corridas_pages"
UNREADABLE_PAGES = "quarantine.corridas_pages"
SILVER_LAPS = "silver.corridas_laps"
SILVER_PIT_STOPS = "silver.corridas_pit_stops"
SILVER_RACES = "silver.corridas_races"
GOLD_RACE_SUMMARY = "gold.corridas_race_summary"

_RACE_KEY = ["series", "season", "race_round"]
# When records are fetched more than once, prefer the latest fetch, which includes any corrections.
_FETCH_ORDER = ["fetched_at", "page_path"]
_LAP_TIME_PATTERN = r"\A([0-9]{1,3}):([0-5][0-9])\.([0-9]{3})\z"
_STOP_TIME_PATTERN = r"\A(?:([0-9]{1,3}):)?([0-5]?[0-9])\.([0-9]{3})\z"


def raw_folder(lake: Lake) -> str:
    """Return the landing folder for API responses, which has one subfolder per endpoint."""
    return lake.folder("raw", "corridas")


def land_pages(lake: Lake, pages: DataFrame) -> DataFrame:
    """Overwrite the bronze table of API pages, and copy the unreadable ones to quarantine."""
    # An empty partition value reads back as null.
    bronze = lake.overwrite(BRONZE_PAGES, parse_pages(pages), "endpoint").fillna(
        "", "endpoint"
    )
    unreadable = bronze.filter("NOT readable")
    lake.overwrite(
        UNREADABLE_PAGES,
        unreadable.select("page_path", "endpoint", "fetched_at", "body"),
    )
    return bronze


def run_chain(lake: Lake, pages: DataFrame | None = None) -> DataFrame:
    """Overwrite the bronze, silver and gold racing tables, and return the gold race summary.

    Pages are read from the ``pages`` archive if given, otherwise from the raw folder.
    """
    bronze = land_pages(
        lake, read_pages(lake.spark, raw_folder(lake)) if pages is None else pages
    )
    silver_tables = run_concurrently(
        lake.spark,
        lambda: lake.overwrite(SILVER_LAPS, extract_lap_times(bronze)),
        lambda: lake.overwrite(SILVER_PIT_STOPS, pit_stops(bronze)),
        lambda: lake.overwrite(SILVER_RACES, races(bronze)),
    )
    return lake.overwrite(GOLD_RACE_SUMMARY, build_race_summary(*silver_tables))


def extract_json_records(parsed_pages: DataFrame) -> DataFrame:
    """Explode the arrays at MRData.<parent_name>.<list_name> in readable pages into one JSON string per element."""

    def extract_map(value: Column | str, path: str = "$") -> Column:
        return F.try_variant_get(value, path, "map<string,variant>")

    page_columns = ["page_path", "endpoint", "fetched_at"]
    elements = F.posexplode(F.try_variant_get("list", "$", "array<variant>"))
    return (
        parsed_pages.filter("readable")
        .select(
            *page_columns,
            F.explode(extract_map(F.try_parse_json("body"), "$.MRData")).alias(
                "parent_name", "parent"
            ),
        )
        .select(
            *page_columns,
            "parent_name",
            F.explode(extract_map("parent")).alias("list_name", "list"),
        )
        .select(
            *page_columns, "parent_name", "list_name", elements.alias("place", "record")
        )
        .select(
            *page_columns,
            "parent_name",
            "list_name",
            F.expr("place + 1L").alias("record_no"),
            F.array_join(F.sort_array(F.map_keys(extract_map("record"))), ",").alias(
                "members"
            ),
            F.coalesce(F.to_json("record"), F.lit("null")).alias("record"),
        )
    )


def find_pagination_gaps(parsed_pages: DataFrame) -> DataFrame:
    """Report the expected and missing pages for each request, based on its latest ``total``."""
    request_key = ["endpoint", *_RACE_KEY]
    offsets = (
        parsed_pages.fillna("", request_key)
        .groupBy(*request_key, "page_offset")
        .agg(
            F.count("total").alias("fetches"),
            F.max(F.struct(*_FETCH_ORDER, "total")).alias("latest"),
        )
        .filter("fetches > 0")
    )
    # Offsets have at most nine digits, which bounds the list of page numbers collected per request.
    page_number = F.expr(
        f"if(page_offset % {PAGE_SIZE} = 0, page_offset div {PAGE_SIZE}, null)"
    )
    requests = offsets.groupBy(request_key).agg(
        F.max("latest")["total"].alias("total"),
        F.sort_array(F.collect_list(page_number)).alias("pages"),
        (F.sum("fetches") - F.count("*")).alias("refetched"),
    )
    expected_count = F.greatest(F.ceil(F.col("total") / PAGE_SIZE), F.lit(1))
    fetched_count = F.size(F.filter("pages", lambda page: page < expected_count))
    contiguous_count = F.size(
        F.filter("pages", lambda page, index: page == index)
    ).cast("long")
    return requests.select(
        *request_key,
        "total",
        expected_count.alias("expected_pages"),
        (expected_count - fetched_count).alias("missing_pages"),
        F.when(fetched_count < expected_count, contiguous_count * PAGE_SIZE).alias(
            "first_missing"
        ),
        "refetched",
    )


def extract_lap_times(parsed_pages: DataFrame) -> DataFrame:
    """Return the most recently fetched timing for each race, lap and driver."""
    timings = (
        _explode_races(parsed_pages, "laps")
        .select("*", F.posexplode("race.Laps").alias("lap_place", "one_lap"))
        .select(*_RACE_KEY, *_FETCH_ORDER, "race_place", "lap_place", "one_lap.*")
        .withColumn("lap", cast_from_text("number", LONG_TYPE))
        .select("*", F.posexplode("Timings").alias("place", "timing"))
        .select(
            *_RACE_KEY,
            "lap",
            F.col("timing.driverId").alias("driver_id"),
            cast_from_text("timing.position", LONG_TYPE).alias("position"),
            _parse_duration_ms("timing.time", _LAP_TIME_PATTERN).alias("millis"),
            F.struct(*_FETCH_ORDER, "race_place", "lap_place", "place").alias(
                "recency"
            ),
        )
    )
    return _get_latest_records(timings)


def pit_stops(parsed_pages: DataFrame) -> DataFrame:
    """Return the most recently fetched pit stop for each race, lap and driver that has one."""
    stops = (
        _explode_races(parsed_pages, "pitstops")
        .select("*", F.posexplode("race.PitStops").alias("place", "stop"))
        .select(
            *_RACE_KEY,
            cast_from_text("stop.lap", LONG_TYPE).alias("lap"),
            F.col("stop.driverId").alias("driver_id"),
            _parse_duration_ms("stop.duration", _STOP_TIME_PATTERN).alias("millis"),
            F.struct(*_FETCH_ORDER, "race_place", "place").alias("recency"),
        )
    )
    return _get_latest_records(stops)


def races(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per race, with its latest scheduled ``race_name`` and whether its pit stops were fetched."""
    scheduled_races = _explode_races(parsed_pages, "schedule").select(
        "series",
        "season",
        F.col("race.round").alias("race_round"),
        F.struct(*_FETCH_ORDER, "race_place", "race.raceName").alias("entry"),
    )
    pit_stop_races = parsed_pages.filter("endpoint = 'pitstops'").select(_RACE_KEY)
    return (
        scheduled_races.unionByName(pit_stop_races, allowMissingColumns=True)
        .dropna(subset=_RACE_KEY)
        .groupBy(_RACE_KEY)
        .agg(
            F.max("entry")["raceName"].alias("race_name"),
            F.bool_or(F.isnull("entry")).alias("pit_stops_fetched"),
        )
    )


def build_race_summary(
    laps: DataFrame, stops: DataFrame, race_lookup: DataFrame
) -> DataFrame:
    """Summarize the three silver tables by race and driver. ``pit_stops`` is null where none were fetched."""
    driver_key = [*_RACE_KEY, "driver_id"]
    metrics = {
        "laps": F.count("*"),
        "laps_led": F.count_if(F.col("position") == 1),
        "last_position": F.max_by("position", "lap"),
        "best_millis": F.min("millis"),
    }
    stop_count = F.when(F.col("pit_stops_fetched"), F.zeroifnull("count"))
    return (
        laps.groupBy(driver_key)
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .join(stops.groupBy(driver_key).count(), driver_key, "left")
        .join(race_lookup, _RACE_KEY, "left")
        .select(*driver_key, "race_name", *metrics, stop_count.alias("pit_stops"))
    )


def _explode_races(parsed_pages: DataFrame, endpoint: str) -> DataFrame:
    return parsed_pages.filter(F.col("endpoint") == endpoint).select(
        *_RACE_KEY,
        *_FETCH_ORDER,
        F.posexplode_outer("records").alias("race_place", "race"),
    )


def _get_latest_records(records: DataFrame) -> DataFrame:
    key = [*_RACE_KEY, "lap", "driver_id"]
    return last_per_key(records.dropna(subset=key), key, ["recency"]).drop("recency")


def _parse_duration_ms(column: str, pattern: str) -> Column:
    """Parse a duration to milliseconds from ``pattern``'s (minutes, seconds, millis) groups, or null if unmatched."""
    minutes, seconds, millis = (
        F.concat(F.lit("0"), F.regexp_extract(column, pattern, group)).cast("long")
        for group in (1, 2, 3)
    )
    return F.when(
        F.rlike(column, F.lit(pattern)), (minutes * 60 + seconds) * 1000 + millis
    )
