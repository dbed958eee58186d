"""DuckDB SQL equivalents of the queries in ``queries.landing``."""

from tallylake.queries.values_sql import (
    NUMBER_PATTERN,
    cents,
    parse_exact_date,
    file_name,
    typed,
    whole,
)

_LINES = r"""(
    SELECT *, [
        nullif(CASE WHEN cell[2] = '"' THEN replace(cell[3:-2], '""', '"') ELSE cell[2:] END, '')
        FOR cell IN regexp_extract_all(',' || line, ',("([^"]|"")*"|[^,]*)')
    ] AS cells
    FROM (
        SELECT file_path, account_id, feed, landed_at, content = '' AS is_empty,
            lower(regexp_replace(lines[1], '^\x{FEFF}', '')) = CASE feed
                WHEN 'extrato' THEN 'data,valor,identificador,descricao' ELSE 'date,title,amount'
            END AS accepted,
            unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS lines FROM export_files)
        WHERE feed IN ('extrato', 'fatura')
    )
)"""
_IS_RECORD = "accepted AND line_no > 1 AND trim(line, ' ') <> ''"


def _parse_number(expr: str) -> str:
    return typed(expr, f"{NUMBER_PATTERN}|NaN", "DOUBLE")


STATEMENTS_WITH_ARRIVAL = f"""
SELECT account_id, cells[1] AS data, {_parse_number("cells[2]")} AS valor, cells[3] AS identificador,
    cells[4] AS descricao, {file_name("file_path")} AS arquivo_origem, landed_at
FROM {_LINES} WHERE feed = 'extrato' AND {_IS_RECORD}
"""

LAND_STATEMENTS = f"SELECT * EXCLUDE (landed_at) FROM ({STATEMENTS_WITH_ARRIVAL})"

LAND_INVOICES = f"""
SELECT account_id, {parse_exact_date("cells[1]")} AS date, cells[2] AS title, {_parse_number("cells[3]")} AS amount,
    {file_name("file_path")} AS arquivo_origem
FROM {_LINES} WHERE feed = 'fatura' AND {_IS_RECORD}
"""

LAND_INVOICES_PARTITIONED = f"""
SELECT date, count(*) AS row_count, count(DISTINCT account_id) AS accounts,
    count(DISTINCT (account_id, arquivo_origem)) AS files,
    coalesce(sum({cents("amount")}), 0)::BIGINT AS total_cents
FROM ({LAND_INVOICES}) GROUP BY date
"""

LANDING_REJECTS = f"""
SELECT * FROM (
    SELECT file_path, CASE WHEN is_empty THEN 0 ELSE line_no END AS line_no,
        CASE
            WHEN is_empty THEN 'empty_file'
            WHEN NOT accepted AND line_no = 1 THEN 'bad_header'
            WHEN NOT ({_IS_RECORD}) THEN NULL
            WHEN len(cells) <> CASE feed WHEN 'extrato' THEN 4 ELSE 3 END THEN 'field_count'
            WHEN feed = 'fatura' AND cells[1] IS NOT NULL AND {parse_exact_date("cells[1]")} IS NULL
                THEN 'bad_date'
            WHEN number IS NOT NULL AND {_parse_number("number")} IS NULL THEN 'bad_amount'
        END AS reason,
        CASE WHEN NOT is_empty THEN line END AS raw_line
    FROM (SELECT *, CASE feed WHEN 'extrato' THEN cells[2] ELSE cells[3] END AS number FROM {_LINES})
) WHERE reason IS NOT NULL
"""

_PAGES = """(
    SELECT *, page ->> '$.series' AS series, page ->> '$.RaceTable.season' AS season,
        page ->> '$.RaceTable.round' AS race_round, (page ->> '$.offset')::BIGINT AS page_offset,
        (page ->> '$.total')::BIGINT AS total
    FROM (
        SELECT page_path, endpoint, fetched_at,
            CASE WHEN regexp_full_match((data -> '$.offset')::VARCHAR, '"[0-9]{1,9}"')
                AND regexp_full_match((data -> '$.total')::VARCHAR, '"[0-9]{1,9}"') THEN data END AS page
        FROM (SELECT *, (CASE WHEN json_valid(body) THEN body END) -> '$.MRData' AS data FROM api_pages)
    )
)"""

LAND_API_PAGES = f"""
SELECT page_path, endpoint, {file_name("page_path")} AS arquivo_origem, page IS NOT NULL AS readable,
    series, season, race_round, page_offset, total,
    CASE WHEN json_type(page, '$.RaceTable.Races') = 'ARRAY'
        THEN json_array_length(page, '$.RaceTable.Races')::BIGINT END AS races
FROM {_PAGES}
"""

API_PAGING_GAPS = f"""
WITH requests AS (
    SELECT endpoint, coalesce(series, '') AS series, coalesce(season, '') AS season,
        coalesce(race_round, '') AS race_round,
        first(total ORDER BY fetched_at DESC, page_path DESC) AS total, list(page_offset) AS offsets
    FROM {_PAGES} WHERE page IS NOT NULL GROUP BY 1, 2, 3, 4
), checked AS (
    SELECT *, range(0, greatest(total, 1), 1000) AS expected,
        [place FOR place IN expected IF NOT list_contains(offsets, place)] AS missing
    FROM requests
)
SELECT endpoint, series, season, race_round, total, len(expected) AS expected_pages,
    len(missing) AS missing_pages, missing[1] AS first_missing,
    len(offsets) - len(list_distinct(offsets)) AS refetched
FROM checked
"""


def _explode_json_array(relation: str, json_path: str, prefix: str) -> str:
    """Return SQL that explodes the JSON array at ``json_path`` in the ``item`` column of ``relation``."""
    return f"""(
        SELECT * EXCLUDE (item, items), item ->> '$.number' AS {prefix}_parent_number,
            unnest(items) AS item, generate_subscripts(items, 1) AS {prefix}_place
        FROM (SELECT *, json_extract(item, '{json_path}[*]') AS items FROM {relation})
    )"""


def _explode_races(endpoint: str) -> str:
    pages = f"(SELECT * EXCLUDE (page), page AS item FROM {_PAGES} WHERE endpoint = '{endpoint}')"
    return _explode_json_array(pages, "$.RaceTable.Races", "race")


_RECORD_KEY = "series, season, race_round, lap, driver_id"
_HAS_KEY = " AND ".join(f"{name} IS NOT NULL" for name in _RECORD_KEY.split(", "))

API_LAP_TIMES = f"""
SELECT {_RECORD_KEY}, {whole("place")} AS position,
    CASE WHEN regexp_full_match(clock, '[0-9]{{1,3}}:[0-5][0-9][.][0-9]{{3}}')
        THEN clock[:-8]::BIGINT * 60000 + replace(clock[-6:], '.', '')::BIGINT END AS millis
FROM (
    SELECT *, {whole("timing_parent_number")} AS lap, item ->> '$.driverId' AS driver_id,
        item ->> '$.position' AS place, item ->> '$.time' AS clock
    FROM {_explode_json_array(_explode_json_array(_explode_races("laps"), "$.Laps", "lap"), "$.Timings", "timing")}
)
WHERE {_HAS_KEY}
QUALIFY row_number() OVER (
    PARTITION BY {_RECORD_KEY}
    ORDER BY fetched_at DESC, page_path DESC, race_place DESC, lap_place DESC, timing_place DESC
) = 1
"""

API_PIT_STOPS = f"""
SELECT {_RECORD_KEY},
    CASE WHEN regexp_full_match(clock, '([0-9]{{1,3}}:)?[0-5]?[0-9][.][0-9]{{3}}')
        THEN coalesce(string_split(clock, ':')[-2]::BIGINT, 0) * 60000
            + replace(string_split(clock, ':')[-1], '.', '')::BIGINT END AS millis
FROM (
    SELECT *, {whole("(item ->> '$.lap')")} AS lap, item ->> '$.driverId' AS driver_id,
        item ->> '$.duration' AS clock
    FROM {_explode_json_array(_explode_races("pitstops"), "$.PitStops", "stop")}
)
WHERE {_HAS_KEY}
QUALIFY row_number() OVER (
    PARTITION BY {_RECORD_KEY} ORDER BY fetched_at DESC, page_path DESC, race_place DESC, stop_place DESC
) = 1
"""

_SAME_SEASON = "o.series = l.series AND o.season = l.season"
_SAME_RACE = f"{_SAME_SEASON} AND o.race_round = l.race_round"

API_PAGES_TO_RACE_SUMMARY = f"""
SELECT series, season, race_round, driver_id,
    (
        SELECT first(item ->> '$.raceName' ORDER BY fetched_at DESC, page_path DESC, race_place DESC)
        FROM {_explode_races("schedule")} AS o WHERE {_SAME_SEASON} AND (item ->> '$.round') = l.race_round
    ) AS race_name,
    laps, laps_led, last_position, best_millis,
    CASE WHEN EXISTS (SELECT 1 FROM {_PAGES} AS o WHERE endpoint = 'pitstops' AND {_SAME_RACE})
        THEN (SELECT count(*) FROM ({API_PIT_STOPS}) AS o WHERE {_SAME_RACE} AND o.driver_id = l.driver_id)
    END AS pit_stops
FROM (
    SELECT series, season, race_round, driver_id, count(*) AS laps, count(*) FILTER (position = 1) AS laps_led,
        first(position ORDER BY lap DESC) AS last_position, min(millis) AS best_millis
    FROM ({API_LAP_TIMES}) GROUP BY ALL
) AS l
"""
