"""Tests for ingesting CSV, JSON and Parquet files and API pages. All files, including malformed ones, are synthetic."""

import json
from dataclasses import replace
from datetime import date, datetime
from random import Random

from tallylake.plans import racing
from tallylake.plans.landing import land, get_raw_folder
from tallylake.sources import files
from tallylake.sources.api_pages import read_pages
from tallylake.sources.feeds import INVOICES, STATEMENTS, Feed
from tallylake.sources.inputs import SCHEMAS, read_input
from tallylake.storage.folders import Folder
from tallylake.storage.lake import Lake
from tallylake.streaming.ledger import ingest_new_files
from tests.awkward import BYTE_ORDER_MARK
from tests.compare import assert_same_rows
from tests.support import (
    crash_before_marking,
    write_parquet_file,
    make_df,
    write_text_file,
    make_session,
)

DAY = date(2024, 1, 5)


def read_rejects(lake: Lake, feed: Feed):
    return lake.read(feed.table_in("quarantine")).select(
        "line_no", "reason", "raw_line"
    )


def test_malformed_lines_are_ingested_with_nulls_and_quarantined(lake):
    lines = [
        f"{BYTE_ORDER_MARK}DATE,TITLE,AMOUNT",
        '2024-01-05," a, ""b""",1.5',
        "  ",
        "2024-01-05,,",
        "2024-02-30,c,x",
        '2024-01-05,d,"1,5"',
        "2024-01-05,e",
        "2024-01-05,f,2,surplus",
    ]
    write_text_file(get_raw_folder(lake, INVOICES), "7/my file.csv", "\r\n".join(lines))
    values = [
        (DAY, ' a, "b"', 1.5),
        (DAY, None, None),
        (None, "c", None),
        (DAY, "d", None),
        (DAY, "e", None),
    ]
    expected = [(7, *row, "my%20file.csv") for row in [*values, (DAY, "f", 2.0)]]
    assert_same_rows(land(lake, INVOICES).drop("landed_at"), expected)
    reasons = {5: "bad_date", 6: "bad_amount", 7: "field_count", 8: "field_count"}
    assert_same_rows(
        read_rejects(lake, INVOICES),
        [(line_no, reason, lines[line_no - 1]) for line_no, reason in reasons.items()],
    )


def test_special_characters_round_trip_between_malformed_lines(lake):
    rng, characters = Random(16), [
        '"',
        '"',
        *", \\a#\t\r\0😀",
        chr(0x2028),
        chr(0xFFFF),
        BYTE_ORDER_MARK,
    ]
    titles = [
        "".join(rng.choices(characters, k=rng.randint(1, 5))) for _ in range(1500)
    ]
    lines = ["date,title,amount"]
    for index, title in enumerate(titles):
        escaped = title.replace('"', '""')
        lines += [f'{DAY},"{escaped}",{index}', f"misquoted,{title}"]
    write_text_file(get_raw_folder(lake, INVOICES), "1/a.csv", "\n".join(lines))
    bronze_df = (
        land(lake, INVOICES).filter("date IS NOT NULL").select("amount", "title")
    )
    assert_same_rows(bronze_df, enumerate(titles))


def test_reordered_header_rejects_only_affected_file(lake):
    write_text_file(
        get_raw_folder(lake, INVOICES),
        "1/swapped.csv",
        "title,date,amount\na,2024-01-05,1",
    )
    write_text_file(
        get_raw_folder(lake, INVOICES),
        "2/wide.csv",
        "date,title,amount\n2024-01-05,b,2" + ",x" * 30_000,
    )
    for _ in range(2):
        assert_same_rows(
            land(lake, INVOICES).drop("landed_at"), [(2, DAY, "b", 2.0, "wide.csv")]
        )
    expected = [(1, "bad_header"), (2, "in_refused_file"), (2, "field_count")]
    assert_same_rows(read_rejects(lake, INVOICES).drop("raw_line"), expected)


def test_folder_ingestion_matches_archive_ingestion(spark, lake, awkward_dir):
    exports_df = read_input(spark, awkward_dir, "export_files")
    for index, export in enumerate(exports_df.filter("feed = 'extrato'").collect()):
        write_text_file(
            get_raw_folder(lake, STATEMENTS),
            f"{export.account_id}/{index}.csv",
            export.content,
        )
    lineage_columns = ("arquivo_origem", "landed_at")
    from_archive_df = land(Lake.fresh(spark), STATEMENTS, exports_df)
    assert_same_rows(
        land(lake, STATEMENTS).drop(*lineage_columns),
        from_archive_df.drop(*lineage_columns),
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    session = make_session(spark, {"spark.sql.files.maxPartitionBytes": "700"})
    lines = ["header", *("é" * (index % 9) for index in range(1, 500))]
    write_text_file(str(tmp_path), "large.csv", "\r\n".join(lines))
    write_text_file(str(tmp_path), "small.csv", "top\nlast")
    lines_df = files.read_lines(session, str(tmp_path)).select(
        "first_line", "line_no", "line"
    )
    expected = [("header", line_no, line) for line_no, line in enumerate(lines, 1)]
    assert_same_rows(lines_df, [*expected, ("top", 1, "top"), ("top", 2, "last")])


def test_ingestion_is_consistent_for_small_files_large_files_and_streams(spark):
    lake = Lake.fresh(make_session(spark, {"spark.sql.files.maxPartitionBytes": "4m"}))
    for account, blank_line in ((1, ""), (2, " " * (17 << 20))):
        for name, header in (
            ("good", "date,title,amount"),
            ("swapped", "title,date,amount"),
        ):
            content = f"{BYTE_ORDER_MARK}{header}\r\n2024-01-05,a,x\r\n{blank_line}\n2024-01-05,b,2\r"
            write_text_file(
                get_raw_folder(lake, INVOICES), f"{account}/{name}.csv", content
            )
    expected = [
        (1, "bad_header", "title,date,amount"),
        (2, "bad_amount", "2024-01-05,a,x"),
    ]
    expected += [
        (line_no, "in_refused_file", line)
        for line_no, line in ((2, "2024-01-05,a,x"), (4, "2024-01-05,b,2"))
    ]
    for bronze_df, suffix in (
        (land(lake, INVOICES), ""),
        (ingest_new_files(lake, INVOICES).read(), "_streamed"),
    ):
        assert_same_rows(
            bronze_df.select("title", "amount"), [("a", None), ("b", 2.0)] * 2
        )
        rejected_df = lake.read(INVOICES.table_in("quarantine") + suffix).filter(
            "line_no != 3"
        )
        assert_same_rows(rejected_df.drop("file_path"), expected * 2)


def test_rejects_files_in_invalid_account_folders(lake):
    for folder in ("ana", "rui/2024", "7/2024", "."):
        write_text_file(
            get_raw_folder(lake, INVOICES),
            f"{folder}/a.csv",
            "date,title,amount\n2024-01-05,a,1",
        )
    for bronze_df in (land(lake, INVOICES), ingest_new_files(lake, INVOICES).read()):
        assert_same_rows(bronze_df.select("account_id"), [(7,), (0,)])
    assert_same_rows(
        read_rejects(lake, INVOICES).drop("raw_line"),
        [(1, "bad_folder"), (2, "in_refused_file")] * 2,
    )


def test_ingests_headerless_csv_into_partitioned_table(lake):
    feed = replace(INVOICES, header=False, partition_by="date")
    write_text_file(
        get_raw_folder(lake, feed),
        "loose.csv",
        f"{BYTE_ORDER_MARK}2024-01-05,a,1\n,b,2\n",
    )
    assert_same_rows(
        land(lake, feed).select("account_id", "date", "title"),
        [(0, DAY, "a"), (0, None, "b")],
    )
    assert len(Folder(lake.spark, lake.path("bronze.banco_fatura")).names()) == 2


def test_validates_json_lines_independently(lake):
    feed = Feed("shop", "items", "id bigint, name string", format="json")
    write_text_file(
        get_raw_folder(lake, feed),
        "items.json",
        '{"id": 1, "name": "a"}\n{"id": "x"}\n{"id": 3, "na',
    )
    assert_same_rows(
        land(lake, feed).select("id", "name"), [(1, "a"), (None, None), (None, None)]
    )
    assert_same_rows(
        read_rejects(lake, feed).drop("raw_line"), [(2, "bad_value"), (3, "bad_json")]
    )


def test_other_formats_use_native_spark_reader(lake):
    feed = Feed("shop", "items", "id bigint, name string", format="parquet")
    for folder in ("9", "nine"):
        write_parquet_file(
            f"{get_raw_folder(lake, feed)}/{folder}", feed.schema, [(1, "a")]
        )
    assert_same_rows(land(lake, feed).select("account_id", "id", "name"), [(9, 1, "a")])
    assert_same_rows(read_rejects(lake, feed), [(0, "bad_folder", None)])


def test_stream_ingests_files_exactly_once_after_crash(lake):
    folder = get_raw_folder(lake, INVOICES)
    header = "date,title,amount\n"
    assert ingest_new_files(lake, INVOICES).read().isEmpty()
    write_text_file(folder, "1/a.csv", f"{header}2024-01-05,a,1\n2024-01-05,a,1")
    with crash_before_marking("quarantine"):
        ingest_new_files(lake, INVOICES)
    write_text_file(folder, "1/a copy.csv", f"{header}2024-01-05,a,x")
    for _ in range(2):
        bronze_df = (
            ingest_new_files(lake, INVOICES).read().select("arquivo_origem", "amount")
        )
        assert_same_rows(
            bronze_df, [("a.csv", 1.0), ("a.csv", 1.0), ("a%20copy.csv", None)]
        )


def test_api_page_folder_ingestion_matches_archive_ingestion(spark, lake, tiny_dir):
    pages_df = read_input(spark, tiny_dir, "api_pages")
    for page in pages_df.collect():
        write_text_file(lake.root, page.page_path, page.body)
    bronze_df = racing.land_pages(lake, read_pages(spark, racing.raw_folder(lake)))
    columns = ["endpoint", "arquivo_origem", "readable", "total", "to_json(records)"]
    from_archive_df = racing.land_pages(
        Lake.fresh(spark), pages_df.filter("body != ''")
    )
    assert_same_rows(bronze_df.selectExpr(columns), from_archive_df.selectExpr(columns))
    assert "endpoint=laps" in Folder(spark, lake.path(racing.BRONZE_PAGES)).names()


def test_unparseable_api_pages_are_quarantined_with_raw_body(spark, lake, awkward_dir):
    pages_df = read_input(spark, awkward_dir, "api_pages")
    unparseable_df = racing.land_pages(lake, pages_df).filter("NOT readable")
    assert not unparseable_df.isEmpty()
    assert_same_rows(
        lake.read(racing.UNREADABLE_PAGES),
        pages_df.join(unparseable_df, "page_path", "left_semi"),
    )


def test_json_records_round_trip_for_any_endpoint(spark, lake):
    race_result = {
        "round": "1",
        "Results": [{"points": 25.5, "Driver": {"é": None, "ok": True}}],
        "a.b": [],
        "Round": -7,
    }
    standings = [{"DriverStandings": [{"wins": "3"}]}] * 2 + [
        {},
        None,
        '{"text": 1}',
        [1, [2]],
        10**20,
    ]
    tables = {
        "RaceTable": {"season": "2020", "Races": [race_result]},
        "StandingsTable": {"Lists": standings, "lists": []},
    }
    body = json.dumps(
        {"MRData": {"offset": "0", "total": "1", "top": [{"no": 1}], **tables}},
        indent=2,
    )
    pages = [
        (path, "results", datetime(2025, 3, 1), text)
        for path, text in (("whole", body), ("cut", body[:-1]))
    ]
    racing.land_pages(lake, make_df(spark, SCHEMAS["api_pages"], pages))

    records = (
        racing.extract_json_records(lake.read(racing.BRONZE_PAGES))
        .orderBy("parent_name", "record_no")
        .collect()
    )
    assert [json.loads(row.record) for row in records] == [race_result, *standings]
    assert [(row.list_name, row.record_no) for row in records] == [
        ("Races", 1),
        *(("Lists", n) for n in range(1, 8)),
    ]
    assert [row.members for row in records] == [
        "Results,Round,a.b,round",
        *["DriverStandings"] * 2,
        "",
        *[None] * 4,
    ]
