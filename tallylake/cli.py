"""Run a job of the finance lakehouse. Each command does its work once and ends, so any scheduler can call it."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallylake.plans import landing, live_ledger, medallion, racing, snapshots
from tallylake.queries.catalog import QUERIES
from tallylake.session import build_session
from tallylake.sources import jdbc
from tallylake.sources.feeds import INVOICES, STATEMENTS, Feed
from tallylake.sources.inputs import SCHEMAS
from tallylake.sources.registry import MOVEMENTS, SourceTable
from tallylake.sources.snapshots import export_snapshot
from tallylake.storage.lake import Lake
from tallylake.storage.scratch import run_scope
from tallylake.streaming import capture, customers, ordered, rates, replica
from tallylake.streaming.ledger import follow_exports, ingest_new_files
from tallylake.streaming.log_replica import LogReplica, capture_tables

# The environment variables that hold the login to a source database, which keeps it out of process lists.
_JDBC_CREDENTIAL_ENV_VARS = {
    "user": "TALLYLAKE_JDBC_USER",
    "password": "TALLYLAKE_JDBC_PASSWORD",
}

_SHOW_TRUNCATE_WIDTH = 40
_STREAMING_JOBS = {
    "ledger": follow_exports,
    "customer-totals": customers.update_customer_totals,
    "movements-with-customers": customers.update_movements_with_customers,
    "change-rates": partial(rates.update_change_rates, table=MOVEMENTS),
}

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Parse a command line and run its command, in the active session if there is one. It leaves no scratch."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallylake").setLevel(logging.INFO)
    with run_scope():
        arguments.command(arguments)


def land(arguments: Arguments) -> None:
    """Land the files of raw/<project>/<table> in the table bronze.<project>_<table>."""
    known = {(feed.project, feed.table): feed.schema for feed in (STATEMENTS, INVOICES)}
    schema = arguments.schema or known.get((arguments.project, arguments.table))
    if not schema:
        raise SystemExit(
            f"--schema is needed for the feed {arguments.project}/{arguments.table}"
        )
    feed = Feed(
        arguments.project, arguments.table, schema, arguments.format, arguments.header
    )
    if arguments.only_new:
        ingest_new_files(_open_lake(arguments), feed)
    else:
        landing.land(
            _open_lake(arguments), replace(feed, partition_by=arguments.partition_by)
        )


def silver(arguments: Arguments) -> None:
    """Rebuild the silver statements and invoices from bronze."""
    medallion.build_silver(_open_lake(arguments))


def gold(arguments: Arguments) -> None:
    """Rebuild the gold ledger from silver."""
    medallion.build_gold(_open_lake(arguments), arguments.null_safe)


def ledger(arguments: Arguments) -> None:
    """Run the whole chain from the raw exports to the gold ledger."""
    medallion.run_pipeline(
        _open_lake(arguments), arguments.run_id, null_safe=arguments.null_safe
    )


def refresh_ledger(arguments: Arguments) -> None:
    """Add the files of an export archive that are not landed yet to the live ledger."""
    lake = _open_lake(arguments)
    exports = lake.spark.read.schema(SCHEMAS["export_files"]).parquet(arguments.exports)
    live_ledger.refresh(lake, exports, arguments.null_safe)


def land_pages(arguments: Arguments) -> None:
    """Land the API responses of raw/corridas, and rebuild the laps, pit stops, races and their summary."""
    racing.run_chain(_open_lake(arguments))


def snapshot(arguments: Arguments) -> None:
    """Extract a whole source table to a new all-text snapshot."""
    lake = _open_lake(arguments)
    table = _build_source_table(arguments)
    print(
        export_snapshot(
            _read_source(arguments, lake.spark, table),
            snapshots.get_full_load_folder(lake, table),
        )
    )


def full_load(arguments: Arguments) -> None:
    """Extract several whole source tables to snapshots, and overwrite their bronze tables from those."""
    lake = _open_lake(arguments)
    snapshots.full_load(
        lake,
        _build_source_tables(arguments),
        partial(_read_source, arguments, lake.spark),
    )


def replicate(arguments: Arguments) -> None:
    """Load a table's newest snapshot if it has no replica yet, else merge its waiting change files."""
    files = replica.ChangeFiles(arguments.format, not arguments.typed)
    table = replace(_build_source_table(arguments), time_column=arguments.time_column)
    if arguments.in_source_order:
        ordered.replicate_in_order(
            _open_lake(arguments),
            table,
            files,
            max_batch_bytes=arguments.max_batch_bytes,
        )
    elif arguments.max_batch_bytes is not None:
        raise SystemExit(
            "--max-batch-bytes needs --in-source-order, as cutting batches would change the result"
        )
    else:
        replica.replicate(
            _open_lake(arguments), table, files, arguments.insert_replaces
        )


def replicate_log(arguments: Arguments) -> None:
    """Apply the waiting lines of a database's raw log to the replica of one table."""
    LogReplica(_open_lake(arguments), _build_source_table(arguments)).run(
        arguments.max_batch_bytes
    )


def route(arguments: Arguments) -> None:
    """Turn a database's waiting log lines and single JSON changes into change files per table."""
    lake = _open_lake(arguments)
    capture.route_new_log_lines(lake, arguments.database, arguments.max_batch_bytes)
    capture.merge_new_documents(lake, arguments.database, arguments.max_batch_bytes)


def route_and_replicate(arguments: Arguments) -> None:
    """Route a database's waiting log lines, and merge the new change files into the replicas of several tables."""
    capture_tables(
        _open_lake(arguments),
        _build_source_tables(arguments),
        arguments.max_batch_bytes,
    )


def follow(arguments: Arguments) -> None:
    """Bring a gold table up to date with the files that have arrived since the last run."""
    _STREAMING_JOBS[arguments.table](_open_lake(arguments))


def show(arguments: Arguments) -> None:
    """Show the first rows of a table of the lake, and its number of rows."""
    rows = _open_lake(arguments).read(arguments.name)
    rows.show(truncate=_SHOW_TRUNCATE_WIDTH)
    print(f"{rows.count()} rows")


def query(arguments: Arguments) -> None:
    """Run a query over a folder of input tables, and show or write its result."""
    result = QUERIES[arguments.name](_get_spark_session(), arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=_SHOW_TRUNCATE_WIDTH)


def list_queries(_: Arguments) -> None:
    """List the queries, with what each returns."""
    for name, function in QUERIES.items():
        print(f"{name}: {function.__doc__.splitlines()[0]}")


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_lake(arguments: Arguments) -> Lake:
    return Lake.at(_get_spark_session(), arguments.lake, arguments.prefix)


def _build_source_table(arguments: Arguments) -> SourceTable:
    return SourceTable(
        arguments.database,
        arguments.table,
        arguments.key,
        schema_dir=arguments.schema_dir,
    )


def _build_source_tables(arguments: Arguments) -> list[SourceTable]:
    named = (text.partition("=") for text in arguments.tables)
    return [
        SourceTable(arguments.database, name, key, schema_dir=arguments.schema_dir)
        for name, _, key in named
    ]


def _read_source(
    arguments: Arguments, spark: SparkSession, table: SourceTable
) -> DataFrame:
    if not arguments.source.startswith("jdbc:"):
        return spark.read.parquet(arguments.source.replace("{table}", table.name))
    login = {
        name: os.environ[variable]
        for name, variable in _JDBC_CREDENTIAL_ENV_VARS.items()
        if variable in os.environ
    }
    return jdbc.read_table(
        spark, arguments.source, table.name, table.key, arguments.connections, login
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tallylake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable[[Arguments], None], *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        options = commands.add_parser(
            name, parents=shared, help=purpose, description=purpose
        )
        options.set_defaults(command=command)
        return options

    shared = [argparse.ArgumentParser(add_help=False) for _ in range(7)]
    in_lake, of_database, of_table, of_tables, extracted, batched, null_safe = shared
    in_lake.add_argument("lake", help="the root folder of the lake")
    in_lake.add_argument(
        "--prefix",
        default="",
        help="goes before the layers' database names in the catalog",
    )
    of_database.add_argument("database", help="the name of the source database")
    of_table.add_argument("table", help="the source table, as schema.table")
    of_table.add_argument("--key", required=True, help="its key column")
    of_tables.add_argument(
        "tables",
        nargs="+",
        metavar="table=key",
        help="source tables with their key columns",
    )
    for options in (of_table, of_tables):
        options.add_argument(
            "--schema-dir",
            help="a folder of schema files to use instead of the built-in ones",
        )
    extracted.add_argument(
        "--source",
        required=True,
        help="a JDBC URL, or a Parquet path in which {table} is the name",
    )
    extracted.add_argument(
        "--connections",
        type=int,
        default=16,
        help="how many key ranges JDBC reads at once",
    )
    batched.add_argument(
        "--max-batch-bytes",
        type=int,
        help="cut a backlog into batches of about this size",
    )
    null_safe.add_argument(
        "--null-safe",
        action="store_true",
        help="let no missing transaction id remove other rows",
    )

    options = add(land, in_lake)
    options.add_argument("project")
    options.add_argument("table")
    options.add_argument(
        "--schema", help="the columns as DDL; known for banco/extrato and banco/fatura"
    )
    options.add_argument(
        "--format", default="csv", help="csv, json or any other file format of Spark"
    )
    options.add_argument(
        "--header", action=argparse.BooleanOptionalAction, default=True
    )
    layout = options.add_mutually_exclusive_group()
    layout.add_argument("--partition-by", help="the column to partition the table by")
    layout.add_argument(
        "--only-new",
        action="store_true",
        help="append new CSV or JSON files to <table>_streamed",
    )

    add(silver, in_lake)
    add(gold, in_lake, null_safe)
    add(ledger, in_lake, null_safe).add_argument(
        "--run-id", required=True, help="give it again to resume that run"
    )
    add(refresh_ledger, in_lake, null_safe).add_argument(
        "exports", help="a Parquet table with one file to a row"
    )
    add(land_pages, in_lake)

    add(snapshot, in_lake, of_database, of_table, extracted)
    add(full_load, in_lake, of_database, of_tables, extracted)

    options = add(replicate, in_lake, of_database, of_table, batched)
    options.add_argument(
        "--time-column",
        default=SourceTable.time_column,
        help="the time of a row's last write",
    )
    options.add_argument(
        "--format", default="parquet", help="the format of snapshots and change files"
    )
    options.add_argument(
        "--typed",
        action="store_true",
        help="change files have the registered types, not text",
    )
    rules = options.add_mutually_exclusive_group()
    rules.add_argument(
        "--insert-replaces",
        action="store_true",
        help="let an INSERT overwrite a stored row",
    )
    rules.add_argument(
        "--in-source-order",
        action="store_true",
        help="keep <table>_ordered, safe from late files",
    )

    add(replicate_log, in_lake, of_database, of_table, batched)
    add(route, in_lake, of_database, batched)
    add(route_and_replicate, in_lake, of_database, of_tables, batched)
    add(follow, in_lake).add_argument("table", choices=_STREAMING_JOBS)
    add(show, in_lake).add_argument("name", help="the table, as layer.table")

    options = add(query)
    options.add_argument(
        "name",
        choices=QUERIES,
        metavar="name",
        help="one of those that list-queries shows",
    )
    options.add_argument("data_dir", help="the folder of the input tables")
    options.add_argument(
        "--output", help="a new folder to write the result to, as Parquet"
    )
    add(list_queries)
    return parser
