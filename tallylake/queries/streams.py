"""Streaming queries. Each job is restarted after every batch of files and resumes from its checkpoint."""

from collections.abc import Iterator
from datetime import datetime
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.dates import timestamp_ntz_literal
from tallylake.plans.log_replay import LAST_LINE_COLUMN
from tallylake.plans.movements import TYPED_MOVEMENT_SCHEMA
from tallylake.plans.snapshots import get_replica
from tallylake.queries.tables import read_archived_changes, create_lake_with_snapshots
from tallylake.session import run_concurrently
from tallylake.sources.feeds import STATEMENTS
from tallylake.sources.inputs import read_input
from tallylake.sources.registry import (
    BRANCH_CUSTOMERS,
    BRANCH_MOVEMENTS,
    CUSTOMERS,
    MOVEMENTS,
    SourceTable,
)
from tallylake.sources.replay import deliveries, replay_in_batches
from tallylake.storage.lake import Lake
from tallylake.streaming import customers, ledger, ordered, rates, replica
from tallylake.streaming.capture import log_folder, merge_new_documents
from tallylake.streaming.files import file_stream
from tallylake.streaming.log_replica import LogReplica, capture_tables

_MID_MARCH = datetime(2025, 3, 15)
_PLAIN_NAMES = {"Já Conferido": "ja_conferido"}


def cdc_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the movement table from CDC files only, replayed in one batch per calendar week.

    Each batch is deduplicated to the latest change per key and merged atomically, so an interruption causes
    no data loss or duplicates.
    """
    lake = Lake.fresh(spark)
    week = F.unix_date(F.trunc(F.col("landed_at").cast("date"), "week"))
    for _ in deliveries(
        read_archived_changes(spark, data_dir, MOVEMENTS),
        week,
        replica.change_folder(lake, MOVEMENTS),
    ):
        table = replica.upsert_changes(lake, MOVEMENTS)
    return table.read()


def replicate_customers(
    spark: SparkSession, data_dir: str, cut: datetime = _MID_MARCH
) -> DataFrame:
    """Replicate customers by loading the snapshot, then the changes landed before ``cut``, then the rest.

    All three runs use the same job, which detects whether the table still needs its initial load.
    """
    return _replicate(spark, data_dir, CUSTOMERS, cut)


def replicate_movements(
    spark: SparkSession, data_dir: str, cut: datetime = _MID_MARCH
) -> DataFrame:
    """Replicate movements by loading the snapshot, then the changes landed before ``cut``, then the rest.

    All three runs use the same job as customer replication. Each run ends by logging the table's row count.
    """
    return _replicate(spark, data_dir, MOVEMENTS, cut)


def replicate_in_source_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed movement replica, applying changes in commit order rather than arrival order.

    Late, duplicate and out-of-order files cannot overwrite newer values or restore deleted rows.
    """
    lake = create_lake_with_snapshots(spark, data_dir, MOVEMENTS)
    for _ in _simulate_change_deliveries(lake, data_dir, MOVEMENTS):
        table = ordered.replicate_in_order(
            lake, MOVEMENTS, schema=TYPED_MOVEMENT_SCHEMA
        )
    return table.read().select(*TYPED_MOVEMENT_SCHEMA.names, "last_seq")


def replicate_change_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed movement replica by applying the CDC files, then the individual JSON change documents.

    A movement's documents are ordered by the capture time in the file name, regardless of arrival order.
    Files that are corrupt, or lack a capture time, a key or a known operation, are quarantined.
    """
    lake = create_lake_with_snapshots(spark, data_dir, MOVEMENTS)
    for _ in deliveries(
        read_archived_changes(spark, data_dir, MOVEMENTS),
        F.lit(0),
        replica.change_folder(lake, MOVEMENTS),
    ):
        ordered.replicate_in_order(lake, MOVEMENTS, schema=TYPED_MOVEMENT_SCHEMA)
    docs_df = read_input(spark, data_dir, "change_docs")
    folder = lake.folder("raw", "change_docs")
    for _ in deliveries(docs_df, F.pmod(F.xxhash64("doc_path"), F.lit(2)), folder):
        merge_new_documents(
            lake,
            MOVEMENTS.database,
            documents=file_stream(spark, folder, docs_df.schema),
        )
        table = ordered.replicate_in_order(
            lake, MOVEMENTS, schema=TYPED_MOVEMENT_SCHEMA
        )
    return table.read().select(*TYPED_MOVEMENT_SCHEMA.names, "captured_at")


def changelog_to_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer table by replaying committed entries from the raw change log.

    Unlike CDC files, the log records transaction commits, primary key changes, and markers for unchanged
    large values.
    """
    return _replicate_from_log(spark, data_dir, BRANCH_CUSTOMERS)


def changelog_to_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the movement table by replaying committed entries from the raw change log.

    The source schema evolved to add a column with a quoted name. It is null in rows last written before then.
    """
    return _replicate_from_log(spark, data_dir, BRANCH_MOVEMENTS).withColumnsRenamed(
        _PLAIN_NAMES
    )


def routed_log_to_replicas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the change log to per-table CDC files and return the union of the customer and movement replicas.

    Each run routes new log entries and merges the new files. The replicas match those built directly from the
    log, but the log is decoded only once for all tables.
    """
    lake = Lake.fresh(spark)
    tables = (BRANCH_CUSTOMERS, BRANCH_MOVEMENTS)
    for _ in _simulate_log_deliveries(lake, data_dir, BRANCH_CUSTOMERS.database):
        replicas = capture_tables(lake, tables)
    customers_df, movements_df = (
        replica_table.read().withColumns(
            {
                "source_table": F.lit(table.name),
                "row_key": F.col(table.key).cast("string"),
            }
        )
        for table, replica_table in zip(tables, replicas)
    )
    combined_df = customers_df.unionByName(
        movements_df.withColumnsRenamed(_PLAIN_NAMES), allowMissingColumns=True
    )
    value_columns = [
        "cliente_id",
        "nome",
        "cidade",
        "observacao",
        "data_movimento",
        "valor",
        "ja_conferido",
        "modificado_em",
    ]
    return combined_df.select("source_table", "row_key", *value_columns)


def stream_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain the count, total and latest date of each customer's non-deleted movements.

    Updates and deletes retract a movement's previous contribution, so the aggregates stay consistent with the
    movement table.
    """
    lake = Lake.fresh(spark)
    for _ in _simulate_change_deliveries(lake, data_dir, MOVEMENTS):
        table = customers.update_customer_totals(lake)
    return table.read().drop("days")


def stream_movements_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich non-deleted movements with each customer's current name and city.

    A movement may arrive before its customer, and customer changes propagate to all their earlier movements.
    """
    lake = Lake.fresh(spark)
    batch_iterators = run_concurrently(
        spark,
        lambda: _simulate_change_deliveries(lake, data_dir, MOVEMENTS),
        lambda: _simulate_change_deliveries(lake, data_dir, CUSTOMERS),
    )
    for _ in zip_longest(*batch_iterators):
        table = customers.update_movements_with_customers(lake)
    return table.read().drop(*ordered.POSITION_COLUMNS)


def stream_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes to the movement table in ten-minute windows.

    Windows use source event time. Changes that arrive over an hour late are counted separately, to distinguish
    CDC lag from an idle source.
    """
    lake = Lake.fresh(spark)
    for _ in _simulate_change_deliveries(lake, data_dir, MOVEMENTS):
        table = rates.update_change_rates(lake, MOVEMENTS)
    return table.read()


def stream_land_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest statement files into the bronze table.

    Only new files are read, and each is appended exactly once, even across restarts.
    """
    lake = Lake.fresh(spark)
    files_df = read_input(spark, data_dir, "export_files").filter(
        F.col("feed") == STATEMENTS.table
    )
    batches, export_stream = _replay_as_stream(lake, files_df, "exports")
    for _ in batches:
        table = ledger.ingest_new_files(lake, STATEMENTS, export_stream)
    return table.read()


def stream_silver_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the silver statement table, recording each transaction's first arrival time.

    A transaction is appended when first seen, and duplicates are dropped even if they arrive months later.
    """
    lake = Lake.fresh(spark)
    batches, statement_stream = _replay_as_stream(
        lake, read_input(spark, data_dir, "statement_rows"), "statements"
    )
    for _ in batches:
        table = ledger.clean_new_statements(lake, statement_stream)
    return table.read()


def stream_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain the ledger from the statement and invoice streams.

    A bank payment stays in the ledger until its invoice arrives, and is then retracted.
    """
    lake = Lake.fresh(spark)
    (statement_batches, statement_stream), (invoice_batches, invoice_stream) = (
        run_concurrently(
            spark,
            lambda: _replay_as_stream(
                lake, read_input(spark, data_dir, "statement_rows"), "statements"
            ),
            lambda: _replay_as_stream(
                lake, read_input(spark, data_dir, "invoice_rows"), "invoices"
            ),
        )
    )
    for _ in zip_longest(statement_batches, invoice_batches):
        table = ledger.StreamedLedger(lake).run(statement_stream, invoice_stream)
    return table.read().drop(ledger.WITHDRAWAL_KEY)


def _replicate(
    spark: SparkSession, data_dir: str, table: SourceTable, cut: datetime
) -> DataFrame:
    lake = create_lake_with_snapshots(spark, data_dir, table)
    replica.replicate(lake, table)
    after_cutoff = (F.col("landed_at") >= timestamp_ntz_literal(cut)).cast("int")
    for _ in deliveries(
        read_archived_changes(spark, data_dir, table),
        after_cutoff,
        replica.change_folder(lake, table),
    ):
        replica.replicate(lake, table)
    return get_replica(lake, table).read()


def _replicate_from_log(
    spark: SparkSession, data_dir: str, table: SourceTable
) -> DataFrame:
    lake = Lake.fresh(spark)
    for _ in _simulate_log_deliveries(lake, data_dir, table.database):
        replica_table = LogReplica(lake, table).run()
    return replica_table.read().drop(LAST_LINE_COLUMN)


def _simulate_log_deliveries(
    lake: Lake, data_dir: str, database: str
) -> Iterator[None]:
    return replay_in_batches(
        read_input(lake.spark, data_dir, "change_log"),
        "line_no",
        log_folder(lake, database),
    )


def _simulate_change_deliveries(
    lake: Lake, data_dir: str, table: SourceTable
) -> Iterator[None]:
    changes_df = read_archived_changes(lake.spark, data_dir, table)
    return replay_in_batches(
        changes_df, "landed_at", replica.change_folder(lake, table)
    )


def _replay_as_stream(
    lake: Lake, df: DataFrame, name: str
) -> tuple[Iterator[None], DataFrame]:
    """Return an iterator that lands ``df`` in the raw folder ``name`` in batches, and a stream over that folder."""
    folder = lake.folder("raw", name)
    return replay_in_batches(df, "landed_at", folder), file_stream(
        lake.spark, folder, df.schema
    )
