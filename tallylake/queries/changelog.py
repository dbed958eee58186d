"""Queries on the raw change log and on change events stored as individual JSON files."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.plans import log_reports, routing
from tallylake.sources.changelog import deduplicate_lines
from tallylake.sources.inputs import read_input
from tallylake.sources.registry import BRANCH_CUSTOMERS, BRANCH_MOVEMENTS, CUSTOMERS
from tallylake.storage.lake import Lake

_LABEL = "archive"
_KNOWN_MEMBERS = (
    "operacao",
    "id",
    "cliente_id",
    "nome",
    "cidade",
    "data_movimento",
    "valor",
    "modificado_em",
)


def changelog_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the log into one row per field of each change, quarantining malformed lines.

    Redelivered lines are deduplicated. Changes are included whether or not their transaction committed.
    """
    log_df = read_input(spark, data_dir, "change_log")
    routing.quarantine_malformed(
        Lake.fresh(spark), BRANCH_CUSTOMERS.database, log_df, _LABEL
    )
    return log_reports.explode_fields(log_df)


def changelog_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the log into per-table datasets and profile their columns.

    The log interleaves all tables, but each replica needs only its own table's changes. Tables and columns are
    inferred from the log.
    """
    log_df = read_input(spark, data_dir, "change_log")
    datasets = routing.route(
        Lake.fresh(spark), BRANCH_CUSTOMERS.database, deduplicate_lines(log_df), _LABEL
    )
    return routing.profile_columns(spark, datasets)


def change_docs_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact JSON change files into per-table datasets and return the valid changes.

    Compaction avoids repeatedly reading one small file per change. Corrupt files are quarantined with their paths
    and produce no output rows.
    """
    documents_df = read_input(spark, data_dir, "change_docs")
    datasets = routing.merge_documents(
        Lake.fresh(spark), CUSTOMERS.database, documents_df, _LABEL
    )
    return routing.summarize_documents(spark, datasets, _KNOWN_MEMBERS)


def changelog_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each transaction in the log.

    Helps identify transactions that are very large, uncommitted, malformed or redelivered.
    """
    return log_reports.transactions(read_input(spark, data_dir, "change_log"))


def changelog_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first and last occurrence of each column and type in the log.

    A status of 'added' or 'retyped' means that the table's schema file needs updating.
    """
    return log_reports.detect_schema_drift(read_input(spark, data_dir, "change_log"))


def key_change_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each customer id change to that customer's final id.

    An id can change many times and be reassigned to another customer in between, so chains are resolved in
    log order.
    """
    return log_reports.resolve_key_chains(
        read_input(spark, data_dir, "change_log"), BRANCH_CUSTOMERS
    )


def stale_customer_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movements in the log whose customer's id changed after they were written, with the current id.

    The source does not cascade key updates, so these rows are orphaned or reference a customer that reused the id.
    """
    return log_reports.find_stale_references(
        read_input(spark, data_dir, "change_log"), BRANCH_MOVEMENTS, BRANCH_CUSTOMERS
    )
