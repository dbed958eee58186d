"""Medallion pipeline from raw exports to the gold ledger. Each stage reads the previous stage's tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.plans import ledger, silver
from tallylake.plans.landing import land
from tallylake.session import run_concurrently
from tallylake.sources.feeds import INVOICES, STATEMENTS
from tallylake.storage.folders import Folder
from tallylake.storage.lake import Lake

BRONZE_STATEMENTS = STATEMENTS.table_in("bronze")
BRONZE_INVOICES = INVOICES.table_in("bronze")
SILVER_STATEMENTS = STATEMENTS.table_in("silver")
SILVER_INVOICES = INVOICES.table_in("silver")
GOLD_LEDGER = "gold.banco_ledger"


def build_silver_statements(lake: Lake) -> DataFrame:
    """Overwrite the silver statements table from the current bronze table."""
    return lake.overwrite(
        SILVER_STATEMENTS, silver.clean_statements(lake.read(BRONZE_STATEMENTS))
    )


def build_silver_invoices(lake: Lake) -> DataFrame:
    """Overwrite the silver invoices table from the current bronze table."""
    return lake.overwrite(
        SILVER_INVOICES, silver.clean_invoices(lake.read(BRONZE_INVOICES))
    )


def build_bronze(lake: Lake, exports: DataFrame | None = None) -> None:
    """Ingest both feeds from the ``exports`` archive if given, otherwise from their raw folders."""
    run_concurrently(
        lake.spark,
        lambda: land(lake, STATEMENTS, exports),
        lambda: land(lake, INVOICES, exports),
    )


def build_silver(lake: Lake) -> None:
    """Overwrite both silver tables from the current bronze tables."""
    run_concurrently(
        lake.spark,
        lambda: build_silver_statements(lake),
        lambda: build_silver_invoices(lake),
    )


def build_gold(lake: Lake, null_safe: bool = False) -> DataFrame:
    """Overwrite the gold ledger from the current silver tables."""
    ledger_df = ledger.build_ledger(
        lake.read(SILVER_STATEMENTS), lake.read(SILVER_INVOICES), null_safe
    )
    return lake.overwrite(GOLD_LEDGER, ledger_df)


def run_pipeline(
    lake: Lake, run_id: str, exports: DataFrame | None = None, null_safe: bool = False
) -> DataFrame:
    """Run the bronze, silver and gold stages in order, and return the ledger.

    Each stage writes a completion marker under ``run_id``. Rerunning with the same id resumes after
    the last completed stage; a new id starts from the raw files.
    """
    stages = {
        "bronze": lambda: build_bronze(lake, exports),
        "silver": lambda: build_silver(lake),
        "gold": lambda: build_gold(lake, null_safe),
    }
    completion_markers = Folder(lake.spark, lake.folder("runs", run_id))
    for name, run_stage in stages.items():
        if not completion_markers.has(name):
            run_stage()
            completion_markers.mark(name)
    return lake.read(GOLD_LEDGER)


def count_table_rows(lake: Lake) -> DataFrame:
    """Count rows and distinct accounts in each bronze, silver and gold table. Empty tables report zeros."""
    tables = {
        "bronze_statement": BRONZE_STATEMENTS,
        "bronze_invoice": BRONZE_INVOICES,
        "silver_statement": SILVER_STATEMENTS,
        "silver_invoice": SILVER_INVOICES,
        "gold_ledger": GOLD_LEDGER,
    }
    counts = [
        lake.read(table).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("account_id").alias("accounts"),
        )
        for name, table in tables.items()
    ]
    return reduce(DataFrame.union, counts)
