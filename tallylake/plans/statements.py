"""Bank statement jobs: file lineage, coverage gaps, corrections and balances.

Window functions run after aggregating each account by day or month, so window partition size is bounded by
the date range rather than by the account's row count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.dates import month_index, month_start
from tallylake.functions.money import cents, total
from tallylake.functions.values import day_first_date
from tallylake.operators.skew import skew_join
from tallylake.session import run_concurrently
from tallylake.sources.feeds import STATEMENTS
from tallylake.storage.keyed_table import KeyedTable
from tallylake.storage.lake import Lake

_TRANSACTION_KEY = ["account_id", "identificador"]
_CURRENT_SCHEMA = (
    "account_id bigint, identificador string, data string, valor double, descricao string, "
    "arquivo_origem string, landed_at timestamp_ntz, first_landed_at timestamp_ntz, amended boolean"
)


def filter_dated_amounts(silver_df: DataFrame) -> DataFrame:
    """Return the silver rows that have a date and a valid amount, adding the amount as a ``cents`` column."""
    return silver_df.withColumn("cents", cents("valor")).filter(
        "data IS NOT NULL AND cents IS NOT NULL"
    )


def file_lineage(bronze_df: DataFrame) -> DataFrame:
    """Return each landed file's row count, date range and number of entries first seen in that file."""
    file_key = ["account_id", "arquivo_origem"]
    file_stats_df = (
        bronze_df.withColumn("day", day_first_date("data"))
        .groupBy(file_key)
        .agg(
            F.min("landed_at").alias("first_landed_at"),
            F.count("*").alias("row_count"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )
    first_file = F.min(F.struct("first_landed_at", "arquivo_origem"))["arquivo_origem"]
    new_entry_counts_df = (
        skew_join(
            bronze_df, file_stats_df.select(*file_key, "first_landed_at"), file_key
        )
        .groupBy("account_id", "data", "valor", "identificador", "descricao")
        .agg(first_file.alias("arquivo_origem"))
        .groupBy(file_key)
        .count()
    )
    return file_stats_df.join(new_entry_counts_df, file_key, "left").selectExpr(
        *file_key,
        "first_landed_at",
        "row_count",
        "coalesce(count, 0) AS new_entries",
        "first_date",
        "last_date",
    )


def find_coverage_gaps(bronze_df: DataFrame) -> DataFrame:
    """Find ranges of missing months between each account's first and last months with data."""
    covered_months_df = bronze_df.select(
        "account_id", month_start(day_first_date("data")).alias("month")
    ).distinct()
    previous_month = F.lag("month").over(
        Window.partitionBy("account_id").orderBy("month")
    )
    return (
        covered_months_df.withColumn("previous", previous_month)
        .select(
            "account_id",
            F.add_months("previous", 1).alias("first_month"),
            F.add_months("month", -1).alias("last_month"),
            (month_index("month") - month_index("previous") - 1)
            .cast("long")
            .alias("months"),
        )
        .filter("months > 0")
    )


def compute_daily_balances(statements_df: DataFrame) -> DataFrame:
    """Compute net flow, balance, lowest balance to date and rolling 30-day spend per account and active day."""
    daily_df = (
        filter_dated_amounts(statements_df)
        .groupBy("account_id", F.col("data").alias("day"))
        .agg(
            F.sum("cents").alias("net_cents"),
            total(F.expr("greatest(-cents, 0)")).alias("out_cents"),
        )
        .withColumn("day_number", F.unix_date("day"))
    )
    account_window = Window.partitionBy("account_id").orderBy("day_number")
    balances_df = daily_df.withColumns(
        {
            "balance_cents": F.sum("net_cents").over(account_window),
            "out_30d_cents": F.sum("out_cents").over(
                account_window.rangeBetween(-29, 0)
            ),
        }
    )
    return balances_df.withColumn(
        "lowest_cents", F.min("balance_cents").over(account_window)
    ).drop("out_cents", "day_number")


def upsert_corrections(lake: Lake, bronze_df: DataFrame, label: str) -> KeyedTable:
    """Upsert a batch of statement rows into the table that holds the latest version of each transaction.

    Rows without a transaction id are quarantined. Each stored row aggregates all earlier versions of its
    transaction, so the upsert is idempotent and independent of batch order.
    """
    current_table = lake.keyed(
        STATEMENTS.table_in("silver") + "_current", _CURRENT_SCHEMA, _TRANSACTION_KEY
    )
    incoming_df = bronze_df.filter("identificador IS NOT NULL").selectExpr(
        "*", "landed_at AS first_landed_at", "false AS amended", "true AS arrived"
    )
    existing_df = current_table.read(
        near=incoming_df.select(_TRANSACTION_KEY)
    ).withColumn("arrived", F.lit(False))
    content = F.struct("data", "valor", "descricao")
    merged_df = (
        existing_df.unionByName(incoming_df.select(existing_df.columns))
        .groupBy(_TRANSACTION_KEY)
        .agg(
            F.max(
                F.struct("landed_at", "arquivo_origem", "data", "valor", "descricao")
            ).alias("latest"),
            F.min("first_landed_at").alias("first_landed_at"),
            (F.bool_or("amended") | (F.min(content) < F.max(content))).alias("amended"),
            F.bool_or("arrived").alias("arrived"),
        )
        .filter("arrived")
        .select(*_TRANSACTION_KEY, "latest.*", "first_landed_at", "amended")
    )
    run_concurrently(
        lake.spark,
        lambda: current_table.upsert(merged_df, label),
        lambda: lake.quarantine(
            f"{STATEMENTS.name}_without_id",
            bronze_df.filter("identificador IS NULL"),
            label,
        ),
    )
    return lake.publish(current_table)
