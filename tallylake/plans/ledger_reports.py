"""Reports on the gold ledger."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.dates import month_index, month_start
from tallylake.functions.money import cents, total
from tallylake.functions.text import normalize_name
from tallylake.plans.silver import CARD
from tallylake.storage.scratch import Scratch

LEDGER_SUMMARY = "gold.banco_ledger_summary"


def monthly_cash_flow(ledger: DataFrame) -> DataFrame:
    """Compute inflows, outflows and the month-over-month change in net flow per account and payment month."""
    amount = F.col("cents")
    entries = ledger.select(
        "account_id",
        month_start("data_pgto").alias("month"),
        "debitocredito",
        cents("valor").alias("cents"),
    ).filter("month IS NOT NULL AND cents IS NOT NULL")
    outflow = F.when(amount < 0, -amount)
    monthly_totals = entries.groupBy("account_id", "month").agg(
        F.count("*").alias("entries"),
        total(F.when(amount > 0, amount)).alias("in_cents"),
        total(outflow).alias("out_cents"),
        total(F.when(F.col("debitocredito") == CARD, outflow)).alias("card_out_cents"),
        F.sum(amount).alias("net_cents"),
    )
    prior_month_window = (
        Window.partitionBy("account_id")
        .orderBy(month_index("month"))
        .rangeBetween(-1, -1)
    )
    return monthly_totals.withColumn(
        "change_cents", F.col("net_cents") - F.sum("net_cents").over(prior_month_window)
    )


def compute_subtotals(ledger: DataFrame) -> DataFrame:
    """Compute a cube of totals by month, source (bank or card) and direction, labeling rolled-up dimensions 'all'."""
    dimensions = ["month", "debitocredito", "tipo"]
    month = F.coalesce(
        F.substring(F.col("data").cast("string"), 1, 7), F.lit("unknown")
    )
    # Pre-aggregate per account, since the cube expands each input row into eight.
    per_account = (
        ledger.withColumns({"month": month, "cents": cents("valor")})
        .groupBy("account_id", *dimensions)
        .agg(
            F.count("*").alias("entries"),
            total("cents").alias("cents"),
            F.count_if(F.isnull("cents")).alias("unusable"),
        )
    )
    return (
        per_account.cube(*dimensions)
        .agg(
            F.sum("entries").alias("entries"),
            F.count_distinct("account_id").alias("accounts"),
            F.sum("cents").alias("total_cents"),
            F.sum("unusable").alias("unusable"),
        )
        .fillna("all", dimensions)
    )


def top_payees(ledger: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` payees by amount paid per account and year, with their share of the yearly total."""
    payments = ledger.select(
        "account_id",
        F.year("data").cast("long").alias("year"),
        normalize_name("entidade").alias("payee"),
        (-cents("valor")).alias("cents"),
    ).filter("year IS NOT NULL AND payee != '' AND cents > 0")
    group_key = ["account_id", "year"]
    payee_totals = Scratch(ledger.sparkSession).keep_if_large(
        payments.groupBy(*group_key, "payee").agg(
            F.sum("cents").alias("paid_cents"), F.count("*").alias("payments")
        )
    )
    # Spark pushes the rank limit down to each task before the shuffle. Yearly totals are aggregated
    # separately, since a window sum would send all payees of a large account to a single task.
    rank = F.row_number().over(
        Window.partitionBy(group_key).orderBy(F.desc("paid_cents"), "payee")
    )
    top_ranked = payee_totals.withColumn("place", rank).filter(F.col("place") <= top_n)
    yearly_totals = payee_totals.groupBy(group_key).agg(
        F.sum("paid_cents").alias("year_cents")
    )
    return top_ranked.join(yearly_totals, group_key).selectExpr(
        *group_key,
        "CAST(place AS bigint) AS place",
        "payee",
        "paid_cents",
        "payments",
        "paid_cents / year_cents AS share",
    )
