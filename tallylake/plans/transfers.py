"""Match and analyze transfers between accounts in the lake."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.dates import month_start
from tallylake.functions.money import cents, total
from tallylake.functions.values import day_first_date
from tallylake.operators.graph import connected_components, earliest_arrivals
from tallylake.operators.skew import skew_join
from tallylake.plans import ledger
from tallylake.plans.silver import clean_statements
from tallylake.storage.scratch import Scratch


def pair_transfers(bronze_df: DataFrame) -> DataFrame:
    """Return one transfer per transaction id that has exactly two offsetting legs in different accounts.

    Legs are aggregated by id instead of self-joined, so a heavily reused id cannot cause a join explosion.
    """
    legs_df = (
        bronze_df.filter("identificador IS NOT NULL")
        .select(
            "identificador",
            "account_id",
            day_first_date("data").alias("day"),
            cents("valor").alias("cents"),
        )
        .filter("day IS NOT NULL AND cents != 0")
    )
    is_sent = F.col("cents") < 0
    is_received = F.col("cents") > 0

    def get_unique_value(column: str, condition: Column) -> Column:
        """Return the value shared by all rows matching ``condition``, else null. Duplicate legs count once."""
        value = F.when(condition, F.col(column))
        return F.when(F.min(value) == F.max(value), F.min(value))

    return (
        legs_df.groupBy("identificador")
        .agg(
            get_unique_value("account_id", is_sent).alias("from_account"),
            get_unique_value("account_id", is_received).alias("to_account"),
            get_unique_value("day", is_sent).alias("sent_on"),
            get_unique_value("day", is_received).alias("received_on"),
            get_unique_value("cents", is_received).alias("cents"),
            get_unique_value("cents", is_sent).alias("sent_cents"),
        )
        .dropna()
        .filter("from_account != to_account AND cents = -sent_cents")
        .drop("sent_cents")
    )


def group_connected_accounts(
    accounts_df: DataFrame, transfers_df: DataFrame
) -> DataFrame:
    """Assign each account to a group, defined as its connected component in the transfer graph."""
    scratch = Scratch(transfers_df.sparkSession)
    edges_df = scratch.keep(
        transfers_df.groupBy(
            F.col("from_account").alias("a"), F.col("to_account").alias("b")
        ).agg(F.sum("cents").alias("cents"))
    )
    members_df = scratch.keep_if_large(
        accounts_df.selectExpr("account_id AS node", "0L AS cents")
        .union(edges_df.select("a", "cents"))
        .groupBy("node")
        .agg(F.sum("cents").alias("sent_cents"))
        .join(connected_components(edges_df, scratch), "node", "left")
        .selectExpr(
            "node AS account_id", "sent_cents", "coalesce(component, node) AS component"
        )
    )
    groups_df = members_df.groupBy("component").agg(
        F.min("account_id").alias("group_id"),
        F.count("*").alias("group_size"),
        total("sent_cents").alias("internal_cents"),
    )
    return skew_join(members_df, groups_df, ["component"]).drop(
        "component", "sent_cents"
    )


def compute_group_cash_flow(bronze_df: DataFrame, invoices_df: DataFrame) -> DataFrame:
    """Compute ledger inflows and outflows per account group and payment month, excluding internal transfers.

    Transfers within a group are reported separately as ``internal_cents``, in the month they were sent.
    Uses the null-safe ledger so that a null id does not drop all of an account's rows. ``bronze_df``
    holds the bronze statement rows and ``invoices_df`` the silver invoice rows.
    """
    transfers_df = Scratch(bronze_df.sparkSession).keep(pair_transfers(bronze_df))
    bank_df = ledger.get_bank_rows(
        clean_statements(bronze_df), invoices_df, null_safe=True, like=bronze_df
    )
    external_df = (
        skew_join(
            bank_df,
            transfers_df.select("identificador"),
            ["identificador"],
            "left_anti",
            like=bronze_df,
        )
        .unionByName(ledger.get_card_rows(invoices_df), allowMissingColumns=True)
        .select(
            "account_id", F.col("data_pgto").alias("day"), cents("valor").alias("cents")
        )
    )
    legs_df = transfers_df.selectExpr(
        "stack(2, from_account, sent_on, -cents, to_account, received_on, cents)"
    )
    entries_df = (
        external_df.withColumn("internal", F.lit(False))
        .union(legs_df.withColumn("internal", F.lit(True)))
        .dropna()
    )
    amount_exprs = {
        "in_cents": "if(internal, 0, greatest(cents, 0))",
        "out_cents": "if(internal, 0, greatest(-cents, 0))",
        "internal_cents": "if(internal, greatest(-cents, 0), 0)",
    }
    return (
        entries_df.groupBy("account_id", month_start("day").alias("month"))
        .agg(*[F.sum(F.expr(expr)).alias(name) for name, expr in amount_exprs.items()])
        .join(
            group_connected_accounts(bronze_df, transfers_df).select(
                "account_id", "group_id"
            ),
            "account_id",
        )
        .groupBy("group_id", "month")
        .agg(
            F.count("*").alias("accounts"),
            *[F.sum(name).alias(name) for name in amount_exprs]
        )
    )


def trace_transfers(
    transfers_df: DataFrame, start_date: date, origin_id: int | None = None
) -> DataFrame:
    """Find accounts reachable from ``origin_id``, with each transfer sent no earlier than the previous one arrived.

    ``origin_id`` defaults to the account with the most outgoing transfers.
    """
    spark = transfers_df.sparkSession
    scratch = Scratch(spark)
    edges_df = scratch.keep(
        transfers_df.selectExpr(
            "from_account AS node",
            "to_account AS target",
            "sent_on AS departs",
            "greatest(sent_on, received_on) AS arrives",
        )
    )
    if origin_id is None:
        origins_df = (
            edges_df.groupBy("node").count().orderBy(F.desc("count"), "node").limit(1)
        )
    else:
        origins_df = spark.range(origin_id, origin_id + 1).toDF("node")
    eligible_edges_df = edges_df.filter(F.col("departs") >= start_date)
    reachable_df = earliest_arrivals(
        eligible_edges_df, origins_df.withColumn("arrival", F.lit(start_date)), scratch
    )
    return reachable_df.selectExpr(
        "node AS account_id", "arrival AS reached_on", "hops"
    )
