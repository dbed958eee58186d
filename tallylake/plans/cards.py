"""Card invoice jobs: debt, installments, subscriptions, refunds and unusual purchases.

Window functions run on data pre-aggregated by day or month, so window partition sizes are bounded
by the date range, regardless of how many rows an account or merchant has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.dates import month_index, month_start
from tallylake.functions.money import cents, total
from tallylake.functions.text import SEPARATOR, due_date, merchant
from tallylake.operators.incremental import unseen, prune_by_range
from tallylake.operators.skew import skew_join
from tallylake.plans.ledger import PAYMENT_RECEIVED, get_card_rows, get_invoice_payments

# 'merchant - k/n': installment k of n.
_INSTALLMENT_PATTERN = rf"(?s)\A(.*){SEPARATOR}([0-9]{{1,2}})/([0-9]{{1,2}})\z"


def purchases(bronze: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Return distinct purchases as (account_id, date, title, cents), excluding those already in ``known``."""
    valid = _filter_valid_purchases(bronze).select(
        "account_id", "date", "title", "cents"
    )
    return (
        valid.distinct()
        if known is None
        else unseen(valid, prune_by_range(known, valid, "date"), valid.columns)
    )


def collapsed_purchases(bronze: DataFrame) -> DataFrame:
    """Find identical purchases within a single invoice delivery, which the silver layer deduplicates."""
    purchase_key = ["account_id", "due_date", "date", "title", "cents"]
    return (
        _filter_valid_purchases(bronze)
        .withColumn("due_date", due_date("arquivo_origem"))
        .groupBy(*purchase_key, "arquivo_origem", "landed_at")
        .count()
        .filter("count > 1 AND due_date IS NOT NULL")
        .groupBy(purchase_key)
        .agg(F.max("count").alias("purchases"))
        .selectExpr("*", "cents * (purchases - 1) AS hidden_cents")
    )


def reconcile_invoices(statements: DataFrame, invoices: DataFrame) -> DataFrame:
    """Reconcile invoiced amounts against bank payments per account and month."""
    outflow_cents = -cents("valor")
    charges = get_card_rows(invoices).select(
        "account_id",
        month_start("data_pgto").alias("month"),
        outflow_cents.alias("billed"),
    )
    payments = get_invoice_payments(statements).select(
        "account_id", "month", outflow_cents.alias("paid")
    )
    billed, paid = F.sum("billed"), F.sum("paid")
    status = (
        F.when(F.isnull(billed), "no_invoice")
        .when(F.isnull(paid), "unpaid")
        .when(paid < billed, "underpaid")
        .when(paid > billed, "overpaid")
        .otherwise("settled")
    )
    return (
        charges.unionByName(payments, allowMissingColumns=True)
        .filter("month IS NOT NULL AND coalesce(billed, paid) IS NOT NULL")
        .groupBy("account_id", "month")
        .agg(
            total("billed").alias("billed_cents"),
            total("paid").alias("paid_cents"),
            F.count("paid").alias("payments"),
            status.alias("status"),
        )
    )


def debt_by_month(invoices: DataFrame) -> DataFrame:
    """Compute the amount purchased, the amount due and the balance not yet due per account and month."""
    charges = (
        get_card_rows(invoices)
        .withColumn("charge", -cents("valor"))
        .dropna(subset=["data", "data_pgto", "charge"])
    )
    zero = F.expr("0L")
    unpivoted = F.stack(
        F.lit(2),
        month_start("data"),
        "charge",
        zero,
        month_start("data_pgto"),
        zero,
        "charge",
    )
    monthly_totals = (
        charges.select("account_id", unpivoted.alias("month", "bought", "due"))
        .groupBy("account_id", "month")
        .agg(F.sum("bought").alias("bought_cents"), F.sum("due").alias("due_cents"))
    )
    cumulative_window = Window.partitionBy("account_id").orderBy("month")
    return monthly_totals.withColumn(
        "open_cents", F.sum(F.expr("bought_cents - due_cents")).over(cumulative_window)
    )


def installment_plans(invoices: DataFrame) -> DataFrame:
    """Group installments into plans by first billing month and compute each plan's remaining balance."""
    candidates = invoices.filter(F.col("descricao").contains("/"))
    installments = candidates.select(
        "account_id",
        "data_pgto",
        F.regexp_extract("descricao", _INSTALLMENT_PATTERN, 1).alias("merchant"),
        F.regexp_extract("descricao", _INSTALLMENT_PATTERN, 2)
        .try_cast("int")
        .alias("number"),
        F.regexp_extract("descricao", _INSTALLMENT_PATTERN, 3)
        .try_cast("long")
        .alias("installments"),
        (-cents("valor")).alias("cents"),
    ).filter(
        "data_pgto IS NOT NULL AND cents > 0 AND number BETWEEN 1 AND installments"
    )
    plan_key = ["account_id", "merchant", "installments", "first_month"]
    last_number = F.max("number").cast("long")
    return (
        installments.withColumn(
            "first_month", F.add_months(month_start("data_pgto"), 1 - F.col("number"))
        )
        .groupBy(*plan_key, "number")
        .agg(F.sum("cents").alias("cents"))
        .groupBy(plan_key)
        .agg(
            last_number.alias("last_number"),
            (last_number - F.count("*")).alias("missing_numbers"),
            F.sum("cents").alias("billed_cents"),
            (F.max_by("cents", "number") * (F.col("installments") - last_number)).alias(
                "remaining_cents"
            ),
        )
    )


def installment_schedule(invoices: DataFrame) -> DataFrame:
    """Project the installments due on each account's open plans for the months after its latest invoice."""
    latest_due_dates = invoices.groupBy("account_id").agg(
        F.max("data_pgto").alias("latest_due")
    )
    return (
        installment_plans(invoices)
        .filter("last_number < installments")
        .withColumn(
            "number", F.explode(F.sequence(F.col("last_number") + 1, "installments"))
        )
        .groupBy(
            "account_id",
            F.add_months("first_month", (F.col("number") - 1).cast("int")).alias(
                "month"
            ),
        )
        .agg(
            F.count("*").alias("plans"),
            F.sum(F.expr("remaining_cents div (installments - last_number)")).alias(
                "due_cents"
            ),
        )
        .join(latest_due_dates, "account_id")
        .filter("month > latest_due")
        .drop("latest_due")
    )


def recurring_charges(purchase_rows: DataFrame, min_months: int = 3) -> DataFrame:
    """Find charges with the same account, title and amount in consecutive months, skipping titles with ``SEPARATOR``."""
    charge_key = ["account_id", "title", "cents"]
    monthly_charges = (
        purchase_rows.filter(~F.col("title").contains(SEPARATOR))
        .groupBy(*charge_key, month_index("date").alias("month"))
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("charges"),
        )
    )
    # Gaps and islands: month index minus row number is constant within a run of consecutive months.
    island_id = F.col("month") - F.row_number().over(
        Window.partitionBy(charge_key).orderBy("month")
    )
    return (
        monthly_charges.withColumn("run", island_id)
        .groupBy(*charge_key, "run")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.count("*").alias("months"),
            F.sum("charges").alias("charges"),
        )
        .filter(F.col("months") >= min_months)
        .drop("run")
    )


def flag_unusual_purchases(
    bronze: DataFrame,
    lookback_days: int = 90,
    min_history: int = 10,
    multiplier: int = 5,
) -> DataFrame:
    """Return purchases above ``multiplier`` times the account's mean purchase over the prior ``lookback_days``."""
    purchase_rows = purchases(bronze)
    day_key = ["account_id", "date"]
    window = (
        Window.partitionBy("account_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-lookback_days, -1)
    )
    # Integer division is safe here: an integer exceeds a quotient if and only if it exceeds its floor.
    is_unusual = F.expr(
        f"cents > (CAST(history_cents AS decimal(20,0)) * {multiplier}) div history_purchases"
    )
    unusual_days = (
        purchase_rows.groupBy(day_key)
        .agg(
            F.count("*").alias("purchases"),
            F.sum("cents").alias("spent"),
            F.max("cents").alias("cents"),
        )
        .withColumns(
            {
                "history_purchases": F.sum("purchases").over(window),
                "history_cents": F.sum("spent").over(window),
            }
        )
        .filter((F.col("history_purchases") >= min_history) & is_unusual)
        .select(*day_key, "history_purchases", "history_cents")
    )
    return skew_join(purchase_rows, unusual_days, day_key, "inner", like=bronze).filter(
        is_unusual
    )


def match_refunds(bronze: DataFrame, lookback_days: int = 60) -> DataFrame:
    """Match each refund to the latest unmatched purchase with the same account, merchant and amount.

    Matching is LIFO, so a refund pairs with the previous entry at the same stack depth. The purchase
    must be at most ``lookback_days`` old. This check can run last because an expired purchase, and
    every purchase below it on the stack, is also too old for all later refunds.
    """
    entries = (
        bronze.filter(F.col("title") != PAYMENT_RECEIVED)
        .select(
            "account_id",
            merchant("title").alias("merchant"),
            "date",
            cents("amount").alias("signed"),
        )
        .filter("date IS NOT NULL AND signed != 0")
        .selectExpr(
            "account_id",
            "merchant",
            "abs(signed) AS cents",
            "date",
            "signed < 0 AS is_refund",
        )
        .distinct()
    )
    match_key = ["account_id", "merchant", "cents"]
    order_by = ["date", "is_refund"]
    depth_after = F.sum(F.expr("if(is_refund, -1, 1)")).over(
        Window.partitionBy(match_key).orderBy(order_by)
    )
    candidate_date = F.lag("date").over(
        Window.partitionBy(*match_key, "depth").orderBy(order_by)
    )
    return (
        entries.withColumn("depth", depth_after + F.col("is_refund").cast("int"))
        .withColumn("partner", candidate_date)
        .filter("is_refund")
        .select(
            *match_key,
            F.col("date").alias("refund_date"),
            F.when(
                F.datediff("date", "partner") <= lookback_days, F.col("partner")
            ).alias("purchase_date"),
        )
    )


def _filter_valid_purchases(bronze: DataFrame) -> DataFrame:
    return bronze.withColumn("cents", cents("amount")).filter(
        "date IS NOT NULL AND title IS NOT NULL AND cents > 0"
    )
