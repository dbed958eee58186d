"""Anomaly detection on daily account activity.

The daily signals are the entry count, inflows and outflows for bank and card, and bank flows by
transaction type, since an amount that is normal for a salary may be anomalous for a transfer.
For each account and signal, the baseline level is the median log value over days with that signal, and
the spread is derived from the interquartile range, so both are robust to outliers. Estimates for accounts
with little history are shrunk toward the average across accounts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions.money import cents, total
from tallylake.functions.text import SEPARATOR
from tallylake.operators.skew import skew_join
from tallylake.plans.ledger import INVOICE_PAYMENT, get_card_rows
from tallylake.plans.silver import BANK
from tallylake.storage.lake import Lake
from tallylake.storage.scratch import Scratch

PROFILES_TABLE = "models.account_profiles"

ANOMALY_THRESHOLD = 3.5
# Weight of the cross-account prior, in days of observations. Accounts differ more in level than in spread.
_PRIOR_DAYS = {"level": 1, "spread": 10}
# Spreads estimated from fewer days than this are too noisy to include in the prior.
_MIN_DAYS_FOR_SPREAD = 5
# Without a floor, any deviation from a constant signal would get an unbounded score.
_MIN_SPREAD = 0.3
# Interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349
_REPORTED_SIGNALS = ("entries", "bank_in_cents", "bank_out_cents", "card_out_cents")


def score_accounts(
    lake: Lake, statements_df: DataFrame, invoices_df: DataFrame
) -> DataFrame:
    """Fit and save account profiles from silver rows, then score every active day against them.

    Invoice payments are excluded because they are large, recurring, and double-count the card rows.
    """
    scratch = Scratch(lake.spark)
    bank_df = statements_df.filter(~F.col("descricao").eqNullSafe(INVOICE_PAYMENT))
    signals_df = scratch.keep(
        compute_daily_signals(
            bank_df.unionByName(get_card_rows(invoices_df), allowMissingColumns=True)
        )
    )
    return score_days(
        signals_df, lake.overwrite(PROFILES_TABLE, fit_profiles(signals_df, scratch))
    )


def compute_daily_signals(entries_df: DataFrame) -> DataFrame:
    """Aggregate silver entries into (account_id, day, signal, value) rows."""
    amount = F.col("cents")
    is_bank = F.col("debitocredito") == BANK
    source = F.when(is_bank, "bank").otherwise("card")
    direction = F.when(amount < 0, "out").otherwise("in")
    flow_signal = F.concat_ws("_", source, direction, F.lit("cents"))
    txn_type_signal = F.when(
        is_bank,
        F.concat(
            flow_signal, F.lit(": "), F.substring_index("descricao", SEPARATOR, 1)
        ),
    )
    signals = F.stack(
        F.lit(3),
        F.lit("entries"),
        F.expr("1L"),
        flow_signal,
        F.abs(amount),
        txn_type_signal,
        F.abs(amount),
    )
    return (
        entries_df.withColumn("cents", cents("valor"))
        .filter("data IS NOT NULL AND cents != 0")
        .select(
            "account_id", F.col("data").alias("day"), signals.alias("signal", "value")
        )
        .filter("signal IS NOT NULL")
        .groupBy("account_id", "day", "signal")
        .agg(F.sum("value").alias("value"))
    )


def fit_profiles(signals_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the log-scale baseline for each account and signal as (account_id, signal, days, level, spread)."""
    # Each group has one value per day, so its size is bounded by the date range.
    quartiles = F.percentile(F.log1p("value"), [0.25, 0.5, 0.75])
    account_stats_df = scratch.keep_if_large(
        signals_df.groupBy("account_id", "signal").agg(
            F.count("*").alias("days"),
            quartiles[1].alias("level"),
            ((quartiles[2] - quartiles[0]) / _NORMAL_IQR).alias("spread"),
        )
    )
    priors_df = account_stats_df.groupBy("signal").agg(
        F.avg("level").alias("typical_level"),
        F.avg(F.when(F.col("days") >= _MIN_DAYS_FOR_SPREAD, F.col("spread"))).alias(
            "typical_spread"
        ),
    )
    return skew_join(
        account_stats_df, priors_df.fillna(1.0, "typical_spread"), ["signal"]
    ).select(
        "account_id",
        "signal",
        "days",
        _shrink_to_prior("level").alias("level"),
        F.greatest(_shrink_to_prior("spread"), F.lit(_MIN_SPREAD)).alias("spread"),
    )


def score_days(signals_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Compute each account's daily ``score``: the highest robust z-score among its signals, floored at 0.

    ``reason`` names that signal, with its ``observed`` and baseline (``usual``) values. All three are null if the score is 0.
    """
    z_score = F.round((F.log1p("value") - F.col("level")) / F.col("spread"), 3)
    baseline = F.rint(F.expm1("level")).cast("long")
    deviation = F.struct(
        z_score.alias("score"),
        F.col("signal").alias("reason"),
        F.col("value").alias("observed"),
        baseline.alias("usual"),
    )
    return (
        signals_df.join(profiles_df, ["account_id", "signal"])
        .groupBy("account_id", "day")
        .agg(
            *[
                total(F.when(F.col("signal") == name, F.col("value"))).alias(name)
                for name in _REPORTED_SIGNALS
            ],
            F.max(deviation).alias("worst"),
        )
        .selectExpr(
            "account_id",
            "day",
            *_REPORTED_SIGNALS,
            "greatest(worst.score, 0D) AS score",
            *[
                f"if(worst.score > 0, worst.{name}, null) AS {name}"
                for name in ("reason", "observed", "usual")
            ],
            f"worst.score >= {ANOMALY_THRESHOLD} AS flagged",
        )
    )


def _shrink_to_prior(stat_col: str) -> Column:
    """Shrink an account's statistic toward the cross-account prior, weighted by its number of observed days."""
    days = F.col("days")
    prior_days = _PRIOR_DAYS[stat_col]
    return (F.col(stat_col) * days + F.col(f"typical_{stat_col}") * prior_days) / (
        days + prior_days
    )
