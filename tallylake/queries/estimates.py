"""Queries based on sketches and ML models, which have no exact SQL equivalent."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallylake.functions.values import LONG_TYPE, cast_from_text
from tallylake.models import anomalies, categories, counterparties, forecast, segments
from tallylake.plans import sketches
from tallylake.queries.tables import (
    card_purchases,
    get_cleaned_invoices,
    get_cleaned_statements,
)
from tallylake.sources.inputs import read_input
from tallylake.storage.lake import Lake


def approx_distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counterparties, accounts and transactions per month and year from stored sketches.

    Distinct counts are not additive, but monthly sketches can be merged, so longer periods do not need to
    rescan the rows.
    """
    monthly_sketches_df = sketches.build_monthly_sketches(
        get_cleaned_statements(spark, data_dir)
    )
    return sketches.estimate_distinct_by_period(
        Lake.fresh(spark).overwrite(sketches.MONTHLY_SKETCHES, monthly_sketches_df)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of card purchase amounts per month.

    Using a sketch avoids sorting each month's purchases. Every estimate is an actual purchase amount.
    """
    return sketches.estimate_amount_quantiles(card_purchases(spark, data_dir))


def approx_hot_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers that account for at least 0.5% of movement changes.

    These are the hot keys for every job on this feed. They are detected without computing a count for every customer.
    """
    changes_df = read_input(spark, data_dir, "movement_changes")
    customer_ids_df = changes_df.select(
        cast_from_text("cliente_id", LONG_TYPE).alias("cliente_id")
    )
    return sketches.find_heavy_hitters(customer_ids_df, "cliente_id").toDF(
        "cliente_id", "changes", "total_changes"
    )


def merchant_category_model(
    spark: SparkSession, data_dir: str, test_from: datetime = datetime(2024, 10, 1)
) -> DataFrame:
    """Predict each merchant's spending category with a model trained on labels from before ``test_from``.

    Labels from account holders are sparse and sometimes inconsistent. Later labels are held out to measure
    the model's accuracy.
    """
    labels_df, invoices_df = (
        read_input(spark, data_dir, name)
        for name in ("merchant_labels", "invoice_rows")
    )
    return categories.categorize(Lake.fresh(spark), labels_df, invoices_df, test_from)


def category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate card spending by account, month and predicted merchant category.

    Purchases from uncategorized merchants are grouped under '(unknown)', so the totals are complete.
    """
    return categories.spending_by_category(
        card_purchases(spark, data_dir), merchant_category_model(spark, data_dir)
    )


def spend_forecast(
    spark: SparkSession, data_dir: str, month: date = date(2024, 12, 1)
) -> DataFrame:
    """Forecast each account's bank outflow for ``month`` from the preceding months.

    The previous month's outflow and the actual outflow are included to show whether the forecast beats a
    naive baseline.
    """
    return forecast.publish_forecast(
        Lake.fresh(spark), get_cleaned_statements(spark, data_dir), month
    )


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase features for each card account and cluster the accounts into five segments.

    The features are purchase frequency, purchase amount and installment share. The centroids are persisted so
    that new accounts can be assigned to a segment.
    """
    return segments.segment_accounts(Lake.fresh(spark), card_purchases(spark, data_dir))


def counterparty_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the counterparties in each account's transfers to customers.

    Banks truncate names and change their case, and customers can share a name. Each match has a confidence
    score, and a name that matches several customers equally well is reported as ambiguous.
    """
    customers_df = read_input(spark, data_dir, "customer_snapshots")
    return counterparties.resolve_counterparties(
        get_cleaned_statements(spark, data_dir), customers_df
    )


def account_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account's active days by their deviation from that account's baseline.

    The highest scores are flagged for manual review, each with its most anomalous signal and that signal's
    baseline value.
    """
    statements_df = get_cleaned_statements(spark, data_dir)
    invoices_df = get_cleaned_invoices(spark, data_dir)
    return anomalies.score_accounts(Lake.fresh(spark), statements_df, invoices_df)
