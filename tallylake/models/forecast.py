"""Forecast next month's bank outflow for each account.

Monthly outflow varies widely around a slowly drifting level, and the noise is multiplicative rather
than additive. The forecast therefore works in log space and averages two estimates of that level: the
median, which is robust to outlier months, and an exponentially weighted mean that favors recent months.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.functions.dates import month_index
from tallylake.plans.statements import filter_dated_amounts
from tallylake.storage.lake import Lake

FORECASTS_TABLE = "gold.outflow_forecasts"
ERRORS_TABLE = "models.outflow_forecast_errors"

HALF_LIFE_MONTHS = 6


def forecast_outflow(statements: DataFrame, month: date) -> DataFrame:
    """Return the latest, forecast and actual (if known) outflow of each account with outflow before ``month``."""
    age = month_index(F.lit(month)) - month_index("data")
    monthly_outflow = (
        filter_dated_amounts(statements)
        .filter("cents < 0")
        .groupBy("account_id", age.alias("age"))
        .agg((-F.sum("cents")).alias("outflow"))
    )
    past_age = F.when(F.col("age") > 0, F.col("age"))
    log_outflow = F.when(F.col("age") > 0, F.log1p("outflow"))
    weight = F.pow(0.5, past_age / HALF_LIFE_MONTHS)
    median = F.median(log_outflow)
    weighted_mean = F.coalesce(
        F.try_divide(F.sum(log_outflow * weight), F.sum(weight)), median
    )
    return (
        monthly_outflow.groupBy("account_id")
        .agg(
            F.min_by("outflow", past_age).alias("last_cents"),
            F.max(F.when(F.col("age") == 0, F.col("outflow"))).alias("actual_cents"),
            F.round(F.expm1((median + weighted_mean) / 2))
            .cast("long")
            .alias("forecast_cents"),
        )
        .filter("last_cents IS NOT NULL")
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute log error of the forecast and of a naive last-month baseline."""
    return forecasts.selectExpr(
        "count(actual_cents) AS accounts",
        "avg(abs(log1p(forecast_cents) - log1p(actual_cents))) AS forecast_error",
        "avg(abs(log1p(last_cents) - log1p(actual_cents))) AS last_month_error",
    )


def publish_forecast(lake: Lake, statements: DataFrame, month: date) -> DataFrame:
    """Write the forecasts for ``month`` and report both error metrics in ``ERRORS_TABLE``."""
    forecasts = lake.overwrite(FORECASTS_TABLE, forecast_outflow(statements, month))
    lake.report(ERRORS_TABLE, compute_forecast_errors(forecasts))
    return forecasts
