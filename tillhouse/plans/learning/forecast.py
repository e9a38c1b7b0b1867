"""Forecast daily receipt counts per store from a weekday baseline and the recent chain-wide trend."""

from datetime import date, timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_diff,
    least,
    lit,
    median,
    min_by,
    percentile,
    try_divide,
    weekday,
    when,
)

from tillhouse.functions.money import zero_if_null
from tillhouse.operators.calendar import explode_days
from tillhouse.plans.learning.linear_model import LEARNED_DECIMALS
from tillhouse.session import checkpoint
from tillhouse.sources.feeds import read_latest
from tillhouse.sources.lake import Lake, Layer

# Half-life of the exponential decay applied to history in the weekday baseline.
_HALF_LIFE_DAYS = 42
# Prior weight of the chain-wide weekly seasonality, in weeks of a store's own history.
_CHAIN_WEEKS = 4
# Candidate half-lives, in days, for the chain-wide trend factor.
_TREND_HALF_LIVES = (2, 4, 7, 14, 28, 56)


def store_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    first_day: date = date(2025, 6, 17),
    days: int = 14,
) -> DataFrame:
    """Forecast each store's receipt counts from ``first_day``, alongside actuals and a seasonal naive forecast.

    The naive forecast repeats the last observed week. Error metrics for both forecasts are written as a report.
    """
    receipts = read_latest(spark, data_dir, "pos_receipts").select(
        "store_id", col("business_date").alias("day")
    )
    daily_counts = checkpoint(
        receipts.dropna().groupBy("store_id", "day").agg(count("*").alias("receipts"))
    )
    forecast = checkpoint(forecast_receipts(daily_counts, first_day, days))
    Lake(spark, lake_dir).table(Layer.REPORTS, "store_demand_forecast").replace_all(
        compute_forecast_errors(forecast)
    )
    return forecast


def forecast_receipts(daily_counts: DataFrame, first_day: date, days: int) -> DataFrame:
    """Forecast from ``receipts`` per store and ``day`` before ``first_day``. Later counts serve only as actuals."""
    history = checkpoint(_build_daily_demand(daily_counts, first_day))
    weekday_baseline = checkpoint(_compute_weekday_baseline(history))
    trend_factor = _estimate_chain_trend_factor(
        history.join(weekday_baseline, ["store_id", "weekday"]), days
    )
    return (
        weekday_baseline.withColumn(
            "day",
            explode_days(lit(first_day), lit(first_day + timedelta(days=days - 1))),
        )
        .where(weekday("day") == col("weekday"))
        .join(daily_counts, ["store_id", "day"], "left")
        .select(
            "store_id",
            col("day").alias("forecast_date"),
            zero_if_null("receipts").alias("actual_receipts"),
            "naive_receipts",
            F.round(col("usual") * trend_factor, LEARNED_DECIMALS).alias(
                "forecast_receipts"
            ),
        )
    )


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the root mean squared error (RMSE) of the model and naive forecasts."""
    return forecast.selectExpr(
        "sqrt(avg(pow(forecast_receipts - actual_receipts, 2))) AS forecast_rmse",
        "sqrt(avg(pow(naive_receipts - actual_receipts, 2))) AS naive_rmse",
    )


def _build_daily_demand(daily_counts: DataFrame, first_day: date) -> DataFrame:
    """Build a zero-filled daily series from each store's first receipt, covering at least the last week.

    ``demand`` is the training target: the receipt count, with high outliers replaced by the store's weekday median.
    """
    p90_receipts = percentile("receipts", 0.9).over(Window.partitionBy("store_id"))
    weekday_median = median("receipts").over(
        Window.partitionBy("store_id", weekday("day"))
    )
    demand = when(col("receipts") > 2 * (p90_receipts + 1), weekday_median).otherwise(
        col("receipts")
    )
    history_start = least(F.min("day"), lit(first_day - timedelta(days=7)))
    return (
        daily_counts.where(col("day") < first_day)
        .groupBy("store_id")
        .agg(
            explode_days(history_start, lit(first_day - timedelta(days=1))).alias("day")
        )
        .join(daily_counts, ["store_id", "day"], "left")
        .fillna({"receipts": 0})
        .withColumns(
            {
                "demand": demand,
                "weekday": weekday("day"),
                "age": date_diff(lit(first_day), "day"),
            }
        )
    )


def _compute_weekday_baseline(history: DataFrame) -> DataFrame:
    """Compute the baseline (``usual``) and most recent receipt counts per store and weekday.

    Each store's weighted weekday mean is shrunk towards its overall level times the chain-wide seasonal factor, which
    stabilizes the estimates for small and new stores.
    """
    weight = F.pow(0.5, col("age") / _HALF_LIFE_DAYS)
    weekday_stats = history.groupBy("store_id", "weekday").agg(
        F.sum(weight * col("demand")).alias("seen"),
        F.sum(weight).alias("weeks"),
        min_by("receipts", "age").alias("naive_receipts"),
    )
    store_window = Window.partitionBy("store_id")
    weekday_stats = weekday_stats.withColumn(
        "level", F.sum("seen").over(store_window) / F.sum("weeks").over(store_window)
    )
    seasonal_factor = zero_if_null(
        try_divide(F.sum("seen"), F.sum(col("level") * col("weeks")))
    )
    seasonality = weekday_stats.groupBy("weekday").agg(seasonal_factor.alias("factor"))
    baseline = (col("seen") + _CHAIN_WEEKS * col("level") * col("factor")) / (
        col("weeks") + _CHAIN_WEEKS
    )
    with_seasonality = weekday_stats.join(broadcast(seasonality), "weekday")
    return with_seasonality.select(
        "store_id", "weekday", "naive_receipts", baseline.alias("usual")
    )


def _estimate_chain_trend_factor(history: DataFrame, days: int) -> float:
    """Estimate the ratio of recent demand to the baseline from chain-wide daily totals.

    A real shift shows within days in a large chain, while short-term changes in a small chain are mostly noise. The
    smoothing half-life is therefore chosen by backtesting on the chain's own history.
    """
    daily_totals = history.groupBy("day").agg(
        F.sum("demand").alias("demand"), F.sum("usual").alias("usual")
    )
    totals_pdf = daily_totals.toPandas().sort_values("day")
    if totals_pdf.empty:
        return 1.0

    def compute_trend(half_life: int) -> pd.Series:
        return (
            totals_pdf.demand.ewm(halflife=half_life).mean()
            / totals_pdf.usual.ewm(halflife=half_life).mean()
        )

    def sum_squared_errors(trend: pd.Series) -> float:
        return sum(
            ((totals_pdf.demand - trend.shift(horizon) * totals_pdf.usual) ** 2).sum()
            for horizon in range(1, days + 1)
        )

    return float(
        min(map(compute_trend, _TREND_HALF_LIVES), key=sum_squared_errors)
        .fillna(1.0)
        .iloc[-1]
    )
