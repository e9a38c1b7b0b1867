"""Customer marts: RFM scores, monthly buyer movements and cohort retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    trunc,
)

from tillhouse.functions.dates import month_index
from tillhouse.functions.money import zero_if_null, safe_divide, total
from tillhouse.functions.text import non_blank
from tillhouse.operators.calendar import explode_months
from tillhouse.operators.ranking import with_quantile_scores
from tillhouse.plans.period import CLOSING_DAY
from tillhouse.plans.semantic.facts import build_orders, read_or_build_orders
from tillhouse.session import checkpoint
from tillhouse.sources.feeds import read_feed
from tillhouse.sources.lake import Lake, Layer

_SEGMENTS = ["B2B", "B2C", "ALL"]


def know_your_customer(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    as_of: date = CLOSING_DAY
) -> DataFrame:
    """Write each buyer's recency, frequency and lifetime value across channels, with RFM scores from 1 to 5.

    Scores are quintiles, so campaigns can target top or at-risk buyers. Store sales have no buyer and are excluded.
    """
    lake = Lake(spark, lake_dir)
    return lake.store(
        Layer.ANALYTICS,
        "know_your_customer",
        score_buyers(read_or_build_orders(lake, data_dir), as_of),
    )


def know_your_base(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Write monthly counts of known, active, new, retained, reactivated and lapsed buyers for B2B, B2C and overall.

    The counts show whether growth comes from acquisition or retention. A buyer counts as lapsed in the first inactive
    month after an active one.
    """
    lake = Lake(spark, lake_dir)
    movements = compute_monthly_buyer_movements(
        read_or_build_orders(lake, data_dir),
        read_feed(spark, data_dir, "master_accounts"),
    )
    return lake.store(Layer.ANALYTICS, "know_your_base", movements)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and cumulative revenue for buyer cohorts defined by first order month.

    Comparing cohorts at the same age shows whether newer buyers are retained as well as earlier ones.
    """
    return compute_cohort_retention(build_orders(spark, data_dir))


def score_buyers(orders: DataFrame, as_of: date = CLOSING_DAY) -> DataFrame:
    """Compute RFM scores for each buyer with an order before ``as_of``. A score of 5 is the top quintile."""
    buyer_metrics = (
        orders.filter(isnotnull("buyer_id") & (col("order_date") < as_of))
        .groupBy("buyer_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            date_diff(lit(as_of), F.max("order_date")).alias("recency_days"),
            count("*").alias("order_count"),
            count_distinct("channel_code").cast("int").alias("channel_count"),
            total("amount_eur").alias("lifetime_value_eur"),
        )
    )
    measures = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "monetary_score": col("lifetime_value_eur"),
    }
    return with_quantile_scores(buyer_metrics, measures, levels=5)


def compute_monthly_buyer_movements(
    orders: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Count buyer movements by month and segment, filling missing combinations with zeros."""
    b2b_buyers = accounts.select(
        non_blank("account_id").alias("buyer_id"), lit("B2B").alias("segment")
    ).distinct()
    month_idx = month_index("order_month")
    month_gap = month_idx - lag(month_idx).over(
        Window.partitionBy("buyer_id").orderBy("order_month")
    )
    counts = checkpoint(
        _aggregate_by_buyer_month(orders)
        .withColumn("gap", month_gap)
        .join(b2b_buyers, "buyer_id", "left")
        .fillna({"segment": "B2C"})
        .withColumn("segment", explode(array("segment", lit("ALL"))))
        .groupBy("order_month", "segment")
        .agg(
            count("*").alias("active_buyers"),
            count_if(isnull("gap")).alias("new_buyers"),
            count_if(col("gap") == 1).alias("retained_buyers"),
            count_if(col("gap") > 1).alias("reactivated_buyers"),
        )
    )
    month_spine = counts.agg(
        F.min("order_month").alias("first"), F.max("order_month").alias("last")
    ).select(
        explode_months("first", "last").alias("order_month"),
        explode(lit(_SEGMENTS)).alias("segment"),
    )
    segment_window = Window.partitionBy("segment").orderBy("order_month")
    return (
        month_spine.join(counts, month_spine.columns, "left")
        .fillna(0)
        .select(
            *month_spine.columns,
            F.sum("new_buyers").over(segment_window).alias("known_buyers"),
            *counts.drop(*month_spine.columns).columns,
            (
                lag("active_buyers", default=0).over(segment_window)
                - col("retained_buyers")
            ).alias("lapsed_buyers"),
        )
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Return one row per cohort and month, from the cohort's first month through the last month with any order."""
    cohort_month = F.min("order_month").over(Window.partitionBy("buyer_id"))
    activity = checkpoint(
        _aggregate_by_buyer_month(orders)
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", "order_month")
        .agg(
            count("*").alias("active_buyers"), F.sum("revenue_eur").alias("revenue_eur")
        )
    )
    cohorts = activity.filter(col("order_month") == col("cohort_month")).select(
        "cohort_month",
        col("active_buyers").alias("cohort_size"),
        activity.agg(F.max("order_month")).scalar().alias("last_month"),
    )
    month_spine = cohorts.withColumn(
        "order_month", explode_months("cohort_month", "last_month")
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy("order_month")
    return month_spine.join(activity, ["cohort_month", "order_month"], "left").select(
        "cohort_month",
        (month_index("order_month") - month_index("cohort_month")).alias(
            "months_since"
        ),
        "cohort_size",
        zero_if_null("active_buyers").alias("active_buyers"),
        safe_divide(zero_if_null("active_buyers"), "cohort_size").alias("retention"),
        zero_if_null(F.sum("revenue_eur").over(cumulative_window)).alias(
            "cumulative_revenue_eur"
        ),
    )


def _aggregate_by_buyer_month(orders: DataFrame) -> DataFrame:
    """Sum revenue by buyer and month, limiting downstream per-buyer window partitions to one row per month."""
    return (
        orders.dropna(subset=["buyer_id", "order_date"])
        .groupBy("buyer_id", trunc("order_date", "month").alias("order_month"))
        .agg(F.sum("amount_eur").alias("revenue_eur"))
    )
