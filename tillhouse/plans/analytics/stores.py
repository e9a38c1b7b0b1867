"""Store analytics: sales by local hour, receipt quantiles and sales during promotions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    from_utc_timestamp,
    percentile_approx,
    when,
)

from tillhouse.functions.dates import iso_weekday, utc_day, utc_hour
from tillhouse.functions.money import total
from tillhouse.operators.frames import labelled_union, union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.temporal import split_into_disjoint_spans, interval_join
from tillhouse.session import checkpoint
from tillhouse.sources.feeds import read_feed, read_latest

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def local_trading_hours(
    spark: SparkSession, data_dir: str, *, zone: str = "Europe/Berlin"
) -> DataFrame:
    """Aggregate receipt counts and sales by store, local weekday and local hour, accounting for daylight saving time.

    Staff rosters use local time, which shifts relative to UTC twice a year.
    """
    receipts = read_latest(spark, data_dir, "pos_receipts").dropna(
        subset=["transaction_ts"]
    )
    # Apply the time zone offset so that the UTC helpers return the local date and hour.
    local_ts = from_utc_timestamp("transaction_ts", zone)
    return (
        receipts.withColumns(
            {"local_date": utc_day(local_ts), "local_hour": utc_hour(local_ts)}
        )
        .groupBy(
            "store_id", iso_weekday("local_date").alias("local_weekday"), "local_hour"
        )
        .agg(
            count("*").alias("receipt_count"),
            count_distinct("local_date").alias("trading_days"),
            total("total_amount").alias("total_amount"),
        )
    )


def approx_receipt_quantiles(
    spark: SparkSession, data_dir: str, *, accuracy: int = 1000
) -> DataFrame:
    """Estimate the median and upper percentiles of receipt totals per store and overall.

    Each estimate is an actual receipt total, with a relative rank error of at most ``1 / accuracy``.
    """
    receipts = read_latest(spark, data_dir, "pos_receipts").dropna(
        subset=["total_amount"]
    )
    totals = checkpoint(receipts.select("store_id", "total_amount"))
    totals = labelled_union({"store": totals, "all": totals.drop("store_id")}, "grain")
    group_keys = ["grain", "store_id"]
    amount_as_double = col("total_amount").cast("double")
    quantiles = percentile_approx(amount_as_double, list(_QUANTILES.values()), accuracy)
    estimates = totals.groupBy(*group_keys).agg(quantiles.alias("at"))
    # The sketch uses doubles, so map each estimate back to an original decimal total that casts to the same value.
    decimal_quantiles = (
        F.min(when(amount_as_double == col("at")[index], col("total_amount"))).alias(
            name
        )
        for index, name in enumerate(_QUANTILES)
    )
    totals_with_estimates = lookup_join(totals, estimates, group_keys, nulls_match=True)
    return totals_with_estimates.groupBy(*group_keys).agg(
        count("*").alias("receipt_count"), *decimal_quantiles
    )


def promotion_window_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate store receipts during each promotion, and count those issued while no other promotion was active.

    Receipts are pre-aggregated over disjoint time spans, each with a fixed set of active promotions. Only those
    aggregates are joined to promotions, which avoids receipt-level fan-out when promotions overlap.
    """
    promotions = read_feed(spark, data_dir, "dated_rules").filter(
        col("rule_kind") == "promotion"
    )
    promotion_spans = checkpoint(
        split_into_disjoint_spans(
            promotions.select("rule_id", "start_ts", "end_ts"), [], "start_ts", "end_ts"
        )
    )
    spans = promotion_spans.groupBy("span_start", "span_end").agg(
        (count("*") == 1).alias("is_sole")
    )

    receipts = read_latest(spark, data_dir, "pos_receipts")
    span_sales = (
        interval_join(receipts, spans, [], "transaction_ts", "span_start", "span_end")
        .groupBy("span_start", "is_sole", "store_id")
        .agg(count("*").alias("receipts"), F.sum("total_amount").alias("amount"))
    )
    promotion_sales = lookup_join(
        span_sales,
        promotion_spans.select("span_start", "rule_id"),
        ["span_start"],
        "inner",
    )
    return (
        union_all([promotions.select("rule_id", "promo_code"), promotion_sales])
        .groupBy("rule_id")
        .agg(
            F.max("promo_code").alias("promo_code"),
            total("receipts").alias("receipt_count"),
            count_distinct("store_id").alias("store_count"),
            total("amount").alias("total_amount"),
            total(when(col("is_sole"), col("receipts"))).alias("sole_receipts"),
        )
    )
