"""Approximate distinct order and buyer counts for any period, computed from compact daily sketches.

Theta sketches retain the smallest hashes of a set, so estimates are unaffected by row order or duplicates, and counts
are exact at low cardinality.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
)

from tillhouse.functions.dates import utc_day
from tillhouse.functions.money import total
from tillhouse.functions.text import non_blank
from tillhouse.operators.frames import labelled_union
from tillhouse.sources.feeds import read_feed
from tillhouse.sources.lake import Lake, Layer

# 2^14 hashes take 128 KiB and give a standard error of 0.8%.
_SKETCH_BITS = 14


def approx_distinct_orders(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Write daily sketches of web shop order lines and estimate distinct orders and buyers by day, month and overall.

    Daily distinct counts are not additive, but sketches can be merged without rescanning the order lines.
    """
    daily_sketches = summarize_days(read_feed(spark, data_dir, "shop_order_lines"))
    return estimate_distinct_counts_by_period(
        Lake(spark, lake_dir).store(
            Layer.ANALYTICS, "daily_order_sketches", daily_sketches
        )
    )


def summarize_days(lines: DataFrame) -> DataFrame:
    """Return the row count and bounded-size order and buyer sketches for each load date."""
    ids = lines.select(
        utc_day("interval_start").alias("load_date"),
        non_blank("order_id").alias("orders"),
        non_blank("customer_id").alias("buyers"),
    )
    sketch_aggs = (
        theta_sketch_agg(name, _SKETCH_BITS).alias(name)
        for name in ("orders", "buyers")
    )
    return ids.groupBy("load_date").agg(count("*").alias("row_count"), *sketch_aggs)


def estimate_distinct_counts_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into daily, monthly and overall estimates without rescanning the order lines."""
    measures = [total("row_count").alias("row_count")] + [
        theta_sketch_estimate(theta_union_agg(name, _SKETCH_BITS)).alias(
            f"{name}_estimate"
        )
        for name in ("orders", "buyers")
    ]
    keys_by_grain = {
        "day": [col("load_date").alias("period_start")],
        "month": [trunc("load_date", "month").alias("period_start")],
        "all": [],
    }
    return labelled_union(
        {
            grain: daily_sketches.groupBy(*keys).agg(*measures)
            for grain, keys in keys_by_grain.items()
        },
        "grain",
    )
