"""Sales by channel and by region."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, trunc

from tillhouse.functions.dates import month_index
from tillhouse.functions.money import safe_divide, total
from tillhouse.operators.frames import labelled_union
from tillhouse.plans.semantic.dimensions import UNMAPPED_REGION, build_buyer_dimension
from tillhouse.plans.semantic.facts import build_orders, read_or_build_orders
from tillhouse.session import checkpoint
from tillhouse.sources.feeds import read_buyer_lookups
from tillhouse.sources.lake import Lake, Layer


def know_your_sales_channel(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Write each channel's monthly orders, buyers and revenue, with its revenue share and month-over-month ratio.

    The ratio is null if the channel had no orders in the previous calendar month.
    """
    lake = Lake(spark, lake_dir)
    return lake.store(
        Layer.ANALYTICS,
        "know_your_sales_channel",
        aggregate_by_channel_month(read_or_build_orders(lake, data_dir)),
    )


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, buyers and revenue by buyer country, by region and overall.

    Store sales and unknown buyers are grouped under ``Unmapped``, so totals reconcile across rollup levels.
    """
    customers, accounts = read_buyer_lookups(spark, data_dir)
    return roll_up_regions(
        build_orders(spark, data_dir), build_buyer_dimension(customers, accounts)
    )


def aggregate_by_channel_month(orders: DataFrame) -> DataFrame:
    """Aggregate orders by channel and month. Orders without an exchange rate are counted but excluded from averages."""
    monthly_sales = (
        orders.dropna(subset=["order_date"])
        .groupBy("channel_code", trunc("order_date", "month").alias("order_month"))
        .agg(
            count("*").alias("order_count"),
            count_distinct("buyer_id").alias("buyer_count"),
            F.sum("units").alias("units"),
            total("amount_eur").alias("revenue_eur"),
            count_if(isnull("amount_eur")).alias("unconverted_orders"),
        )
    )
    prev_month_window = (
        Window.partitionBy("channel_code")
        .orderBy(month_index("order_month"))
        .rangeBetween(-1, -1)
    )
    return monthly_sales.withColumns(
        {
            "average_order_eur": safe_divide(
                "revenue_eur", col("order_count") - col("unconverted_orders")
            ),
            "revenue_share": safe_divide(
                "revenue_eur",
                F.sum("revenue_eur").over(Window.partitionBy("order_month")),
            ),
            "ratio_to_previous": safe_divide(
                "revenue_eur", F.sum("revenue_eur").over(prev_month_window)
            ),
        }
    )


def roll_up_regions(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Compute country, region and grand totals. Orders are pre-aggregated by buyer to avoid join skew."""
    buyer_totals = orders.groupBy("buyer_id").agg(
        count("*").alias("orders"), F.sum("amount_eur").alias("revenue")
    )
    countries = checkpoint(
        buyer_totals.join(buyers, "buyer_id", "left")
        .fillna({"region_name": UNMAPPED_REGION, "country_code": "Unknown"})
        .groupBy("region_name", "country_code")
        .agg(
            F.sum("orders").alias("order_count"),
            count("buyer_id").alias("buyer_count"),
            total("revenue").alias("revenue_eur"),
        )
    )
    sums = [
        total(name).alias(name)
        for name in ("order_count", "buyer_count", "revenue_eur")
    ]
    regions = countries.groupBy("region_name").agg(*sums)
    return labelled_union(
        {"country": countries, "region": regions, "total": countries.agg(*sums)},
        "rollup_level",
    )
