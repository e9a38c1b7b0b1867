"""Days of stock cover per channel and product."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_diff, lit, when

from tillhouse.functions.dates import utc_day
from tillhouse.functions.money import safe_divide, total
from tillhouse.operators.frames import union_all
from tillhouse.plans.harmonized.order_lines import build_order_lines
from tillhouse.plans.inventory.positions import build_inventory_positions
from tillhouse.plans.period import LAST_DAY
from tillhouse.sources.lake import Lake, Layer


def stock_cover(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    as_of: date = LAST_DAY,
    window_days: int = 30
) -> DataFrame:
    """Compute and store days of cover per channel and product, based on the recent sales rate.

    Days of cover is null for products with no recent sales or no inventory position. Stock and sales are unioned and
    aggregated together, so high-volume products are partially aggregated before the shuffle.
    """
    sales = build_order_lines(spark, data_dir).withColumn(
        "sold_on", utc_day("ordered_at")
    )
    sales = sales.filter(
        "NOT is_cancelled AND product_id IS NOT NULL AND quantity > 0"
    ).filter(col("sold_on") <= as_of)
    is_recent = date_diff(lit(as_of), "sold_on") < window_days
    products = (
        union_all([build_inventory_positions(spark, data_dir, as_of), sales])
        .groupBy("channel_code", "product_id")
        .agg(
            count("location_id").alias("location_count"),
            F.sum("on_hand").alias("on_hand"),
            total(when(is_recent, col("quantity"))).alias("units_sold"),
            F.max("sold_on").alias("last_sold_date"),
        )
    )
    available = when(col("on_hand") < 0, 0.0).otherwise(col("on_hand"))
    with_cover = products.withColumn(
        "days_of_cover", safe_divide(available * window_days, "units_sold")
    )
    return Lake(spark, lake_dir).store(Layer.ANALYTICS, "stock_cover", with_cover)
