"""Product analytics: sales cube, ABC classification and market basket analysis."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    inline,
    isnotnull,
    lit,
    row_number,
    when,
)

from tillhouse.functions.dates import utc_month
from tillhouse.functions.money import line_amount, minus, plus, safe_divide, total
from tillhouse.functions.text import non_blank
from tillhouse.operators.cooccurrence import frequent_pairs
from tillhouse.operators.frames import compute_once
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.running import (
    with_running_aggregates,
    running_count,
    running_sum,
)
from tillhouse.plans.harmonized.order_lines import build_order_lines
from tillhouse.plans.semantic.dimensions import build_product_dimension
from tillhouse.session import checkpoint
from tillhouse.sources.feeds import read_feed, read_latest

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked products.
_ABC_THRESHOLDS = {"A": 80, "B": 95}


def product_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines, orders, units and amounts per currency, cubed by channel, product type and month.

    Order counts are not additive across product types, so dashboards need every subtotal precomputed.
    """
    products = build_product_dimension(
        read_feed(spark, data_dir, "market_catalog_rows")
    )
    return build_sales_cube(build_order_lines(spark, data_dir), products)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by store revenue and classify them as A, B or C by cumulative share.

    Class A covers the first 80% of revenue and B the next 15%, which tells purchasing where a stock-out costs most.
    """
    lines = (
        read_latest(spark, data_dir, "pos_receipts")
        .select(inline("receipt_lines"))
        .dropna(subset=["product_id"])
    )
    revenues = lines.groupBy("product_id").agg(
        F.sum(line_amount("quantity", "unit_price")).alias("revenue")
    )
    revenues = checkpoint(revenues.filter(col("revenue") > 0))
    ranked = with_running_aggregates(
        revenues,
        keys=[],
        order=[desc("revenue"), "product_id"],
        columns={
            "revenue_rank": running_count(),
            "so_far": running_sum("revenue", add=plus),
        },
    ).withColumn("overall", revenues.agg(F.sum("revenue")).scalar())
    preceding_revenue_x100 = minus("so_far", "revenue") * 100
    class_cases = [
        when(preceding_revenue_x100 < col("overall") * pct, name)
        for name, pct in _ABC_THRESHOLDS.items()
    ]
    return ranked.select(
        "product_id",
        "revenue",
        "revenue_rank",
        safe_divide("so_far", "overall").alias("cumulative_share"),
        coalesce(*class_cases, lit("C")).alias("abc_class"),
    )


def basket_affinity(
    spark: SparkSession, data_dir: str, *, min_orders: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` web shop orders, with confidence and lift.

    Confidence is the share of the first product's orders that also contain the second. A lift above 1 means that the
    two are bought together more often than expected by chance.
    """
    lines = read_feed(spark, data_dir, "shop_order_lines")
    items = compute_once(
        lines, basket=non_blank("order_id"), item=non_blank("product_id")
    )
    items = checkpoint(items.select("basket", "item").dropna().distinct())
    basket_count = items.agg(count_distinct("basket")).scalar()
    confidence = safe_divide("shared", "baskets_a")
    return frequent_pairs(items, min_orders).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("shared").alias("pair_orders"),
        col("baskets_a").alias("orders_a"),
        col("baskets_b").alias("orders_b"),
        confidence.alias("confidence"),
        (confidence * safe_divide(basket_count, "baskets_b")).alias("lift"),
    )


def build_sales_cube(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Build the sales cube with exact order counts at every level. Rolled-up dimensions are null.

    A distinct count inside the cube would shuffle every line eight times. Instead, flag each order's first row overall,
    per product type and per month. The flags are additive, so only the finest-grain aggregates need to be cubed.
    """
    valid_lines = lines.filter(~col("is_cancelled") & isnotnull("ordered_at"))
    enriched = lookup_join(
        valid_lines, products.select("product_id", "product_type"), ["product_id"]
    )
    enriched = enriched.fillna({"product_type": "Unknown"}).withColumn(
        "order_month", utc_month("ordered_at")
    )
    dims = ["currency", "channel_code", "product_type", "order_month"]
    order_keys = ["currency", "channel_code", "order_id"]
    order_subtotals = enriched.groupBy(*dims, "order_id").agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum("amount").alias("amount"),
    )
    flags = {"overall": [], "per_type": ["product_type"], "per_month": ["order_month"]}
    for flag, partition_cols in flags.items():
        window = Window.partitionBy(*order_keys, *partition_cols).orderBy(
            "product_type", "order_month"
        )
        order_subtotals = order_subtotals.withColumn(
            flag, (row_number().over(window) == 1).cast("int")
        )
    base_totals = order_subtotals.groupBy(*dims).agg(
        count("*").alias("per_cell"),
        *(total(name).alias(name) for name in ("line_count", "units", "amount", *flags))
    )
    order_count = expr(
        """CASE 2 * grouping(product_type) + grouping(order_month)
            WHEN 0 THEN sum(per_cell) WHEN 1 THEN sum(per_type) WHEN 2 THEN sum(per_month) ELSE sum(overall) END"""
    )
    grouping_sets = [
        ["currency", *subset]
        for size in range(len(dims))
        for subset in combinations(dims[1:], size)
    ]
    return base_totals.groupingSets(grouping_sets, *dims).agg(
        F.sum("line_count").alias("line_count"),
        order_count.alias("order_count"),
        F.sum("units").alias("units"),
        F.sum("amount").alias("amount"),
    )
