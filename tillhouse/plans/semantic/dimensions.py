"""Conformed dimensions shared by all fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    extract,
    isnotnull,
    lit,
    make_date,
    max_by,
    month,
    quarter,
    struct,
    trunc,
    weekofyear,
    year,
)

from tillhouse.functions.dates import iso_weekday, utc_day
from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.money import zero_if_null
from tillhouse.functions.parsing import parse_amount
from tillhouse.functions.text import (
    normalize_lowercase,
    non_blank,
    null_if_empty,
    upper_code,
)
from tillhouse.operators.calendar import explode_days
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.harmonized.order_lines import build_order_lines
from tillhouse.plans.staging.customers import deduplicate_lookup
from tillhouse.plans.staging.products import CATALOG_ORDER, filter_products_with_id
from tillhouse.sources.feeds import read_buyer_lookups, read_feed
from tillhouse.sources.lake import Lake, Layer
from tillhouse.sources.seeds import COUNTRY_REGION, SALES_CHANNEL

UNMAPPED_REGION = "Unmapped"


def dim_date(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Write the date dimension, covering full years from the earliest to the latest receipt, order or payment.

    Reports join to it to include days with no activity and to use consistent quarters and ISO weeks.
    """
    feeds = (
        read_feed(spark, data_dir, name)
        for name in ("pos_receipts", "wholesale_orders", "payment_tx")
    )
    return Lake(spark, lake_dir).store(
        Layer.SEMANTIC, "dim_date", build_date_dimension(*feeds)
    )


def dim_product(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Write the product dimension with the latest attributes of every product ever listed in the catalog.

    Delisted products are retained because historical orders still reference them. The surrogate key is derived only
    from the product id, so it is stable across rebuilds.
    """
    products = build_product_dimension(
        read_feed(spark, data_dir, "market_catalog_rows")
    )
    return Lake(spark, lake_dir).store(Layer.SEMANTIC, "dim_product", products)


def dim_buyer(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Write the buyer dimension: one row per individual customer or business account, with country and region.

    All channels share one buyer id space, so the customer and account lookups are merged into a single dimension.
    """
    customers, accounts = read_buyer_lookups(spark, data_dir)
    return Lake(spark, lake_dir).store(
        Layer.SEMANTIC, "dim_buyer", build_buyer_dimension(customers, accounts)
    )


def dim_country(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Write the country dimension, including buyer country codes missing from the seed to expose mapping gaps."""
    customers, accounts = read_buyer_lookups(spark, data_dir)
    buyer_counts = (
        build_buyer_dimension(customers, accounts)
        .dropna(subset=["country_code"])
        .groupBy("country_code")
        .count()
    )
    countries = buyer_counts.join(
        COUNTRY_REGION.read(spark), "country_code", "full"
    ).select(
        surrogate_key("country_code").alias("country_key"),
        "country_code",
        "country_name",
        coalesce("region", lit(UNMAPPED_REGION)).alias("region_name"),
        zero_if_null("count").alias("buyer_count"),
    )
    return Lake(spark, lake_dir).store(Layer.SEMANTIC, "dim_country", countries)


def dim_sales_channel(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Write the sales channel dimension with each channel's name and its first and last order dates."""
    lines = build_order_lines(spark, data_dir)
    order_date_ranges = lines.groupBy("channel_code").agg(
        utc_day(F.min("ordered_at")).alias("first_order_date"),
        utc_day(F.max("ordered_at")).alias("last_order_date"),
    )
    channels = SALES_CHANNEL.read(spark).join(order_date_ranges, "channel_code", "left")
    channels_with_key = channels.select(
        surrogate_key("channel_code").alias("channel_key"), "*"
    )
    return Lake(spark, lake_dir).store(
        Layer.SEMANTIC, "dim_sales_channel", channels_with_key
    )


def build_date_dimension(
    receipts: DataFrame, wholesale_orders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return one row per day for the calendar years spanned by the three feeds."""
    activity_dates = union_all(
        [
            receipts.select(col("business_date").alias("day")),
            wholesale_orders.select(utc_day("order_ts").alias("day")),
            payments.select(utc_day("tx_ts").alias("day")),
        ]
    )
    date_bounds = activity_dates.agg(
        trunc(F.min("day"), "year").alias("first"),
        make_date(year(F.max("day")), lit(12), lit(31)).alias("last"),
    )
    day = col("calendar_date")
    return date_bounds.select(
        explode_days("first", "last").alias("calendar_date")
    ).select(
        day,
        (year(day) * 10_000 + month(day) * 100 + F.day(day)).alias("date_key"),
        year(day).alias("calendar_year"),
        quarter(day).alias("calendar_quarter"),
        month(day).alias("calendar_month"),
        trunc(day, "month").alias("month_start"),
        extract(lit("YEAROFWEEK"), day).alias("iso_year"),
        weekofyear(day).alias("iso_week"),
        iso_weekday(day).alias("iso_weekday"),
        (iso_weekday(day) >= 6).alias("is_weekend"),
    )


def build_product_dimension(catalog: DataFrame) -> DataFrame:
    """Return one row per product across all catalog pulls, with the first and last pull dates it appeared in."""
    text_columns = ("seller_sku", "title", "brand", "product_type")
    products = filter_products_with_id(catalog).groupBy("product_id")
    products = products.agg(
        max_by(struct(*text_columns, "price"), struct(*CATALOG_ORDER)).alias("last"),
        F.min("pull_date").alias("first_seen"),
        F.max("pull_date").alias("last_seen"),
    )
    return products.select(
        surrogate_key("product_id").alias("product_key"),
        "product_id",
        *(non_blank(f"last.{name}").alias(name) for name in text_columns),
        parse_amount("last.price").alias("list_price"),
        "first_seen",
        "last_seen",
        (col("last_seen") == catalog.agg(F.max("pull_date")).scalar()).alias(
            "is_listed"
        ),
    )


def build_buyer_dimension(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per buyer id. An id in both lookups is flagged as B2B and its company name takes precedence."""
    latest_customers = deduplicate_lookup(customers, "customer_id").withColumnRenamed(
        "customer_id", "buyer_id"
    )
    latest_accounts = deduplicate_lookup(accounts, "account_id").withColumn(
        "buyer_id", col("account_id")
    )
    full_name = null_if_empty(
        concat_ws(" ", non_blank("first_name"), non_blank("last_name"))
    )
    buyers = latest_customers.join(latest_accounts, "buyer_id", "full").select(
        surrogate_key("buyer_id").alias("buyer_key"),
        "buyer_id",
        isnotnull("account_id").alias("is_b2b"),
        coalesce(non_blank("company_name"), full_name).alias("buyer_name"),
        coalesce(
            normalize_lowercase("email"), normalize_lowercase("company_email")
        ).alias("email"),
        coalesce(upper_code("country"), upper_code("company_country")).alias(
            "country_code"
        ),
    )
    regions = COUNTRY_REGION.read(buyers.sparkSession).select(
        "country_code", col("region").alias("region_name")
    )
    return lookup_join(buyers, broadcast(regions), ["country_code"]).fillna(
        {"region_name": UNMAPPED_REGION}
    )
