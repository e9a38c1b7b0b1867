"""Order, payment and return fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, isnotnull, lit, when

from tillhouse.functions.dates import utc_day
from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.money import minus, zero_if_null, total
from tillhouse.functions.text import normalize_lowercase
from tillhouse.operators.frames import union_all
from tillhouse.plans.finance.currency import with_euro_amount
from tillhouse.plans.harmonized.order_lines import (
    STORE_CURRENCY,
    build_order_lines,
    order_key,
)
from tillhouse.plans.harmonized.returns import conform_returns, parse_online_refunds
from tillhouse.sources.feeds import compute_feed_fingerprint, read_feed, read_latest
from tillhouse.sources.lake import Lake, Layer
from tillhouse.sources.table import LINEAGE_KEY, Layout

ORDERS_LAYOUT = Layout(
    "order_date",
    monthly=True,
    cluster_by=("order_date", "channel_code"),
    derived={"order_key": order_key},
)
PAYMENTS_LAYOUT = Layout("paid_at", monthly=True, cluster_by=("paid_at",))
RETURNS_LAYOUT = Layout("return_date", monthly=True, cluster_by=("return_date",))

_ORDER_FEEDS = (
    "shop_order_lines",
    "market_order_pulls",
    "pos_receipts",
    "wholesale_orders",
    "dated_rules",
)


def fact_orders(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Write one row per non-cancelled order across all channels, with amounts in the order currency and in EUR.

    The order date comes from the earliest line. If no exchange rate covers that date, ``amount_eur`` is null rather
    than estimated. When ``lake_dir`` is set, the marts reuse this table until the source feeds change.
    """
    table = Lake(spark, lake_dir).table(Layer.SEMANTIC, "fact_orders", ORDERS_LAYOUT)
    metadata = (
        {LINEAGE_KEY: {"feeds": _get_order_feed_fingerprints(spark, data_dir)}}
        if lake_dir
        else None
    )
    table.replace_all(build_orders(spark, data_dir), metadata)
    return table.read_all()


def fact_payments(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Write POS tenders and the other channels' payments and refunds, with refunds as negative amounts.

    Summing ``net_amount`` per currency gives the amount received, net of marketplace fees.
    """
    payments = build_signed_payments(
        read_latest(spark, data_dir, "payment_tx"),
        read_latest(spark, data_dir, "pos_receipts"),
    )
    return Lake(spark, lake_dir).store(
        Layer.SEMANTIC, "fact_payments", payments, PAYMENTS_LAYOUT
    )


def fact_returns(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Write each return line with its order and product keys and its EUR amount at the return date's exchange rate."""
    refunds = parse_online_refunds(read_latest(spark, data_dir, "payment_tx"))
    return_lines = conform_returns(
        read_latest(spark, data_dir, "pos_receipts"), refunds
    )
    converted = with_euro_amount(
        return_lines, read_feed(spark, data_dir, "dated_rules"), "return_date"
    )
    returns_with_keys = converted.select(
        when(isnotnull("order_id"), order_key()).alias("order_key"),
        when(isnotnull("product_id"), surrogate_key("product_id")).alias("product_key"),
        *return_lines.columns,
        "amount_eur",
    )
    return Lake(spark, lake_dir).store(
        Layer.SEMANTIC, "fact_returns", returns_with_keys, RETURNS_LAYOUT
    )


def build_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``fact_orders`` DataFrame for downstream jobs without writing the table."""
    return build_orders_from_lines(
        build_order_lines(spark, data_dir), read_feed(spark, data_dir, "dated_rules")
    )


def read_or_build_orders(lake: Lake, data_dir: str) -> DataFrame:
    """Read ``fact_orders`` from the lake if its feed fingerprints are current, otherwise call ``build_orders``."""
    table = lake.table(Layer.SEMANTIC, "fact_orders")
    stored_fingerprints = table.made_from().get("feeds")
    if stored_fingerprints and stored_fingerprints == _get_order_feed_fingerprints(
        lake.spark, data_dir
    ):
        return table.read_all()
    return build_orders(lake.spark, data_dir)


def build_orders_from_lines(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Aggregate conformed lines to order level and convert amounts to EUR at the order date's exchange rate."""
    converted = with_euro_amount(roll_up_lines(lines), rules, "order_date").drop(
        "rule_id", "rate"
    )
    return converted.select(order_key().alias("order_key"), "*")


def roll_up_lines(lines: DataFrame) -> DataFrame:
    """Aggregate non-cancelled lines to one row per order, with amounts in the order currency."""
    return (
        lines.filter(~col("is_cancelled"))
        .groupBy("channel_code", "order_id")
        .agg(
            utc_day(F.min("ordered_at")).alias("order_date"),
            F.min("buyer_id").alias("buyer_id"),
            F.min("currency").alias("currency"),
            count("*").alias("line_count"),
            total("quantity").alias("units"),
            total("amount").alias("amount"),
        )
    )


def build_signed_payments(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Union the latest transactions and receipt tenders into a common schema, with amounts before and after fees."""
    transaction_payments = transactions.select(
        "channel_code",
        col("payment_tx_id").alias("payment_id"),
        "order_id",
        col("tx_ts").alias("paid_at"),
        "tx_type",
        lit(None).cast("string").alias("tender_type"),
        "currency",
        when(col("tx_type") == "refund", -col("amount"))
        .otherwise(col("amount"))
        .alias("signed_amount"),
        "fee_amount",
    )
    pos_payments = receipts.select(
        "receipt_id", "transaction_ts", inline("tenders")
    ).select(
        lit("POS").alias("channel_code"),
        col("tender_id").alias("payment_id"),
        col("receipt_id").alias("order_id"),
        col("transaction_ts").alias("paid_at"),
        lit("payment").alias("tx_type"),
        normalize_lowercase("tender_type").alias("tender_type"),
        lit(STORE_CURRENCY).alias("currency"),
        col("amount").alias("signed_amount"),
    )
    payments = union_all([transaction_payments, pos_payments]).withColumn(
        "fee_amount", zero_if_null("fee_amount")
    )
    return payments.withColumn("net_amount", minus("signed_amount", "fee_amount"))


def _get_order_feed_fingerprints(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return {
        name: compute_feed_fingerprint(spark, data_dir, name) for name in _ORDER_FEEDS
    }
