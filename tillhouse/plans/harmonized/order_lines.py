"""Sales from all four channels at order line grain, conformed to a common schema."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import inline

from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.money import line_amount
from tillhouse.functions.text import matches_any_word
from tillhouse.operators.frames import union_all
from tillhouse.plans.staging.order_lines import build_market_lines, build_shop_lines
from tillhouse.sources.feeds import read_latest
from tillhouse.sources.lake import Lake, Layer
from tillhouse.sources.table import Layout

STORE_CURRENCY = "EUR"


def order_key() -> Column:
    """Return the surrogate key of an order. Order ids are only unique within their channel."""
    return surrogate_key("channel_code", "order_id")


ORDER_LINES_LAYOUT = Layout(
    "ordered_at",
    monthly=True,
    cluster_by=("channel_code", "ordered_at", "order_id"),
    derived={"order_key": order_key},
)


def conformed_order_lines(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Write web shop, marketplace, store and wholesale order lines to a single table.

    Every sales fact and mart is built from this table. Store lines have no buyer, and cancelled wholesale lines are
    kept and flagged.
    """
    lines = build_order_lines(spark, data_dir)
    return Lake(spark, lake_dir).store(
        Layer.HARMONIZED, "conformed_order_lines", lines, ORDER_LINES_LAYOUT
    )


def build_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``conformed_order_lines`` DataFrame for downstream jobs without writing it."""
    return conform_order_lines(
        build_shop_lines(spark, data_dir),
        build_market_lines(spark, data_dir),
        read_latest(spark, data_dir, "pos_receipts"),
        read_latest(spark, data_dir, "wholesale_orders"),
    )


def conform_order_lines(
    shop: DataFrame, market: DataFrame, receipts: DataFrame, wholesale: DataFrame
) -> DataFrame:
    """Union staged online lines with the lines exploded from the latest receipts and wholesale orders."""
    lines = union_all(
        [
            _conform_online_lines(shop, "DTC"),
            _conform_online_lines(market, "AMZ"),
            _conform_store_lines(receipts),
            _conform_wholesale_lines(wholesale),
        ]
    )
    return lines.select(order_key().alias("order_key"), "*")


def _conform_online_lines(staged_lines: DataFrame, channel: str) -> DataFrame:
    return staged_lines.selectExpr(
        f"'{channel}' AS channel_code",
        "order_id",
        "order_item_id AS line_id",
        "customer_id AS buyer_id",
        "product_id",
        "created_at AS ordered_at",
        "currency",
        "quantity",
        "total_price AS amount",
        "false AS is_cancelled",
    )


def _conform_store_lines(receipts: DataFrame) -> DataFrame:
    return _explode_lines_with_amount(receipts, "receipt_lines").selectExpr(
        "'POS' AS channel_code",
        "receipt_id AS order_id",
        "receipt_line_id AS line_id",
        "product_id",
        "transaction_ts AS ordered_at",
        f"'{STORE_CURRENCY}' AS currency",
        "quantity",
        "amount",
        "false AS is_cancelled",
    )


def _conform_wholesale_lines(orders: DataFrame) -> DataFrame:
    orders = orders.withColumn(
        "is_cancelled", matches_any_word("status", "cancelled").eqNullSafe(True)
    )
    return _explode_lines_with_amount(orders, "order_lines").selectExpr(
        "'WS' AS channel_code",
        "order_id",
        "order_line_id AS line_id",
        "org_account_id AS buyer_id",
        "product_id",
        "order_ts AS ordered_at",
        "currency",
        "quantity",
        "amount",
        "is_cancelled",
    )


def _explode_lines_with_amount(df: DataFrame, lines_col: str) -> DataFrame:
    return df.select("*", inline(lines_col)).withColumn(
        "amount", line_amount("quantity", "unit_price")
    )
