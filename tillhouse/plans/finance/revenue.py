"""Revenue after refunds, returns and fees."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit, trunc, when

from tillhouse.functions.dates import utc_day
from tillhouse.functions.money import minus, safe_divide, total
from tillhouse.operators.frames import union_all
from tillhouse.plans.harmonized.order_lines import build_order_lines
from tillhouse.plans.semantic.facts import roll_up_lines
from tillhouse.sources.feeds import read_latest


def net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales net of refunds by channel, month and currency.

    Refunds are attributed to the order month rather than the refund month, to show the final value of each month's
    sales.
    """
    transactions, receipts = (
        read_latest(spark, data_dir, name) for name in ("payment_tx", "pos_receipts")
    )
    refunds = sum_refunds_by_order(transactions, receipts)
    return (
        roll_up_lines(build_order_lines(spark, data_dir))
        .join(refunds, ["channel_code", "order_id"], "left")
        .groupBy(
            "channel_code",
            trunc("order_date", "month").alias("order_month"),
            "currency",
        )
        .agg(
            count("*").alias("order_count"),
            count("refunded").alias("refunded_orders"),
            F.sum("amount").alias("gross_amount"),
            total("refunded").alias("refund_amount"),
        )
        .withColumn("net_amount", minus("gross_amount", "refund_amount"))
    )


def settlement_net_of_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net payout per marketplace settlement and currency: payments minus refunds and marketplace fees.

    The net payout is the amount to reconcile against the bank statement.
    """

    def sum_amount_for_type(tx_type: str) -> Column:
        return total(when(col("tx_type") == tx_type, col("amount")))

    return (
        read_latest(spark, data_dir, "payment_tx")
        .filter(col("channel_code") == "AMZ")
        .groupBy("settlement_id", "currency")
        .agg(
            utc_day(F.min("tx_ts")).alias("first_tx_date"),
            utc_day(F.max("tx_ts")).alias("last_tx_date"),
            count_distinct("order_id").alias("order_count"),
            sum_amount_for_type("payment").alias("payment_amount"),
            sum_amount_for_type("refund").alias("refund_amount"),
            total("fee_amount").alias("fee_amount"),
        )
        .withColumn(
            "net_payout", minus(minus("payment_amount", "refund_amount"), "fee_amount")
        )
        .withColumn("fee_share", safe_divide("fee_amount", "payment_amount"))
    )


def sum_refunds_by_order(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Sum refunds and store returns per order, so orders with multiple refunds do not fan out in downstream joins."""
    refunds = transactions.filter(
        (col("tx_type") == "refund") & (col("channel_code") != "POS")
    )
    pos_returns = receipts.select(
        lit("POS").alias("channel_code"),
        col("receipt_id").alias("order_id"),
        explode("return_lines.amount").alias("amount"),
    )
    amounts = union_all([refunds.select(*pos_returns.columns), pos_returns]).dropna()
    return amounts.groupBy("channel_code", "order_id").agg(
        F.sum("amount").alias("refunded")
    )
