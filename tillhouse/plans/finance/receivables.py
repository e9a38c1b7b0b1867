"""Wholesale accounts receivable: order-to-cash, invoice ageing and credit exposure.

Payments are pre-aggregated by day before running balances are computed, so each window partition has at most one row
per calendar day, even for accounts or orders with many payments.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    date_diff,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tillhouse.functions.dates import utc_day
from tillhouse.functions.lists import sum_quantities
from tillhouse.functions.money import minus, zero_if_null, total
from tillhouse.operators.dedup import last_per_key
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.period import LAST_DAY
from tillhouse.sources.feeds import read_feed, read_latest

# Inclusive upper bound on days overdue for each ageing bucket.
_OVERDUE_BUCKETS = {"current": 0, "1-30": 30, "31-60": 60, "61-90": 90}


def fact_order_to_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipment, invoice and payment milestones for each wholesale order, with lead times in days.

    An order is settled on the first day its end-of-day cumulative payments reach the amount due.
    """
    orders = read_latest(spark, data_dir, "wholesale_orders").select(
        "order_id",
        utc_day("order_ts").alias("order_date"),
        sum_quantities("order_lines").alias("ordered_units"),
        sum_quantities("shipments").alias("shipped_units"),
        array_max("shipments.ship_date").alias("last_ship_date"),
        "invoice_date",
        "amount_due",
    )
    payments = _read_signed_payments(spark, data_dir).filter(
        "channel_code = 'WS' AND tx_type = 'payment'"
    )
    daily = payments.groupBy("order_id", "day").agg(F.sum("received").alias("received"))
    daily = daily.withColumn(
        "so_far", F.sum("received").over(Window.partitionBy("order_id").orderBy("day"))
    )
    return (
        orders.join(daily, "order_id", "left")
        .groupBy(*orders.drop("amount_due").columns)
        .agg(
            total("received").alias("paid_amount"),
            F.min(when(col("so_far") >= col("amount_due"), col("day"))).alias(
                "settled_date"
            ),
        )
        .withColumn("days_to_ship", date_diff("last_ship_date", "order_date"))
        .withColumn("days_to_cash", date_diff("settled_date", "invoice_date"))
    )


def receivables_ageing(
    spark: SparkSession, data_dir: str, *, as_of: date = LAST_DAY
) -> DataFrame:
    """Return wholesale invoices open at the end of ``as_of``, with their outstanding balance and days overdue.

    This report is the input for dunning. Refunds increase the balance, and payments after ``as_of`` are ignored.
    """
    invoices = read_latest(spark, data_dir, "wholesale_orders").dropna(
        subset=["invoice_id", "amount_due"]
    )
    payments = _read_signed_payments(spark, data_dir).filter(col("day") <= as_of)
    payment_totals = payments.groupBy("invoice_id").agg(
        F.sum("received").alias("received")
    )
    days_overdue = date_diff(lit(as_of), "due_date")
    balances = lookup_join(
        invoices.filter(col("invoice_date") <= as_of), payment_totals, ["invoice_id"]
    ).select(
        "order_id",
        "invoice_id",
        "org_account_id",
        "currency",
        "amount_due",
        zero_if_null("received").alias("paid_amount"),
        minus("amount_due", zero_if_null("received")).alias("open_amount"),
        days_overdue.alias("days_overdue"),
        _overdue_bucket(days_overdue).alias("age_bucket"),
    )
    return balances.filter(col("open_amount") > 0)


def credit_limit_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wholesale account's closing and peak outstanding balance and its first credit limit breach date.

    The running balance increases on invoice dates and decreases on payment dates, so past breaches are reported even
    if the balance has since been paid off.
    """
    invoices = (
        read_latest(spark, data_dir, "wholesale_orders")
        .selectExpr(
            "order_id", "org_account_id", "invoice_date AS day", "amount_due AS change"
        )
        .dropna()
    )
    payments = (
        _read_signed_payments(spark, data_dir)
        .filter(col("channel_code") == "WS")
        .selectExpr("order_id", "day", "-received AS change")
    )
    invoiced_accounts = invoices.select("order_id", "org_account_id")
    ledger_entries = union_all(
        [invoices, lookup_join(payments, invoiced_accounts, ["order_id"], "inner")]
    )

    daily = ledger_entries.groupBy("org_account_id", "day").agg(
        F.sum("change").alias("change")
    )
    balances = daily.withColumn(
        "balance",
        F.sum("change").over(Window.partitionBy("org_account_id").orderBy("day")),
    )
    accounts = last_per_key(
        read_feed(spark, data_dir, "master_accounts"), ["account_id"], ["row_id"]
    )
    credit_limits = accounts.selectExpr(
        "account_id AS org_account_id", "company_credit_limit AS credit_limit"
    )
    return (
        balances.join(credit_limits, "org_account_id", "left")
        .groupBy("org_account_id", "credit_limit")
        .agg(
            max_by("balance", "day").alias("closing_balance"),
            F.max("balance").alias("peak_balance"),
            min_by("day", struct(-col("balance"), "day")).alias("peak_date"),
            F.min(when(col("balance") > col("credit_limit"), col("day"))).alias(
                "first_breach_date"
            ),
        )
    )


def _read_signed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest payment and refund records, adding ``day`` and a signed ``received`` amount.

    Refunds are negated. Rows without a timestamp or an amount are dropped.
    """
    tx_type = col("tx_type")
    amount = col("amount")
    signed_amount = when(tx_type == "payment", amount).when(
        tx_type == "refund", -amount
    )
    payments = read_latest(spark, data_dir, "payment_tx").withColumns(
        {"day": utc_day("tx_ts"), "received": signed_amount}
    )
    return payments.dropna(subset=["day", "received"])


def _overdue_bucket(days_overdue: Column) -> Column:
    bucket = when(days_overdue.isNull(), "unknown")
    for label, max_days in _OVERDUE_BUCKETS.items():
        bucket = bucket.when(days_overdue <= max_days, label)
    return bucket.otherwise(f"over {max(_OVERDUE_BUCKETS.values())}")
