"""Reconcile monetary amounts within lines, receipts and orders, and between layers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    sum_distinct,
)

from tillhouse.functions.dates import utc_day
from tillhouse.functions.lists import sum_amounts
from tillhouse.functions.money import line_amount, minus, zero_if_null, plus
from tillhouse.functions.parsing import parse_amount, parse_quantity
from tillhouse.functions.text import currency_or_unknown
from tillhouse.operators.frames import compute_once
from tillhouse.plans.ingest.shop_orders import prepare_orders
from tillhouse.plans.staging.order_lines import build_market_lines, build_shop_lines
from tillhouse.sources.feeds import read_feed, read_latest


def line_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exported web shop lines whose stated total differs from price times quantity, rounded to cents.

    Revenue is summed from the stated totals, so each mismatch affects it directly. Lines with unparseable numbers are
    handled by ``quarantine_shop_lines``.
    """
    totals = compute_once(
        read_feed(spark, data_dir, "shop_order_lines"),
        expected_total=line_amount(parse_quantity("quantity"), parse_amount("price")),
        stated_total=parse_amount("total_price"),
    )
    difference = minus("stated_total", "expected_total").alias("difference")
    mismatches = totals.filter(col("stated_total") != col("expected_total"))
    return mismatches.select(
        "row_id", "order_item_id", "expected_total", "stated_total", difference
    )


def receipt_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store receipts whose lines, tax, total and tenders do not reconcile. Null amounts fail the check."""

    def amounts_match(amount: Column, column_name: str) -> Column:
        return coalesce(amount == col(column_name), lit(False))

    receipt_totals = compute_once(
        read_latest(spark, data_dir, "pos_receipts"),
        line_sum=sum_amounts(
            "receipt_lines",
            lambda line: line_amount(line["quantity"], line["unit_price"]),
        ),
        tender_sum=sum_amounts("tenders", lambda tender: tender["amount"]),
    )
    return receipt_totals.select(
        "receipt_id",
        "store_id",
        "total_amount",
        "line_sum",
        "tender_sum",
        amounts_match(col("line_sum"), "subtotal").alias("lines_ok"),
        amounts_match(plus("subtotal", "tax_amount"), "total_amount").alias("total_ok"),
        amounts_match(col("tender_sum"), "total_amount").alias("tenders_ok"),
    ).filter("NOT (lines_ok AND total_ok AND tenders_ok)")


def market_order_grain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows retained and revenue lost per marketplace order when the raw load deduplicates on line total."""
    return (
        build_market_lines(spark, data_dir)
        .groupBy("order_id")
        .agg(
            count("*").alias("line_count"),
            count_distinct("total_price").alias("distinct_totals"),
            F.sum("total_price").alias("order_total"),
            sum_distinct("total_price").alias("kept_total"),
        )
        .withColumn("lost_amount", minus("order_total", "kept_total"))
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw web shop orders with staged lines by order date and currency to check completeness.

    The layers can differ because the raw load reads only the latest file of each valid run and keeps duplicates, while
    staging reads all valid lines and deduplicates them.
    """
    raw_orders = prepare_orders(read_feed(spark, data_dir, "shop_order_lines")).rows
    return reconcile_orders(raw_orders, build_shop_lines(spark, data_dir))


def reconcile_orders(raw_orders: DataFrame, staged_lines: DataFrame) -> DataFrame:
    """Compare order counts and amounts between layers by date and currency, using zeros where a layer has no rows."""

    def aggregate_daily(df: DataFrame, order_id_col: str, prefix: str) -> DataFrame:
        order_date = utc_day("created_at").alias("order_date")
        currency = currency_or_unknown("currency").alias("currency")
        return (
            df.select(order_date, currency, order_id_col, "total_price")
            .groupBy("order_date", "currency")
            .agg(
                count_distinct(order_id_col).alias(f"{prefix}_orders"),
                F.sum("total_price").alias(f"{prefix}_amount"),
            )
        )

    join_keys = ["order_date", "currency"]
    joined = aggregate_daily(raw_orders, "id", "raw").join(
        aggregate_daily(staged_lines, "order_id", "staged"), join_keys, "full"
    )
    return (
        joined.withColumns(
            {
                name: zero_if_null(name)
                for name in joined.columns
                if name not in join_keys
            }
        )
        .withColumn("amount_gap", minus("raw_amount", "staged_amount"))
        .withColumn(
            "complete",
            (col("raw_orders") == col("staged_orders")) & (col("amount_gap") == 0),
        )
    )
