"""Store and online returns at return line grain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exists,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillhouse.functions.dates import utc_day
from tillhouse.functions.documents import parse_json_strict, string_struct_schema
from tillhouse.functions.parsing import parse_amount, parse_quantity
from tillhouse.functions.text import normalize_lowercase
from tillhouse.operators.frames import (
    compute_once,
    explode_with_line_numbers,
    union_all,
)
from tillhouse.plans.harmonized.order_lines import STORE_CURRENCY
from tillhouse.session import checkpoint
from tillhouse.sources.feeds import read_latest
from tillhouse.sources.lake import Lake, Layer

_REFUND_LINES_SCHEMA = (
    f"array<{string_struct_schema(['product_id', 'quantity', 'amount', 'reason'])}>"
)


def conformed_returns(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Build one row per return line of a store receipt or an online refund.

    Refunds with missing or malformed lines produce no rows; their counts per channel are written to a report table.
    """
    refunds = checkpoint(
        parse_online_refunds(read_latest(spark, data_dir, "payment_tx"))
    )
    parse_stats = refunds.groupBy("channel_code").agg(
        count("*").alias("refunds"),
        count_if(~col("has_text")).alias("without_lines"),
        count_if(col("has_text") & isnull("lines")).alias("unreadable"),
    )
    Lake(spark, lake_dir).table(Layer.REPORTS, "conformed_returns").replace_all(
        parse_stats
    )
    return conform_returns(read_latest(spark, data_dir, "pos_receipts"), refunds)


def conform_returns(receipts: DataFrame, refunds: DataFrame) -> DataFrame:
    """Union the return lines of the latest receipts with the refund lines from ``parse_online_refunds``."""
    return union_all([_conform_store_returns(receipts), _conform_refund_lines(refunds)])


def parse_online_refunds(payments: DataFrame) -> DataFrame:
    """Parse marketplace and web shop refunds. ``lines`` is null unless the JSON is a well-formed array of objects."""
    refunds = payments.filter(
        (col("tx_type") == "refund") & col("channel_code").isin("AMZ", "DTC")
    )
    parsed = compute_once(
        refunds, lines=parse_json_strict("refund_line_items", _REFUND_LINES_SCHEMA)
    )
    return parsed.select(
        "payment_tx_id",
        "channel_code",
        "order_id",
        "tx_ts",
        "currency",
        isnotnull("refund_line_items").alias("has_text"),
        when(~exists("lines", isnull), col("lines")).alias("lines"),
    )


def _conform_store_returns(receipts: DataFrame) -> DataFrame:
    return explode_with_line_numbers(receipts, "return_lines").select(
        lit("POS").alias("channel_code"),
        col("receipt_id").alias("document_id"),
        "line_no",
        col("receipt_id").alias("order_id"),
        "product_id",
        "return_date",
        "quantity",
        "amount",
        lit(STORE_CURRENCY).alias("currency"),
        normalize_lowercase("reason").alias("reason"),
    )


def _conform_refund_lines(refunds: DataFrame) -> DataFrame:
    return explode_with_line_numbers(refunds, "lines").select(
        "channel_code",
        col("payment_tx_id").alias("document_id"),
        "line_no",
        "order_id",
        "product_id",
        utc_day("tx_ts").alias("return_date"),
        parse_quantity("quantity").alias("quantity"),
        parse_amount("amount").alias("amount"),
        "currency",
        normalize_lowercase("reason").alias("reason"),
    )
