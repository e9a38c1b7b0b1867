"""Wholesale quote-to-order conversion."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    date_diff,
    desc,
    explode,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.functions.dates import utc_day
from tillhouse.functions.money import zero_if_null, total
from tillhouse.functions.text import matches_any_word
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.session import checkpoint
from tillhouse.sources.catalog import wholesale
from tillhouse.sources.feeds import read_latest
from tillhouse.sources.records import read_latest_records

_QUOTE_JOIN_KEYS = ("org_account_id", "product_id")


def quote_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wholesale quote with the number of matching orders in its validity period and the earliest match.

    Orders match on account and product. A direct join is avoided because one account may have millions of both quotes
    and orders. Instead, each quote looks up a reverse cumulative order count on its quote date and on the day after it
    expires, and takes the difference.
    """
    quotes = read_latest_records(spark, data_dir, wholesale.QUOTES).withColumn(
        "over", date_add("expiration_date", 1)
    )
    quotes = checkpoint(
        quotes.select("quote_id", *_QUOTE_JOIN_KEYS, "quote_date", "over")
    )
    subsequent_orders = checkpoint(
        _aggregate_subsequent_orders(
            read_latest(spark, data_dir, "wholesale_orders"), quotes
        )
    )
    start_lookup = subsequent_orders.selectExpr(
        *_QUOTE_JOIN_KEYS, "day AS quote_date", "to_come", "next_order"
    )
    end_lookup = subsequent_orders.selectExpr(
        *_QUOTE_JOIN_KEYS, "day AS over", "to_come AS too_late"
    )
    joined = lookup_join(
        lookup_join(quotes, start_lookup, [*_QUOTE_JOIN_KEYS, "quote_date"]),
        end_lookup,
        [*_QUOTE_JOIN_KEYS, "over"],
    )
    order_count = greatest(col("to_come") - zero_if_null("too_late"), lit(0))
    first_order = when(order_count > 0, col("next_order"))
    return joined.select(
        "quote_id",
        *_QUOTE_JOIN_KEYS,
        "quote_date",
        order_count.alias("order_count"),
        first_order["order_id"].alias("order_id"),
        date_diff(utc_day(first_order["order_ts"]), "quote_date").alias(
            "days_to_order"
        ),
        first_order["units"].alias("ordered_units"),
    )


def _aggregate_subsequent_orders(orders: DataFrame, quotes: DataFrame) -> DataFrame:
    """Count orders on or after each order date or quote boundary, and find the earliest, per account and product."""
    non_cancelled_orders = orders.filter(
        ~matches_any_word("status", "cancelled").eqNullSafe(True)
    )
    product_orders = (
        non_cancelled_orders.select(
            "org_account_id", "order_id", "order_ts", inline("order_lines")
        )
        .groupBy(*_QUOTE_JOIN_KEYS, "order_id", "order_ts")
        .agg(total("quantity").alias("units"))
        .select(
            *_QUOTE_JOIN_KEYS,
            utc_day("order_ts").alias("day"),
            struct("order_ts", "order_id", "units").alias("order"),
        )
    )
    boundaries = quotes.select(
        *_QUOTE_JOIN_KEYS, explode(array("quote_date", "over")).alias("day")
    )
    daily_groups = (
        union_all([product_orders, boundaries])
        .dropna(subset=[*_QUOTE_JOIN_KEYS, "day"])
        .groupBy(*_QUOTE_JOIN_KEYS, "day")
    )
    window = Window.partitionBy(*_QUOTE_JOIN_KEYS).orderBy(desc("day"))
    return daily_groups.agg(
        F.sum(count("order")).over(window).alias("to_come"),
        F.min(F.min("order")).over(window).alias("next_order"),
    )
