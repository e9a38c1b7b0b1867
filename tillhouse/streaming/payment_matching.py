"""Streaming matching of web shop orders to payments.

A stream-stream join would need a watermark, which would drop late rows and delay the output of unpaid orders. Instead,
both sides are stored in daily partitions, and each batch rematches only its own order ids in the affected partitions.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    lag,
    timestamp_micros,
    unix_micros,
    when,
)

from tillhouse.functions.dates import add_days
from tillhouse.functions.parsing import parse_time
from tillhouse.functions.text import non_blank
from tillhouse.operators.frames import compute_once, union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.running import (
    with_running_aggregates,
    running_min,
    running_sum,
)
from tillhouse.sources.lake import Lake, Layer
from tillhouse.sources.schemas import parse_schema
from tillhouse.sources.table import Layout
from tillhouse.streaming.runner import MicroBatch, run_stream, read_feed_stream

_GRACE_MICROS = timedelta(hours=24) // timedelta(microseconds=1)
_MATCHES_SCHEMA = "order_id string, created_at timestamp, payment_count bigint, first_paid_at timestamp, paid_in_time boolean"


def stream_order_payment_match(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    every: str | None = None
) -> DataFrame:
    """Maintain and return a table of web shop orders matched to the payments made within the next 24 hours.

    Either side may arrive first or arbitrarily late. An order shows as unpaid until its payment arrives.
    """
    lake = Lake(spark, lake_dir)
    order_lines = read_feed_stream(spark, data_dir, "shop_order_lines").select(
        "order_id", "created_at"
    )
    orders = compute_once(
        order_lines, order_id=non_blank("order_id"), created_at=parse_time("created_at")
    ).dropna()
    payments = read_feed_stream(spark, data_dir, "payment_tx").filter(
        "channel_code = 'DTC' AND tx_type = 'payment'"
    )
    payments = payments.select("order_id", "payment_tx_id", "tx_ts").dropna()

    staged_payments = lake.table(
        Layer.STAGING, "shop_payments", Layout("tx_ts")
    ).create(payments.schema)
    matches = lake.table(
        Layer.HARMONIZED, "order_payment_matches", Layout("created_at")
    )
    matches.create(parse_schema(_MATCHES_SCHEMA))

    def process_batch(batch: MicroBatch) -> None:
        new_orders, new_payments = (
            batch.rows.select(df.columns).dropna() for df in (orders, payments)
        )
        batch.append_to(staged_payments, new_payments.distinct())
        min_order_ts = timestamp_micros(unix_micros("tx_ts") - _GRACE_MICROS)
        affected_times = batch.rows.select(
            explode(array("created_at", "tx_ts", min_order_ts)).alias("created_at")
        )
        days = matches.partitions_of(affected_times.dropna())
        order_ids = batch.rows.select("order_id").distinct()
        existing_df = matches.read_partitions(days)
        existing_orders = lookup_join(
            existing_df, order_ids, ["order_id"], "left_semi"
        ).select(orders.columns)
        candidates = staged_payments.read_partitions(
            {add_days(day, offset) for day in days for offset in (0, 1)}
        )
        candidates = lookup_join(candidates, order_ids, ["order_id"], "left_semi")
        matched_df = match_payments(
            existing_orders.union(new_orders).distinct(), candidates
        )
        batch.replace_in(
            matches,
            matched_df.union(
                lookup_join(existing_df, order_ids, ["order_id"], "left_anti")
            ),
            days,
        )

    run_stream(
        union_all([orders, payments]), "order_payment_match", lake, process_batch, every
    )
    return matches.read_all()


def match_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """For each order id and creation time, count distinct payments in the next 24 hours and find the earliest.

    A join could explode, since a placeholder id may have millions of orders and payments. Instead, a sweep line runs
    over each order id's events in reverse time order: a payment emits +1 at its timestamp and -1 a day earlier, or at
    its previous version if that is closer. The running sum at each order is its payment count.
    """
    tx_micros = unix_micros("tx_ts")
    prev_tx_micros = lag(tx_micros).over(
        Window.partitionBy("order_id", "payment_tx_id").orderBy("tx_ts")
    )
    stop_micros = greatest(tx_micros - _GRACE_MICROS - 1, prev_tx_micros)
    intervals = payments.distinct().withColumns(
        {"starts": tx_micros, "stops": stop_micros}
    )
    deltas = intervals.selectExpr(
        "order_id",
        "stack(2, starts, 1, tx_ts, stops, -1, NULL) AS (moment, step, tx_ts)",
    )
    timeline = union_all(
        [deltas, orders.withColumn("moment", unix_micros("created_at"))]
    )
    running_df = with_running_aggregates(
        timeline,
        keys=["order_id"],
        order=[desc("moment"), isnotnull("created_at")],
        columns={
            "payment_count": running_sum("step"),
            "next_payment": running_min("tx_ts"),
        },
    )
    is_paid = col("payment_count") > 0
    return running_df.dropna(subset=["created_at"]).select(
        "order_id",
        "created_at",
        "payment_count",
        when(is_paid, col("next_payment")).alias("first_paid_at"),
        is_paid.alias("paid_in_time"),
    )
