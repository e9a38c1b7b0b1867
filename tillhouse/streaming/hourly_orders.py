"""Hourly web shop sales by order creation time, updated incrementally as late order lines arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull, isnull, lit, when

from tillhouse.functions.dates import hour_start, is_later_than
from tillhouse.functions.money import total
from tillhouse.functions.parsing import parse_amount, parse_quantity, parse_time
from tillhouse.functions.text import currency_or_unknown, non_blank
from tillhouse.operators.frames import compute_once, union_all
from tillhouse.operators.merge import find_new_rows
from tillhouse.sources.feeds import get_feed_schema
from tillhouse.sources.lake import Lake, Layer
from tillhouse.sources.schemas import parse_schema
from tillhouse.sources.table import Layout
from tillhouse.streaming.runner import (
    MicroBatch,
    StateHorizon,
    deduplicate_stream,
    read_landing_stream,
    run_stream,
)

_GROUP_KEYS = ("hour_start", "currency")
_ORDER_KEYS = (*_GROUP_KEYS, "order_id")
_MEASURES = ("line_count", "order_count", "total_quantity", "total_price")
_TOTALS_SCHEMA = """hour_start timestamp, currency string, line_count bigint, order_count bigint, total_quantity bigint,
    total_price decimal(38,9)"""


def total_orders_by_hour(
    spark: SparkSession,
    landing_dir: str,
    *,
    lake_dir: str | None = None,
    late_hours: int = 48,
    every: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Add each batch of order lines to the stored hourly totals, and return them.

    Streaming state holds only the order keys of each open hour, so that each order is counted once. The watermark
    evicts an hour once its allowed lateness has passed. Totals are written immediately, not when the hour closes.
    Rows that are invalid or more than ``late_hours`` late are counted per run in a report. Counted orders are also
    logged in a table, which is read only for files that arrive out of order.
    """
    lake = Lake(spark, lake_dir)
    totals = lake.table(
        Layer.ANALYTICS, "hourly_orders", Layout("hour_start", monthly=True)
    )
    totals.create(parse_schema(_TOTALS_SCHEMA))
    report = lake.table(Layer.REPORTS, "hourly_orders")

    raw_df = read_landing_stream(
        spark, landing_dir, get_feed_schema("shop_order_lines")
    )
    order_lines = _validate_lines(raw_df, timedelta(hours=late_hours))
    order_log = lake.table(
        Layer.STAGING,
        "counted_orders",
        Layout("hour_start", monthly=True, cluster_by=("hour_start",)),
    )
    order_log.create(order_lines.select(*_ORDER_KEYS).schema)
    # hour_start can be up to an hour before a line's event time. The watermark on interval_start caps the global
    # watermark, so that a future-dated line cannot close hours that are still open.
    horizon = StateHorizon(order_log, timedelta(hours=late_hours + 1))
    orders = (
        order_lines.filter(isnull("refused_as"))
        .select(*_ORDER_KEYS)
        .withWatermark("hour_start", horizon.watermark_delay)
    )
    watermarked_lines = order_lines.withWatermark(
        "interval_start", horizon.watermark_delay
    )

    def process_batch(batch: MicroBatch) -> None:
        rejected_groups = batch.rows.dropna(subset=["refused_as"]).groupBy(
            "interval_start", "refused_as"
        )
        batch.append_to(report, rejected_groups.agg(count("*").alias("row_count")))
        valid_lines = batch.rows.filter(
            isnotnull("interval_start") & isnull("refused_as")
        )
        is_expired = horizon.excludes("hour_start")
        deduped_df = batch.rows.filter(isnull("interval_start") & ~is_expired).select(
            *_ORDER_KEYS
        )
        new_orders = deduped_df.union(
            find_new_rows(
                order_log, valid_lines.filter(is_expired).select(*_ORDER_KEYS)
            )
        )
        existing_totals = totals.read_partitions(totals.partitions_of(valid_lines))
        combined_df = union_all(
            [existing_totals, valid_lines, new_orders.withColumn("order_count", lit(1))]
        )
        batch.replace_in(
            totals,
            combined_df.groupBy(*_GROUP_KEYS).agg(
                *(total(name).alias(name) for name in _MEASURES)
            ),
        )
        # Commit the order log last, so that a replayed batch finds the same new orders.
        batch.append_to(
            order_log, new_orders, horizon.advanced_by(batch.rows, "interval_start")
        )

    increments = union_all([watermarked_lines, deduplicate_stream(orders)])
    run_stream(
        increments, "hourly_orders", lake, process_batch, every, state_partitions
    )
    return totals.read_all()


def _validate_lines(raw_df: DataFrame, allowed_lateness: timedelta) -> DataFrame:
    parsed_df = compute_once(
        raw_df, order_id=non_blank("order_id"), created_at=parse_time("created_at")
    )
    rejection_reason = when(isnull("order_id") | isnull("created_at"), "unusable").when(
        is_later_than("interval_start", "created_at", allowed_lateness), "too_late"
    )
    return parsed_df.select(
        "interval_start",
        rejection_reason.alias("refused_as"),
        hour_start("created_at").alias("hour_start"),
        currency_or_unknown("currency").alias("currency"),
        "order_id",
        lit(1).alias("line_count"),
        parse_quantity("quantity").alias("total_quantity"),
        parse_amount("total_price").alias("total_price"),
    )
