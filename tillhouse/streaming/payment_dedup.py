"""Deduplication of the payment stream with bounded state."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, struct

from tillhouse.functions.dates import is_later_than
from tillhouse.operators.frames import union_all
from tillhouse.operators.merge import find_new_rows
from tillhouse.sources.feeds import get_feed_schema
from tillhouse.sources.lake import Lake, Layer
from tillhouse.sources.table import Layout
from tillhouse.streaming.runner import (
    MicroBatch,
    StateHorizon,
    deduplicate_stream,
    read_landing_stream,
    run_stream,
)

# Deduplication key for payment messages. A correction differs in at least one of these columns.
MESSAGE_COLUMNS = [
    "payment_tx_id",
    "source_ts",
    "channel_code",
    "order_id",
    "tx_type",
    "amount",
]


def dedup_payments(
    spark: SparkSession,
    landing_dir: str,
    *,
    lake_dir: str | None = None,
    late_days: int = 7,
    every: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Append each payment message exactly once, and return the table.

    Rows ingested more than ``late_days`` after they were sent are quarantined instead. A message can therefore be
    evicted from state once ingestion time is that far past its ``source_ts``. A second watermark, on ingestion time,
    caps the global watermark if a sender's clock runs ahead. Messages from out-of-order files are deduplicated against
    the table, so none is lost or duplicated.
    """
    lake = Lake(spark, lake_dir)
    payments = read_landing_stream(spark, landing_dir, get_feed_schema("payment_tx"))
    layout = Layout("source_ts", monthly=True, cluster_by=("source_ts",))
    table = lake.table(Layer.STAGING, "payment_messages", layout).create(
        payments.select(MESSAGE_COLUMNS).schema
    )
    quarantine = lake.table(Layer.QUARANTINE, "late_payments").create(payments.schema)

    is_late = is_later_than("ingested_at", "source_ts", timedelta(days=late_days))
    # Add a second because Spark drops rows exactly at the watermark, which are still within the allowed lateness.
    horizon = StateHorizon(table, timedelta(days=late_days, seconds=1))
    on_time_df = payments.filter(~is_late).select(MESSAGE_COLUMNS)
    messages = deduplicate_stream(
        on_time_df.withWatermark("source_ts", horizon.watermark_delay)
    )
    raw_stream = payments.withWatermark("ingested_at", horizon.watermark_delay).select(
        struct("*").alias("delivered")
    )

    def process_batch(batch: MicroBatch) -> None:
        raw_df = batch.rows.filter(isnotnull("delivered")).select("delivered.*")
        batch.append_to(quarantine, raw_df.filter(is_late))
        is_expired = horizon.excludes("source_ts")
        deduped_df = batch.rows.filter(isnull("delivered") & ~is_expired).select(
            MESSAGE_COLUMNS
        )
        out_of_order_df = find_new_rows(
            table, raw_df.filter(~is_late & is_expired).select(MESSAGE_COLUMNS)
        )
        batch.append_to(
            table,
            deduped_df.union(out_of_order_df),
            horizon.advanced_by(raw_df, "ingested_at"),
        )

    run_stream(
        union_all([messages, raw_stream]),
        "payment_dedup",
        lake,
        process_batch,
        every,
        state_partitions,
    )
    return table.read_all()
