"""Derive the current state of versioned records from append-only feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from tillhouse.functions.dates import utc_literal, next_month, utc_month
from tillhouse.functions.lists import element_count
from tillhouse.operators.dedup import VERSION_ORDER
from tillhouse.operators.merge import upsert
from tillhouse.sources.feeds import read_feed
from tillhouse.sources.lake import Lake, Layer
from tillhouse.sources.table import Layout, CommitMetadata, Table

_ORDER_STATE = (
    "org_account_id",
    "order_ts",
    "status",
    "invoice_id",
    "amount_due",
    *VERSION_ORDER,
)


def latest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each store receipt with its source row count.

    The feed is append-only, so corrections, returns and reloads all arrive as additional rows. This view deduplicates
    them to one row per receipt.
    """
    summary = struct(
        "business_date",
        "store_id",
        "transaction_ts",
        "total_amount",
        *VERSION_ORDER,
        element_count("receipt_lines").alias("line_count"),
        element_count("return_lines").alias("return_count"),
    )
    return (
        read_feed(spark, data_dir, "pos_receipts")
        .select(
            "receipt_id",
            summary.alias("summary"),
            struct(*VERSION_ORDER).alias("version"),
        )
        .groupBy("receipt_id")
        .agg(
            max_by("summary", "version").alias("latest"), count("*").alias("rows_seen")
        )
        .select("receipt_id", "latest.*", "rows_seen")
    )


def upsert_wholesale_orders(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Upsert wholesale orders into the current-state table, one ingestion month at a time.

    The row count of each merged month is saved in the commit metadata. Later runs skip months whose count is unchanged,
    so they both resume an interrupted run and pick up new rows in a month that was incomplete.
    """
    versions = read_feed(spark, data_dir, "wholesale_orders")
    table = current_orders_table(Lake(spark, lake_dir)).create(
        _to_order_state(versions).schema
    )
    merged_counts = table.notes()
    for month, row_count in sorted(
        versions.groupBy(utc_month("ingested_at")).count().collect()
    ):
        batch_key = f"rows of {month:%Y-%m}"
        if merged_counts.get(batch_key) != row_count:
            in_month = (col("ingested_at") >= utc_literal(month)) & (
                col("ingested_at") < utc_literal(next_month(month))
            )
            merge_order_versions(
                table, versions.filter(in_month), {batch_key: row_count}
            )
    return table.read_all()


def current_orders_table(lake: Lake) -> Table:
    """Return the current-state table, partitioned by order month because batches mostly update recent orders."""
    layout = Layout("order_ts", monthly=True, cluster_by=("order_id",))
    return lake.table(Layer.HARMONIZED, "current_wholesale_orders", layout)


def merge_order_versions(
    table: Table, versions: DataFrame, metadata: CommitMetadata | None = None
) -> None:
    """Upsert a batch of order versions. The merge is idempotent and independent of batch order."""
    upsert(
        table, _to_order_state(versions), ["order_id"], _resolve_latest_states, metadata
    )


def _to_order_state(versions: DataFrame) -> DataFrame:
    return versions.select(
        "order_id", *_ORDER_STATE, col("ingested_at").alias("first_ingested_at")
    )


def _resolve_latest_states(states: DataFrame) -> DataFrame:
    return (
        states.groupBy("order_id")
        .agg(
            max_by(struct(*_ORDER_STATE), struct(*VERSION_ORDER)).alias("winner"),
            F.min("first_ingested_at").alias("first_ingested_at"),
        )
        .select("order_id", "winner.*", "first_ingested_at")
    )
