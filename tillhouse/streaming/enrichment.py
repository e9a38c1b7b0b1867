"""Streaming enrichment of web shop order lines with buyer details."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, when

from tillhouse.operators.dedup import last_per_key
from tillhouse.plans.ingest.buyers import with_buyer_details
from tillhouse.sources.feeds import read_feed
from tillhouse.sources.lake import Lake, Layer
from tillhouse.streaming.runner import MicroBatch, run_stream, read_feed_stream


def stream_enrich_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    every: str | None = None
) -> DataFrame:
    """Append each new order line to a table with its buyer's name and email, and return the table.

    The lookup joins run inside each micro-batch, where Spark has size statistics and can split skewed buyer keys.
    """
    lake = Lake(spark, lake_dir)
    customers = last_per_key(
        read_feed(spark, data_dir, "master_customers"), ["customer_id"], ["row_id"]
    )
    accounts = last_per_key(
        read_feed(spark, data_dir, "master_accounts"), ["account_id"], ["row_id"]
    )
    order_lines = read_feed_stream(spark, data_dir, "shop_order_lines").select(
        "row_id", "order_id", "customer_id"
    )
    table = lake.table(Layer.STAGING, "enriched_shop_lines").create(
        _enrich_with_buyers(order_lines, customers, accounts).schema
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.append_to(table, _enrich_with_buyers(batch.rows, customers, accounts))

    run_stream(order_lines, "enriched_orders", lake, process_batch, every)
    return table.read_all()


def _enrich_with_buyers(
    order_lines: DataFrame, customers: DataFrame, accounts: DataFrame
) -> DataFrame:
    is_customer = isnotnull("customer_row_id")
    is_account = isnotnull("account_row_id")
    match_type = (
        when(is_customer & is_account, "both")
        .when(is_customer, "customer")
        .when(is_account, "account")
    )
    enriched_df = with_buyer_details(
        order_lines, customers, accounts, nulls_match=False
    )
    return enriched_df.select(
        *order_lines.columns,
        match_type.otherwise("none").alias("matched"),
        "buyer_name",
        "buyer_email"
    )
