"""Hourly load of the marketplace's order API responses."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, transform

from tillhouse.functions.dates import utc_day
from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.parsing import parse_amount, parse_flag, parse_time
from tillhouse.plans.ingest.buyers import with_buyer_details
from tillhouse.plans.ingest.loader import PreparedBatch, RawLoad, load_runs
from tillhouse.plans.ingest.market_payloads import (
    ORDER_FIELDS,
    validate_pulls,
    extract_order_records,
    get_rejected_pulls,
)
from tillhouse.plans.period import CLOSING_TIME
from tillhouse.session import checkpoint
from tillhouse.sources.catalog import marketplace
from tillhouse.sources.feeds import read_buyer_lookups, read_feed
from tillhouse.sources.formats import JSON_LINES
from tillhouse.sources.lake import Lake
from tillhouse.sources.table import Table

# Changing the path changes the load IDs, which are hashed from it.
LOAD = RawLoad(
    marketplace.ORDER,
    JSON_LINES,
    "datasets/source/amazon_orders/dt={yyyy-MM-dd}/hr={HH}/amazon_orders_{yyyyMMdd}T{HHmmss}.json",
)

# The API only returns dispatched, marketplace-fulfilled orders for a single storefront.
FIXED_VALUES = {
    "order_status": "Dispatched",
    "fulfillment_channel": "AFN",
    "sales_channel": "Amazon.de",
}


def ingest_market_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    run: datetime | None = None,
    load_at: datetime = CLOSING_TIME,
    landing_codec: str = "none",
) -> DataFrame:
    """Enrich the orders from valid marketplace responses with buyer details and append them to the raw order table.

    The grain is one row per order and distinct line total; see ``market_order_grain_audit`` for the revenue impact.
    Returns the full table.
    """
    pulls = read_feed(spark, data_dir, "market_order_pulls")
    customers, accounts = read_buyer_lookups(spark, data_dir)
    load = LOAD.compressed(landing_codec)
    return load_market_orders(
        pulls, customers, accounts, Lake(spark, lake_dir), run, load_at, load
    ).read_all()


def load_market_orders(
    pulls: DataFrame,
    customers: DataFrame,
    accounts: DataFrame,
    lake: Lake,
    run: datetime | None,
    load_at: datetime,
    load: RawLoad = LOAD,
) -> Table:
    """Load API responses into the raw order table. ``pulls`` must include ``interval_start`` and ``pull_id``."""
    return load_runs(
        pulls,
        partial(_prepare_orders, customers=customers, accounts=accounts),
        load,
        lake,
        run,
        load_at,
    )


def _prepare_orders(
    pulls: DataFrame, customers: DataFrame, accounts: DataFrame
) -> PreparedBatch:
    projected = transform(
        "records",
        lambda record: struct(*(record[name].alias(name) for name in ORDER_FIELDS)),
    )
    validated = checkpoint(
        validate_pulls(pulls).withColumn("records", projected).drop("metadata")
    )
    deduped = (
        extract_order_records(validated, ORDER_FIELDS)
        .select("interval_start", *ORDER_FIELDS)
        .distinct()
    )
    orders = with_buyer_details(deduped, customers, accounts, nulls_match=True).select(
        col("interval_start").alias("ingested_at"),
        surrogate_key(*ORDER_FIELDS, "customer_row_id", "account_row_id").alias(
            "row_key"
        ),
        col("order_id").alias("amazon_order_id"),
        utc_day(parse_time("created_at")).alias("purchase_date"),
        parse_time("processed_at").alias("last_update_date"),
        *(lit(value).alias(name) for name, value in FIXED_VALUES.items()),
        "buyer_name",
        "buyer_email",
        "shipping_address_json",
        "currency",
        parse_amount("total_price").alias("order_total"),
        parse_flag("is_b2b").alias("is_b2b"),
    )
    return PreparedBatch(
        orders, get_rejected_pulls(validated), by=("interval_start", "pull_id")
    )
