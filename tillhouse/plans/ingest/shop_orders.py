"""Hourly load of the web shop's order exports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct

from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.money import cents_half_even, total
from tillhouse.functions.parsing import (
    is_malformed,
    parse_amount,
    parse_quantity,
    parse_time,
)
from tillhouse.functions.text import trimmed
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.ingest.loader import (
    PreparedBatch,
    RawLoad,
    load_runs,
    reject_invalid_runs,
)
from tillhouse.plans.period import CLOSING_TIME
from tillhouse.sources.catalog import web_shop
from tillhouse.sources.feeds import read_with_source_schema
from tillhouse.sources.folders import stash
from tillhouse.sources.formats import CSV
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import select_required
from tillhouse.sources.table import Table

# Changing the path changes the load IDs, which are hashed from it.
LOAD = RawLoad(
    web_shop.ORDER,
    CSV,
    "datasets/source/shopify_orders/dt={yyyy-MM-dd}/hr={HH}/shopify_orders_{yyyyMMdd}T{HHmmss}.csv",
)

ORDER_COLUMNS = (
    "order_id",
    "created_at",
    "processed_at",
    "currency",
    "customer_id",
    "is_b2b",
)
EXPORT_COLUMNS = (*ORDER_COLUMNS, "quantity", "total_price")

# The shop exports only paid and fulfilled orders and does not track campaigns, so these columns are constant.
FIXED_VALUES = {
    "financial_status": "PAID",
    "fulfillment_status": "Fulfilled",
    "source_name": "Shopify",
    "utm_source": "na",
    "utm_medium": "na",
    "utm_campaign": "na",
}


def ingest_shop_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    run: datetime | None = None,
    load_at: datetime = CLOSING_TIME,
    landing_codec: str = "none",
) -> DataFrame:
    """Aggregate the lines of each run's latest export into orders and append them to the raw order table.

    The entire run is rejected if it contains a malformed timestamp or number. Returns the full table.
    """
    lines = read_with_source_schema(spark, data_dir, "shop_order_lines")
    return load_shop_orders(
        lines, Lake(spark, lake_dir), run, load_at, LOAD.compressed(landing_codec)
    ).read_all()


def load_shop_orders(
    lines: DataFrame,
    lake: Lake,
    run: datetime | None,
    load_at: datetime,
    load: RawLoad = LOAD,
) -> Table:
    """Load export lines, which must include ``interval_start``, ``file_name`` and ``file_modified_at``."""
    required = ["interval_start", "file_name", "file_modified_at", *EXPORT_COLUMNS]
    return load_runs(
        select_required(lines, required, "The order export"),
        prepare_orders,
        load,
        lake,
        run,
        load_at,
    )


def prepare_orders(lines: DataFrame) -> PreparedBatch:
    """Aggregate export lines into raw orders and reject runs with malformed values.

    Lines are grouped by their raw string values before cleaning, so inconsistently formatted lines of the same order
    produce separate rows. Lines with a null in any of ``ORDER_COLUMNS`` are dropped.
    """
    complete_lines = keep_latest_file_per_run(lines).dropna(subset=ORDER_COLUMNS)
    has_bad_number = is_malformed("quantity", parse_quantity) | is_malformed(
        "total_price", parse_amount
    )
    order_totals = complete_lines.groupBy("interval_start", *ORDER_COLUMNS).agg(
        total(parse_quantity("quantity")).alias("total_items"),
        cents_half_even(total(parse_amount("total_price"))).alias("total_price"),
        bool_or(has_bad_number).alias("has_bad_number"),
    )
    has_bad_timestamp = is_malformed("created_at", parse_time) | is_malformed(
        "processed_at", parse_time
    )
    orders = order_totals.select(
        col("interval_start").alias("ingested_at"),
        surrogate_key(*ORDER_COLUMNS).alias("row_key"),
        trimmed("order_id").alias("id"),
        parse_time("created_at").alias("created_at"),
        parse_time("processed_at").alias("processed_at"),
        trimmed("currency").alias("currency"),
        trimmed("customer_id").alias("customer_id"),
        "total_items",
        "total_price",
        (col("has_bad_number") | has_bad_timestamp).alias("is_malformed"),
    )
    constants = {name: lit(value) for name, value in FIXED_VALUES.items()}
    return reject_invalid_runs(
        stash(orders).withColumns(constants),
        col("is_malformed"),
        "malformed time or number",
    )


def keep_latest_file_per_run(lines: DataFrame) -> DataFrame:
    """Keep only the lines from each run's latest file, since retried runs leave older, incomplete files behind."""
    latest_files = lines.groupBy("interval_start").agg(
        F.max(struct("file_modified_at", "file_name")).alias("file")
    )
    latest_files = stash(latest_files.select("interval_start", "file.*"))
    return lookup_join(lines, latest_files, latest_files.columns, "left_semi")
