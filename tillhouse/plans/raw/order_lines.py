"""Load the raw order line tables for the two online channels, retaining every line as received."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.dates import utc_day
from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.parsing import parse_amount, parse_quantity, parse_time
from tillhouse.plans.ingest import market_orders, shop_orders
from tillhouse.plans.ingest.loader import RawLoad, with_lineage_columns
from tillhouse.plans.ingest.market_payloads import validate_pulls, extract_order_records
from tillhouse.plans.period import CLOSING_TIME
from tillhouse.plans.raw.promotion import promote
from tillhouse.sources.catalog import marketplace, web_shop
from tillhouse.sources.feeds import read_feed
from tillhouse.sources.folders import is_clustered
from tillhouse.sources.lake import Lake


def promote_shop_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    load_at: datetime = CLOSING_TIME
) -> DataFrame:
    """Write every exported web shop line, tagged with its run's load ID. Malformed numbers become null."""
    typed_columns = {
        "id": col("order_item_id"),
        "quantity": parse_quantity("quantity"),
        "price": parse_amount("price"),
    }
    lines = read_feed(spark, data_dir, "shop_order_lines").withColumns(typed_columns)
    load = shop_orders.LOAD.under(web_shop.ORDER_LINE)
    skip_shuffle = is_clustered(lines, utc_day("interval_start"))
    return _promote_lines(
        lines, col("row_id"), load, Lake(spark, lake_dir), load_at, skip_shuffle
    )


def promote_market_items(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    load_at: datetime = CLOSING_TIME
) -> DataFrame:
    """Write every line from valid marketplace responses, tagged with its run's load ID."""
    pulls = validate_pulls(read_feed(spark, data_dir, "market_order_pulls"))
    typed_columns = {
        "order_date": utc_day(parse_time("created_at")),
        "amazon_order_id": col("order_id"),
        "seller_sku": col("SKU"),
        "quantity_ordered": parse_quantity("quantity"),
        "item_price_amount": parse_amount("price"),
    }
    items = extract_order_records(
        pulls, ["order_item_id", "order_id", "created_at", "SKU", "quantity", "price"]
    )
    load = market_orders.LOAD.under(marketplace.ORDER_ITEM)
    row_key = surrogate_key("pull_id", "position")
    return _promote_lines(
        items.withColumns(typed_columns), row_key, load, Lake(spark, lake_dir), load_at
    )


def _promote_lines(
    lines: DataFrame,
    row_key: Column,
    load: RawLoad,
    lake: Lake,
    load_at: datetime,
    skip_shuffle: bool = False,
) -> DataFrame:
    """Write lines to the raw table. Lineage columns roughly double the row size, so add them after any shuffle."""
    table = lake.raw_table(load.contract)
    lines = lines.withColumnRenamed("interval_start", "ingested_at")
    clustered_df = lines if skip_shuffle else table.gather(lines)
    output_df = with_lineage_columns(
        clustered_df.withColumn("row_key", row_key), load, load_at
    )
    return promote(output_df, load.contract, lake, gathered=True).read_all()
