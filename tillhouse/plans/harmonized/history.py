"""Customer and product history (SCD Type 2), and point-in-time lookups for orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit, lower

from tillhouse.functions.dates import hour_start, utc_day
from tillhouse.functions.parsing import parse_amount
from tillhouse.operators.dedup import last_per_key
from tillhouse.operators.frames import literal_rows
from tillhouse.operators.history import apply_snapshot, build_scd2_versions
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.temporal import as_of_join, interval_join
from tillhouse.plans.ingest.shop_customers import clean_customers
from tillhouse.plans.staging.order_lines import build_shop_lines
from tillhouse.plans.staging.products import (
    deduplicate_catalog,
    filter_products_with_id,
)
from tillhouse.session import checkpoint
from tillhouse.sources.feeds import read_feed
from tillhouse.sources.lake import Lake, Layer
from tillhouse.sources.schemas import parse_schema
from tillhouse.sources.table import Layout, Table

TRACKED_CUSTOMER_COLUMNS = ("email", "verified_email", "addresses_json")
TRACKED_PRODUCT_COLUMNS = ("title", "brand", "status", "price")

_PRODUCT_HISTORY_SCHEMA = """product_id string, valid_from date, valid_to date, end_reason string, title string, brand string,
    status string, price string"""


def customer_history_scd2(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Store the SCD Type 2 history of each web shop customer's email, verification status and address.

    Exports include unchanged customers, but only a change creates a new version. Each version is valid from its run
    (inclusive) to the next version's run (exclusive).
    """
    versions = build_customer_versions(read_feed(spark, data_dir, "shop_customer_rows"))
    return Lake(spark, lake_dir).store(
        Layer.HARMONIZED, "customer_history_scd2", versions
    )


def product_snapshot_merge(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Merge unprocessed catalog snapshots into the product history table, oldest first.

    The raw catalog holds a single day's snapshot, so this table preserves earlier titles and prices. A product's
    version is closed when it is missing from a snapshot, and a new one is opened if it reappears.
    """
    catalog = read_feed(spark, data_dir, "market_catalog_rows")
    history = product_history_table(Lake(spark, lake_dir))
    for pull_date in get_pull_dates(catalog):
        merge_product_snapshot(
            history, catalog.filter(col("pull_date") == pull_date), pull_date
        )
    return history.read_all()


def lines_at_catalog_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each web shop order line to its product in the catalog snapshot in effect on the order date.

    This identifies sales that deviated from the list price or were made while the product was unlisted. If a product is
    missing from that snapshot, there is no fallback to an older one.
    """
    catalog = read_feed(spark, data_dir, "market_catalog_rows")
    dates = get_pull_dates(catalog)
    pull_intervals = literal_rows(
        spark,
        "pull_date date, next_pull date",
        zip(dates, [*dates[1:], None], strict=False),
    )
    pull_intervals = pull_intervals.select(
        "pull_date", date_sub("next_pull", 1).alias("last_day")
    )
    lines = build_shop_lines(spark, data_dir).withColumn(
        "order_date", utc_day("created_at")
    )
    lines_with_pull_date = interval_join(
        lines, pull_intervals, [], "order_date", "pull_date", "last_day", "left"
    )

    catalog_entries = deduplicate_catalog(catalog).select(
        "pull_date",
        "product_id",
        lit(True).alias("is_listed"),
        col("status").alias("catalog_status"),
        parse_amount("price").alias("catalog_price"),
    )
    lines_with_pull_date = lines_with_pull_date.select(
        "order_item_id", "product_id", "price", "pull_date"
    )
    return lookup_join(
        lines_with_pull_date, catalog_entries, ["pull_date", "product_id"]
    ).fillna({"is_listed": False})


def orders_at_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each web shop order to its customer's email and address as of the order time.

    Exports are loaded on the hour, so truncating the order time to the hour selects the same version. Orders placed
    before the customer's first export have no matching version.
    """
    lines = build_shop_lines(spark, data_dir).dropna(subset=["customer_id"])
    orders = lines.groupBy("order_id", "customer_id").agg(
        F.min("created_at").alias("created_at")
    )
    orders = checkpoint(orders.withColumn("hour", hour_start("created_at")))
    versions = build_customer_versions(
        read_feed(spark, data_dir, "shop_customer_rows")
    ).drop("valid_to")
    return as_of_join(orders, versions, ["customer_id"], "hour", "valid_from").drop(
        "hour"
    )


def build_customer_versions(raw_customers: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions from the web shop customer exports, keeping the last row per customer and run."""
    customers = clean_customers(raw_customers).withColumns(
        {"customer_id": col("id"), "email": lower("email")}
    )
    latest_per_run = last_per_key(
        customers.dropna(subset=["customer_id"]),
        ["customer_id", "interval_start"],
        ["row_id"],
    )
    return build_scd2_versions(
        latest_per_run, "customer_id", "interval_start", TRACKED_CUSTOMER_COLUMNS
    )


def product_history_table(lake: Lake) -> Table:
    """Return the history table, partitioned by ``valid_to`` so a merge rewrites only the partition of open versions."""
    table = lake.table(
        Layer.HARMONIZED,
        "product_history",
        Layout("valid_to", cluster_by=("product_id",)),
    )
    return table.create(parse_schema(_PRODUCT_HISTORY_SCHEMA))


def merge_product_snapshot(
    history: Table, snapshot: DataFrame, pull_date: date
) -> None:
    """Merge a full catalog snapshot into the history. No-op if ``pull_date`` is on or before the last merged date."""
    if pull_date.isoformat() <= history.notes().get("last_snapshot", ""):
        return
    products = last_per_key(
        filter_products_with_id(snapshot), ["product_id"], ["row_id"]
    )
    versions = apply_snapshot(
        history.read_partitions([None]),
        products,
        "product_id",
        TRACKED_PRODUCT_COLUMNS,
        pull_date,
    )
    history.replace_partitions(
        versions, [None], {"last_snapshot": pull_date.isoformat()}
    )


def get_pull_dates(catalog: DataFrame) -> list[date]:
    """Return the distinct catalog pull dates in ascending order."""
    return sorted(row[0] for row in catalog.select("pull_date").distinct().collect())
