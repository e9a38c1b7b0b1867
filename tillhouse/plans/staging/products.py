"""Staging for the marketplace product catalog, whose product ids are shared by all channels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.functions.money import cents_half_even
from tillhouse.functions.parsing import parse_amount
from tillhouse.functions.text import non_blank
from tillhouse.operators.dedup import last_per_key
from tillhouse.operators.flatten import flatten_json
from tillhouse.operators.frames import compute_once, require_min_rows
from tillhouse.sources.feeds import read_feed
from tillhouse.sources.lake import Lake, Layer

CATALOG_ORDER = ("pull_date", "row_id")


def sellable_products(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    at_least: int = 3
) -> DataFrame:
    """Return the available products from the latest pull, with prices rounded to cents.

    Available rows with an unparseable price are quarantined. Fails if fewer than ``at_least`` rows remain.
    """
    available = filter_latest_pull(
        read_feed(spark, data_dir, "market_catalog_rows")
    ).filter(col("status") == "Available")
    available = available.select("row_id", "product_id", "seller_sku", "price")
    price = parse_amount("price")
    Lake(spark, lake_dir).table(Layer.QUARANTINE, "unpriced_products").replace_all(
        available.filter(price.isNull())
    )
    sellable = available.filter((col("product_id") != "") & price.isNotNull())
    return require_min_rows(
        sellable.withColumn("price", cents_half_even(price)),
        "The sellable catalog",
        at_least,
    )


def flatten_product_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each product's latest attribute JSON into one typed row per value, without a predefined schema.

    Attributes vary by product and are subject to schema drift, so they are emitted as rows keyed by JSON path rather
    than as columns.
    """
    products = filter_products_with_id(
        read_feed(spark, data_dir, "market_catalog_rows")
    )
    attributes = flatten_json(
        last_per_key(products, ["product_id"], CATALOG_ORDER),
        "product_id",
        "attributes_json",
    )
    return attributes.withColumnRenamed("path", "attribute_path")


def filter_latest_pull(catalog: DataFrame) -> DataFrame:
    """Return the rows for the latest ``pull_date``. The date is collected first to enable predicate pushdown."""
    return catalog.filter(
        col("pull_date") == catalog.agg(F.max("pull_date")).first()[0]
    )


def filter_products_with_id(catalog: DataFrame) -> DataFrame:
    """Trim ``product_id`` and drop catalog rows where it is null or blank."""
    return compute_once(catalog, product_id=non_blank("product_id")).dropna(
        subset=["product_id"]
    )


def deduplicate_catalog(catalog: DataFrame) -> DataFrame:
    """Deduplicate the catalog by pull date and product id, keeping the row with the highest ``row_id``."""
    return last_per_key(
        filter_products_with_id(catalog), ["pull_date", "product_id"], ["row_id"]
    )
