"""Daily full refresh of the marketplace's product catalog."""

import logging
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.errors import MissingInputError
from tillhouse.functions.dates import utc_literal
from tillhouse.functions.keys import surrogate_key
from tillhouse.operators.frames import require_min_rows
from tillhouse.plans.ingest.loader import (
    RawLoad,
    write_to_landing,
    require_rows_on,
    with_lineage_columns,
)
from tillhouse.plans.period import CLOSING_TIME
from tillhouse.sources.catalog import marketplace
from tillhouse.sources.feeds import read_with_source_schema
from tillhouse.sources.formats import JSON_LINES
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import select_required
from tillhouse.sources.table import Table

logger = logging.getLogger(__name__)

# Changing the path changes the load IDs, which are hashed from it.
LOAD = RawLoad(
    marketplace.CATALOG,
    JSON_LINES,
    "datasets/source/amazon_catalog/dt={yyyy-MM-dd}/amazon_catalog_{yyyyMMdd}.json",
)

# Product fields in the marketplace catalog feed.
PRODUCT_FIELDS = (
    "product_id",
    "asin",
    "seller_sku",
    "title",
    "brand",
    "model",
    "product_type",
    "status",
    "quantity",
    "attributes_json",
    "price",
    "currency",
)


def refresh_market_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    day: date | None = None,
    load_at: datetime = CLOSING_TIME,
    landing_codec: str = "none",
) -> DataFrame:
    """Overwrite the raw catalog with the deduplicated products pulled on ``day`` (default: the latest pull date).

    The marketplace sends a full snapshot every day, so earlier snapshots are not retained. A day that is already loaded
    is skipped.
    """
    feed = read_with_source_schema(spark, data_dir, "market_catalog_rows")
    feed = select_required(feed, ["pull_date", *PRODUCT_FIELDS], "The catalog feed")
    day = day or feed.agg(F.max("pull_date")).first()[0]
    if day is None:
        raise MissingInputError("The catalog feed has no rows")
    products = feed.filter(col("pull_date") == day)
    return replace_catalog(
        products, Lake(spark, lake_dir), day, load_at, LOAD.compressed(landing_codec)
    ).read_all()


def replace_catalog(
    products: DataFrame, lake: Lake, day: date, load_at: datetime, load: RawLoad = LOAD
) -> Table:
    """Atomically overwrite the catalog with ``products``, unless ``day`` is already loaded."""
    table = lake.raw_table(load.contract)
    if day in table.partitions():
        logger.info("%s is already loaded for %s", load.contract.name, day)
        return table
    products = require_min_rows(
        select_required(products, PRODUCT_FIELDS, "The product list"),
        f"The product list of {day}",
    )
    deduped = products.distinct().withColumns(
        {"ingested_at": utc_literal(day), "row_key": surrogate_key(*PRODUCT_FIELDS)}
    )
    landed = write_to_landing(with_lineage_columns(deduped, load, load_at), load, lake)
    table.replace_all(landed.rows, audit=partial(require_rows_on, [day], table))
    return table
