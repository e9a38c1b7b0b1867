"""Hourly load of the web shop's customer exports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from tillhouse.functions.parsing import parse_time
from tillhouse.functions.text import cleaned, is_verified
from tillhouse.plans.ingest.loader import (
    PreparedBatch,
    RawLoad,
    load_runs,
    reject_invalid_runs,
)
from tillhouse.plans.period import CLOSING_TIME
from tillhouse.sources.catalog import web_shop
from tillhouse.sources.feeds import read_with_source_schema
from tillhouse.sources.formats import CSV
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import select_required
from tillhouse.sources.table import Table

# Changing the path changes the load IDs, which are hashed from it.
LOAD = RawLoad(
    web_shop.CUSTOMER,
    CSV,
    "datasets/source/shopify_customers/dt={yyyy-MM-dd}/hr={HH}/shopify_customers_{yyyyMMdd}T{HHmmss}.csv",
)

# Required export columns. The exporter's own lineage columns must be present even though the load overwrites them.
EXPORT_COLUMNS = (
    "ingested_at",
    "id",
    "email",
    "verified_email",
    "addresses_json",
    "load_id",
    "session_id",
    "source_file",
    "source_ts",
    "ingestion_uuid",
)


def ingest_shop_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    run: datetime | None = None,
    load_at: datetime = CLOSING_TIME,
    landing_codec: str = "none",
) -> DataFrame:
    """Clean the exported customer rows and append them to the raw customer table without deduplicating.

    The entire run is rejected if any of its rows is missing an ID. Returns the full table.
    """
    exported = read_with_source_schema(spark, data_dir, "shop_customer_rows")
    return load_shop_customers(
        exported, Lake(spark, lake_dir), run, load_at, LOAD.compressed(landing_codec)
    ).read_all()


def load_shop_customers(
    exported: DataFrame,
    lake: Lake,
    run: datetime | None,
    load_at: datetime,
    load: RawLoad = LOAD,
) -> Table:
    """Load export rows into the raw customer table. ``exported`` must include ``interval_start`` and ``row_id``."""
    exported = select_required(
        exported, ["row_id", "interval_start", *EXPORT_COLUMNS], "The customer export"
    )
    return load_runs(exported, _prepare_customers, load, lake, run, load_at)


def clean_customers(exported: DataFrame) -> DataFrame:
    """Clean the export's string columns and parse ``verified_email`` as a boolean."""
    cleaned_columns = {
        name: cleaned(name) for name in ("id", "email", "addresses_json", "session_id")
    }
    return exported.withColumns(
        {**cleaned_columns, "verified_email": is_verified("verified_email")}
    )


def _prepare_customers(exported: DataFrame) -> PreparedBatch:
    customers = clean_customers(exported).withColumns(
        {
            "ingested_at": col("interval_start"),
            "source_ts": parse_time("source_ts"),
            "row_key": col("row_id"),
        }
    )
    return reject_invalid_runs(customers, isnull("id"), "row without id")
