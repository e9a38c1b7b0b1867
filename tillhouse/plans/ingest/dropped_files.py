"""Single-run variants of the four ingestion jobs that read source system file drops instead of feeds."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.errors import MissingInputError
from tillhouse.functions.dates import to_utc_datetime, utc_literal
from tillhouse.plans.ingest import (
    market_catalog,
    market_orders,
    shop_customers,
    shop_orders,
)
from tillhouse.plans.ingest.lookups import LOOKUP_FILES
from tillhouse.session import checkpoint
from tillhouse.sources.formats import (
    find_latest_file,
    read_csv_by_name,
    with_file_metadata,
)
from tillhouse.sources.lake import Lake, Layer
from tillhouse.sources.payloads import (
    ACCEPTED,
    explode_accepted_records,
    parse_envelopes,
    read_payload_files,
)
from tillhouse.sources.table import Table


def ingest_shop_order_export(
    spark: SparkSession,
    export_dir: str,
    *,
    lake_dir: str,
    run: datetime,
    load_at: datetime,
) -> DataFrame:
    """Load the latest order CSV in ``export_dir`` as one run, and return the run's rows."""
    lines = with_file_metadata(
        _read_latest_export(spark, export_dir, shop_orders.EXPORT_COLUMNS)
    )
    lines = lines.withColumn("interval_start", utc_literal(run))
    return _rows_of(
        run, shop_orders.load_shop_orders(lines, Lake(spark, lake_dir), run, load_at)
    )


def ingest_shop_customer_export(
    spark: SparkSession,
    export_dir: str,
    *,
    lake_dir: str,
    run: datetime,
    load_at: datetime,
) -> DataFrame:
    """Load the latest customer CSV in ``export_dir`` as one run, and return the run's rows."""
    raw_customers = _read_latest_export(
        spark, export_dir, shop_customers.EXPORT_COLUMNS
    )
    # Checkpoint so the nondeterministic row ids stay stable across downstream steps and retries.
    raw_customers = checkpoint(
        raw_customers.withColumn("row_id", monotonically_increasing_id())
    )
    raw_customers = raw_customers.withColumn("interval_start", utc_literal(run))
    return _rows_of(
        run,
        shop_customers.load_shop_customers(
            raw_customers, Lake(spark, lake_dir), run, load_at
        ),
    )


def ingest_market_order_responses(
    spark: SparkSession,
    response_dir: str,
    *,
    lake_dir: str,
    run: datetime,
    load_at: datetime,
) -> DataFrame:
    """Load a directory of saved order responses as one run, with buyer details from the lake's lookup tables."""
    lake = Lake(spark, lake_dir)
    responses = read_payload_files(spark, response_dir).withColumn(
        "interval_start", utc_literal(run)
    )
    customers, accounts = (
        lake.table(Layer.LOOKUPS, name).read_all() for name in LOOKUP_FILES
    )
    return _rows_of(
        run,
        market_orders.load_market_orders(
            responses, customers, accounts, lake, run, load_at
        ),
    )


def ingest_market_catalog_responses(
    spark: SparkSession,
    response_dir: str,
    *,
    lake_dir: str,
    day: date,
    load_at: datetime,
) -> DataFrame:
    """Overwrite the catalog from a directory of saved product responses. Any rejected page aborts the whole refresh."""
    pages = checkpoint(
        parse_envelopes(
            read_payload_files(spark, response_dir), market_catalog.PRODUCT_FIELDS
        )
    )
    rejected_page = pages.filter(col("verdict") != ACCEPTED).select("verdict").first()
    if rejected_page:
        raise MissingInputError(
            f"A product response in {response_dir} is refused as {rejected_page['verdict']}"
        )
    products = explode_accepted_records(pages, market_catalog.PRODUCT_FIELDS, keep=[])
    return market_catalog.replace_catalog(
        products, Lake(spark, lake_dir), day, load_at
    ).read_all()


def _read_latest_export(
    spark: SparkSession, export_dir: str, columns: Sequence[str]
) -> DataFrame:
    string_schema = StructType([StructField(name, StringType()) for name in columns])
    return read_csv_by_name(
        spark, find_latest_file(spark, export_dir, "*.csv"), string_schema
    )


def _rows_of(run: datetime, table: Table) -> DataFrame:
    return table.read_partitions([to_utc_datetime(run).date()]).filter(
        col("ingested_at") == utc_literal(run)
    )
