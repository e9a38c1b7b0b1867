"""Streaming ingestion of the web shop's customer exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillhouse.functions.text import cleaned
from tillhouse.plans.ingest.shop_customers import clean_customers
from tillhouse.sources.feeds import get_feed_schema
from tillhouse.sources.formats import (
    EXTERNAL_CSV_OPTIONS,
    to_string_schema,
    parse_csv_rows,
)
from tillhouse.sources.lake import Lake, Layer
from tillhouse.sources.schemas import conform_to_schema
from tillhouse.sources.table import Layout
from tillhouse.streaming.runner import MicroBatch, read_landing_stream, run_stream


def ingest_customer_files(
    spark: SparkSession,
    landing_dir: str,
    *,
    lake_dir: str | None = None,
    every: str | None = None
) -> DataFrame:
    """Append the cleaned rows of each new CSV file to a raw table, and return the table.

    Rows without an id are quarantined unchanged and do not block valid rows.
    """
    lake = Lake(spark, lake_dir)
    schema = get_feed_schema("shop_customer_rows")
    raw_df = read_landing_stream(
        spark, landing_dir, to_string_schema(schema), "csv", **EXTERNAL_CSV_OPTIONS
    )
    raw_df = raw_df.withColumn("landed_file", col("_metadata.file_path"))
    typed_df = conform_to_schema(
        raw_df, StructType([*schema]).add("landed_file", "string")
    )
    customers = lake.table(
        Layer.RAW, "streamed_customers", Layout("ingested_at")
    ).create(_clean_valid_customers(typed_df).schema)
    quarantine = lake.table(Layer.QUARANTINE, "streamed_customers").create(
        typed_df.schema
    )

    def process_batch(batch: MicroBatch) -> None:
        parsed_df = parse_csv_rows(batch.rows, schema)
        batch.append_to(quarantine, parsed_df.filter(cleaned("id").isNull()))
        batch.append_to(customers, _clean_valid_customers(parsed_df))

    run_stream(raw_df, "customer_files", lake, process_batch, every)
    return customers.read_all()


def _clean_valid_customers(df: DataFrame) -> DataFrame:
    return (
        clean_customers(df)
        .dropna(subset=["id"])
        .select(
            "row_id",
            col("interval_start").alias("ingested_at"),
            "id",
            "email",
            "verified_email",
            "addresses_json",
            "session_id",
            col("landed_file").alias("source_file"),
        )
    )
