"""Load the manually maintained lookup files and static seed data into tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_distinct, length, lit, when
from pyspark.sql.types import StringType, StructType

from tillhouse.functions.money import total
from tillhouse.operators.checks import run_checks
from tillhouse.operators.frames import literal_rows, union_all
from tillhouse.plans.quality.declared import SEED_CHECKS
from tillhouse.sources.feeds import get_feed_schema
from tillhouse.sources.formats import read_csv_by_name
from tillhouse.sources.lake import Lake, Layer
from tillhouse.sources.seeds import SEEDS

LOOKUP_FILES = ("master_customers", "master_accounts")


def load_lookup_files(
    spark: SparkSession, csv_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the customer and account lookups from ``<csv_dir>/<name>.csv`` and return their column profiles.

    The order loads get buyer details from these tables. A missing or empty file, or a missing column, fails the job
    and leaves that table unchanged.
    """
    lake = Lake(spark, lake_dir)
    return describe_columns(
        {
            name: load_lookup(
                lake, name, f"{csv_dir}/{name}.csv", get_feed_schema(name)
            )
            for name in LOOKUP_FILES
        }
    )


def load_lookup(lake: Lake, name: str, path: str, schema: StructType) -> DataFrame:
    """Overwrite a lookup table from a CSV file. Empty strings become null; all other values are unchanged."""
    return lake.store(Layer.LOOKUPS, name, read_csv_by_name(lake.spark, path, schema))


def load_seeds(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write each seed to a lookup table so it can be queried in SQL, and return the data quality check results."""
    lake = Lake(spark, lake_dir)
    seed_tables = {
        seed.name: lake.store(Layer.LOOKUPS, seed.name, seed.read(spark))
        for seed in SEEDS
    }
    return run_checks(seed_tables, SEED_CHECKS)


def describe_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column to expose data loss: row, non-null and distinct counts, plus total length for strings."""
    spark = next(iter(tables.values())).sparkSession
    column_metadata = literal_rows(
        spark,
        "table_name string, column_name string, is_text boolean",
        [
            (name, f.name, isinstance(f.dataType, StringType))
            for name, df in tables.items()
            for f in df.schema
        ],
    )
    unpivoted = [
        df.select(
            lit(name).alias("table_name"),
            *(col(column).cast("string") for column in df.columns),
        )
        .unpivot("table_name", df.columns, "column_name", "value")
        .withColumn("is_cell", lit(True))
        for name, df in tables.items()
    ]
    # Include the column metadata in the union so that empty tables still appear in the profile.
    return (
        union_all([column_metadata, *unpivoted])
        .groupBy("table_name", "column_name")
        .agg(
            count("is_cell").alias("row_count"),
            count("value").alias("filled_count"),
            count_distinct("value").alias("distinct_count"),
            when(bool_or("is_text"), total(length("value"))).alias("total_chars"),
        )
    )
