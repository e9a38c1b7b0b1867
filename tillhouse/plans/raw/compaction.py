"""Compact the many small files that hourly loads create in each daily partition."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from tillhouse.errors import CheckFailedError
from tillhouse.functions.money import total
from tillhouse.operators.frames import literal_rows
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.feeds import POS_RECEIPTS
from tillhouse.sources.lake import Lake
from tillhouse.sources.table import Partition, Table


def compact_receipts(
    spark: SparkSession, lake_dir: str, *, days: int = 14
) -> DataFrame:
    """Compact the last ``days`` days of raw receipts, and report file counts and statistics for every partition."""
    table = Lake(spark, lake_dir).raw_table(POS_RECEIPTS)
    file_report = compact_recent(table, days)
    partition_stats = table.read_all().groupBy("business_date")
    partition_stats = partition_stats.agg(
        count("*").alias("row_count"),
        count_distinct("receipt_id").alias("receipt_count"),
        total("total_amount").alias("total_amount"),
    )
    return lookup_join(
        partition_stats,
        file_report,
        {"business_date": "partition_date"},
        nulls_match=True,
    ).select(
        "business_date",
        "compacted",
        "row_count",
        "receipt_count",
        "total_amount",
        "files_before",
        "files_after",
    )


def compact_recent(table: Table, days: int) -> DataFrame:
    """Compact the ``days`` days ending at the latest partition, and report each partition's old and new file counts."""
    files_before = table.file_counts()
    latest_date = max(filter(None, files_before), default=None)
    recent_partitions = {
        day for day in files_before if day and latest_date - day < timedelta(days=days)
    }
    compact(table, recent_partitions)
    files_after = {**files_before, **table.file_counts(recent_partitions)}
    return literal_rows(
        table.spark,
        "partition_date date, compacted boolean, files_before bigint, files_after bigint",
        [
            (day, day in recent_partitions, files_before[day], files_after[day])
            for day in files_before
        ],
    )


def compact(table: Table, partitions: Collection[date]) -> None:
    """Rewrite partitions into fewer, clustered files. The old files are replaced only if all row counts match."""
    original_df = table.read_partitions(partitions)

    def count_rows_per_partition(df: DataFrame) -> dict[Partition, int]:
        return dict(df.groupBy(table.partition_value()).count().collect())

    def validate_row_counts(compacted_df: DataFrame) -> None:
        if count_rows_per_partition(compacted_df) != count_rows_per_partition(
            original_df
        ):
            raise CheckFailedError(
                f"Compacting {table.path} would change its row counts"
            )

    table.replace_partitions(original_df, partitions, audit=validate_row_counts)
