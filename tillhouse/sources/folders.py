"""I/O helpers for Hive-style (``name=value``) partitioned directories, shared by landed files and stored tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, spark_partition_id
from pyspark.sql.types import StructType

from tillhouse.session import scoped_settings, new_scratch_path

_WRITE_SETTINGS = {
    # Opening a file costs more than writing a megabyte of rows, so parallelize even small writes across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    # Unlike Spark's default encoding, this one provides the statistics needed for data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Without a shuffle, each task sorts its entire input. Cap the input partition size so it fits in memory, and lower the
# open cost so that small files are compacted.
_CLUSTERED_WRITE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
}

# Shuffle if the write would otherwise average too many files both per partition and per task, or too few rows per file.
_MAX_FILES = 16
_MIN_ROWS_PER_FILE = 100

# IDs and hashes are mostly hex digits, which Zstandard compresses by half and Spark's default codec does not compress.
PARQUET_OPTIONS = {"compression": "zstd"}

# Stop Hadoop from writing a hidden checksum file next to every file on mounted disks. Other stores are unaffected.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def write_folder(
    df: DataFrame,
    path: str,
    file_format: str,
    options: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    gathered: bool = False,
    derived_columns: Mapping[str, Column] | None = None,
) -> None:
    """Write ``df`` to a directory that must not exist yet, sorting each file by ``sort_by``.

    Rebalancing assigns a small day or month partition to one task and splits a large one across tasks by size.
    Set ``gathered`` to skip this shuffle when the data is already clustered, with few output partitions per task.
    ``derived_columns`` are computed last, so they are neither shuffled nor sorted.
    """
    if partition_by and not gathered:
        df = df.hint("rebalance", partition_by[0])
    if sort_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    if derived_columns:
        df = df.withColumns(dict(derived_columns))
    writer = (
        df.write.format(file_format)
        .options(**_NO_CHECKSUM_OPTIONS, **(options or {}))
        .partitionBy(*partition_by)
    )
    with scoped_settings(
        df.sparkSession,
        _WRITE_SETTINGS | (_CLUSTERED_WRITE_SETTINGS if gathered else {}),
    ):
        writer.mode("errorifexists").save(path)


def is_clustered(df: DataFrame, partition_col: Column) -> bool:
    """Return whether writing ``df`` without a shuffle would produce few files, as for a feed in load order.

    This requires an extra scan of the partition column, so it is best suited to data read directly from files.
    """
    files_df = (
        df.select(spark_partition_id().alias("task"), partition_col.alias("part"))
        .groupBy("task", "part")
        .count()
    )
    totals_df = files_df.agg(
        count("*"), F.sum("count"), count_distinct("task"), count_distinct("part")
    )
    with scoped_settings(df.sparkSession, _CLUSTERED_WRITE_SETTINGS):
        num_files, num_rows, num_tasks, num_partitions = totals_df.first()
    return not num_files or num_files <= min(
        _MAX_FILES * max(num_tasks, num_partitions), num_rows / _MIN_ROWS_PER_FILE
    )


def read_folders(
    spark: SparkSession,
    paths: Sequence[str],
    file_format: str,
    schema: StructType,
    options: Mapping[str, str],
) -> DataFrame:
    """Read files or directories with an explicit schema, using one listing task per core rather than per directory."""
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    with scoped_settings(spark, listing_conf):
        return spark.read.load(list(paths), file_format, schema, **options)


def stash(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in a scratch directory, using far less space than a checkpoint."""
    path = new_scratch_path(df.sparkSession, "stash")
    write_folder(df, path, "parquet", PARQUET_OPTIONS)
    return read_folders(df.sparkSession, [path], "parquet", df.schema, {})
