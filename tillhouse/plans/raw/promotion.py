"""Write typed feeds to the raw layer unchanged and read them back by date partition."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tillhouse.functions.dates import date_range
from tillhouse.operators.frames import union_all
from tillhouse.session import run_concurrently
from tillhouse.sources.contracts import TableContract
from tillhouse.sources.feeds import PAYMENT_TX, TYPED_FEEDS, read_with_source_schema
from tillhouse.sources.folders import is_clustered
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import require_same_schema
from tillhouse.sources.table import Table


def promote_raw_layer(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Write every typed feed to its raw table and return per-partition statistics.

    All feed schemas are validated against their contracts before anything is written.
    """
    lake = Lake(spark, lake_dir)
    feeds = read_validated_feeds(spark, data_dir)

    def promote_feed(contract: TableContract) -> DataFrame:
        return describe_partitions(
            promote(feeds[contract.name], contract, lake), contract
        )

    return union_all(run_concurrently(spark, promote_feed, TYPED_FEEDS.values()))


def read_partition_range(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    first_day: date | None = date(2025, 3, 1),
    last_day: date | None = date(2025, 3, 31),
) -> DataFrame:
    """Read raw payments for a date range, scanning only the matching partitions.

    The payment feed is promoted first if the raw table is empty.
    """
    lake = Lake(spark, lake_dir)
    table = lake.raw_table(PAYMENT_TX)
    if not table.partitions():
        promote(
            read_with_source_schema(spark, data_dir, PAYMENT_TX.name), PAYMENT_TX, lake
        )
    return table.read(first_day, last_day).select(
        col("dt").alias("partition_date"),
        "payment_tx_id",
        "channel_code",
        "tx_ts",
        "amount",
        "ingestion_uuid",
    )


def read_validated_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return all typed feeds by name, failing on schema drift in column names, order or types."""
    feeds = {
        name: read_with_source_schema(spark, data_dir, name) for name in TYPED_FEEDS
    }
    for name, df in feeds.items():
        require_same_schema(TYPED_FEEDS[name].schema, df.schema, name)
    return feeds


def promote(
    df: DataFrame,
    contract: TableContract,
    lake: Lake,
    days: tuple[date, date] | None = None,
    gathered: bool = False,
) -> Table:
    """Overwrite raw table partitions with ``df``, whose schema must match the contract exactly.

    If ``days`` is given, only that range is overwritten, including dates for which ``df`` has no rows. The data is
    repartitioned by date unless ``gathered`` marks it as already clustered or it is detected to be.
    """
    require_same_schema(contract.schema, df.schema, contract.name)
    table = lake.raw_table(contract)
    if days:
        df = df.filter(table.partition_value().between(*days))
    gathered = gathered or is_clustered(df, table.partition_value())
    table.replace_partitions(df, date_range(*days) if days else (), gathered=gathered)
    return table


def describe_partitions(table: Table, contract: TableContract) -> DataFrame:
    """Return the row count, distinct key count and latest load timestamp for each partition."""
    return (
        table.read_all()
        .groupBy(
            lit(contract.name).alias("table_name"),
            table.partition_value().alias("partition_date"),
        )
        .agg(
            count("*").alias("row_count"),
            count_distinct(contract.key).alias("key_count"),
            F.max("load_at").alias("last_load_at"),
        )
    )
