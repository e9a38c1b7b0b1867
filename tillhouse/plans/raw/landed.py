"""Promote JSON records from the landing zone to raw tables by date range."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    unix_micros,
    when,
)

from tillhouse.errors import MissingInputError, PartitionFilterError
from tillhouse.functions.dates import utc_day
from tillhouse.functions.money import MONEY, zero_if_null, total
from tillhouse.operators.frames import literal_rows, union_all
from tillhouse.operators.merge import append_new
from tillhouse.plans.period import LAST_DAY
from tillhouse.plans.raw.promotion import promote
from tillhouse.session import run_concurrently
from tillhouse.sources import files
from tillhouse.sources.catalog import RAW_CONTRACTS
from tillhouse.sources.contracts import TableContract
from tillhouse.sources.feeds import get_feed_schema, read_feed
from tillhouse.sources.folders import PARQUET_OPTIONS, stash, write_folder
from tillhouse.sources.lake import Lake, Layer
from tillhouse.sources.records import RECORD_TABLES, get_record_fields, parse_records
from tillhouse.sources.table import Table

logger = logging.getLogger(__name__)

_SUMMED_TYPES = ("string", "bigint", MONEY, "boolean")


def promote_landed_table(
    spark: SparkSession,
    landing_dir: str,
    *,
    table: str,
    first_day: date,
    last_day: date,
    lake_dir: str | None = None,
) -> DataFrame:
    """Overwrite a date range of any raw table with the records in ``landing_dir`` and return that range.

    Other partitions are untouched, so backfills and overlapping reruns are safe, and a failed promotion leaves the
    table unchanged. Malformed records and those without a partition date are quarantined with a rejection reason.
    """
    if table not in RAW_CONTRACTS:
        raise MissingInputError(f"There is no raw table called {table}")
    if first_day is None or last_day is None:
        raise PartitionFilterError(
            f"Promoting {table} needs a first day and a last day"
        )
    landed_df = read_landed(spark, landing_dir)
    lake = Lake(spark, lake_dir)
    raw_table = promote_records(
        landed_df, RAW_CONTRACTS[table], lake, (first_day, last_day)
    )
    return raw_table.read(first_day, last_day).select(
        *RAW_CONTRACTS[table].schema.names
    )


def promote_landed_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    backfill_from: date = date(2025, 1, 1),
    backfill_to: date = date(2025, 4, 30),
    recent_from: date = date(2025, 4, 1),
    recent_to: date = LAST_DAY,
) -> DataFrame:
    """Land the source records by table, promote the backfill and then the recent range, and profile the stored columns.

    The two date ranges may overlap.
    """
    lake = Lake(spark, lake_dir)
    landing_dirs = land_records(spark, data_dir, lake)

    def promote_and_unpivot(contract: TableContract) -> DataFrame:
        valid_df = _parse_valid_records(
            read_landed(spark, landing_dirs[contract.name]), contract, lake
        )
        promote(valid_df, contract, lake, (backfill_from, backfill_to))
        return _unpivot_columns(
            promote(valid_df, contract, lake, (recent_from, recent_to)).read_all(),
            contract,
        )

    return _profile_columns(
        union_all(run_concurrently(spark, promote_and_unpivot, RECORD_TABLES.values()))
    )


def land_records(spark: SparkSession, data_dir: str, lake: Lake) -> dict[str, str]:
    """Write the source records to a new landing directory, partitioned by raw table, and return each table's path.

    Records with an unrecognized table name go to the ``unknown`` partition.
    """
    batch_dir = lake.new_folder("landing")
    df = read_feed(spark, data_dir, "source_records")
    partition_col = when(
        col("raw_table").isin(*RECORD_TABLES), col("raw_table")
    ).otherwise("unknown")
    # Skip the shuffle: the catalog bounds the partition count, so each task can write its own file per partition.
    write_folder(
        df.withColumn("table", partition_col),
        batch_dir,
        "parquet",
        PARQUET_OPTIONS,
        ["table"],
        gathered=True,
    )
    landing_dirs = {name: f"{batch_dir}/table={name}" for name in RECORD_TABLES}
    for path in landing_dirs.values():
        files.ensure_dir(spark, path)
    return landing_dirs


def read_landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read a landing directory's Parquet files: the unparsed ``record``, its ``row_id`` and load metadata columns."""
    if not files.exists(spark, landing_dir):
        raise MissingInputError(f"There is no landing folder at {landing_dir}")
    return spark.read.schema(get_feed_schema("source_records")).parquet(landing_dir)


def promote_records(
    landed_df: DataFrame,
    contract: TableContract,
    lake: Lake,
    days: tuple[date, date] | None = None,
) -> Table:
    """Promote valid records, optionally limited to the date range ``days``.

    For tables partitioned by ingestion date, the range filter is applied before parsing.
    """
    if days and contract.partition_by == "ingested_at":
        landed_df = landed_df.filter(utc_day("ingested_at").between(*days))
    return promote(
        _parse_valid_records(landed_df, contract, lake), contract, lake, days
    )


def _parse_valid_records(
    df: DataFrame, contract: TableContract, lake: Lake
) -> DataFrame:
    reason = when(~col("is_readable"), "unreadable").when(
        isnull(contract.partition_by), "no day"
    )
    quarantine_columns = {
        "set_aside_as": reason,
        "record": when(reason.isNotNull(), col("record")),
    }
    parsed_df = stash(parse_records(df, contract).withColumns(quarantine_columns))
    rejected_df = parsed_df.dropna(subset=["set_aside_as"]).select(
        *df.columns, col("set_aside_as").alias("reason")
    )
    if not rejected_df.isEmpty():
        quarantine = lake.table(Layer.QUARANTINE, f"{contract.name}_records")
        append_new(quarantine, rejected_df, ["row_id"])
        logger.warning(
            "%s has records that are unreadable or have no day, see %s",
            contract.name,
            quarantine.path,
        )
    return parsed_df.filter("is_readable").select(*contract.schema.names)


def _unpivot_columns(df: DataFrame, contract: TableContract) -> DataFrame:
    """Unpivot to one row per cell, with a string for distinct counts, an amount for sums and a date for min/max."""

    def build_cell_struct(name: str, dtype: str) -> Column:
        value = col(name)
        amount = (
            length(value)
            if dtype == "string"
            else value if dtype in _SUMMED_TYPES else lit(None)
        )
        day = (
            utc_day(value)
            if dtype == "timestamp"
            else value if dtype == "date" else lit(None)
        )
        return struct(
            lit(name).alias("column_name"),
            (unix_micros(value) if dtype == "timestamp" else value)
            .cast("string")
            .alias("value"),
            amount.cast(MONEY).alias("amount"),
            day.cast("date").alias("day"),
        )

    cells = array(
        *(
            build_cell_struct(name, dtype)
            for name, dtype in get_record_fields(contract).items()
        )
    )
    return df.select(lit(contract.name).alias("table_name"), inline(cells))


def _profile_columns(df: DataFrame) -> DataFrame:
    keys = ["table_name", "column_name"]
    value_counts = df.groupBy(*keys, "value", "day").agg(
        count("*").alias("rows"), F.sum("amount").alias("amount")
    )
    fields = [
        (table, name, dtype in _SUMMED_TYPES)
        for table, contract in RECORD_TABLES.items()
        for name, dtype in get_record_fields(contract).items()
    ]
    fields_df = literal_rows(
        df.sparkSession,
        "table_name string, column_name string, is_summed boolean",
        fields,
    )
    return (
        union_all([fields_df, value_counts])
        .groupBy(*keys)
        .agg(
            total("rows").alias("row_count"),
            total(when(isnotnull("value"), col("rows"))).alias("filled_count"),
            count("value").alias("distinct_count"),
            when(bool_or("is_summed"), zero_if_null(F.sum("amount"))).alias(
                "value_total"
            ),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
