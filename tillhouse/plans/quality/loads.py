"""Load monitoring: freshness, completeness, volume anomalies and audit metrics."""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    stddev_samp,
    unix_micros,
    when,
)
from pyspark.sql.types import DateType

from tillhouse.functions.dates import (
    SECONDS_PER_HOUR,
    day_start,
    utc_literal,
    is_later_than,
    utc_day,
)
from tillhouse.operators.calendar import explode_days
from tillhouse.operators.dedup import VERSION_ORDER, first_per_key
from tillhouse.operators.frames import union_all
from tillhouse.plans.period import CLOSING_TIME
from tillhouse.session import checkpoint
from tillhouse.sources.catalog import RAW_CONTRACTS
from tillhouse.sources.feeds import TYPED_FEEDS, read_feed
from tillhouse.sources.lake import Lake

# Freshness threshold, in hours, for each hourly feed.
WARN_AFTER_HOURS = {
    "shop_order_lines": 24,
    "shop_customer_rows": 24,
    "market_order_pulls": 48,
    **{name: contract.warn_after_hours for name, contract in TYPED_FEEDS.items()},
}


def source_freshness(
    spark: SparkSession, data_dir: str, *, checked_at: datetime = CLOSING_TIME
) -> DataFrame:
    """Flag hourly feeds that have no loads or whose latest load is older than their freshness threshold.

    A source that stops sending data raises no error elsewhere; reports silently keep showing stale numbers.
    """
    latest_loads = union_all(
        _get_latest_load(
            read_feed(spark, data_dir, name), name, _loaded_at(name), hours
        )
        for name, hours in WARN_AFTER_HOURS.items()
    )
    return _assess_freshness(latest_loads, checked_at)


def raw_layer_freshness(
    spark: SparkSession, lake_dir: str, *, checked_at: datetime = CLOSING_TIME
) -> DataFrame:
    """Flag raw tables that have a freshness threshold and exceed it. Only each table's latest partition is read."""
    lake, latest_loads = Lake(spark, lake_dir), []
    for contract in RAW_CONTRACTS.values():
        if contract.warn_after_hours:
            table = lake.raw_table(contract)
            column = contract.partition_by
            df = table.read_partitions(sorted(filter(None, table.partitions()))[-1:])
            loaded_at = (
                day_start(column)
                if isinstance(contract.schema[column].dataType, DateType)
                else col(column)
            )
            latest_loads.append(
                _get_latest_load(
                    df, contract.name, loaded_at, contract.warn_after_hours
                )
            )
    return _assess_freshness(union_all(latest_loads), checked_at)


def daily_row_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per hourly feed and calendar day. For an empty day, ``last_loaded_date`` shows where to backfill from.

    All feeds share one date spine, from the earliest to the latest load of any feed, so a feed that started late or
    stopped early is also detected.
    """
    counts = _count_rows_per_day(spark, data_dir, WARN_AFTER_HOURS)
    date_spine = counts.agg(
        F.min("load_date").alias("first"), F.max("load_date").alias("last")
    ).select(
        explode(lit(list(WARN_AFTER_HOURS))).alias("table_name"),
        explode_days("first", "last").alias("load_date"),
    )
    has_rows = col("row_count") > 0
    last_loaded = F.max(when(has_rows, col("load_date"))).over(
        Window.partitionBy("table_name").orderBy("load_date")
    )
    return _join_daily_counts(date_spine, counts).withColumns(
        {"passed": has_rows, "last_loaded_date": last_loaded}
    )


def load_volume_anomalies(
    spark: SparkSession, data_dir: str, *, baseline_days: int = 14, deviations: int = 3
) -> DataFrame:
    """Compare each typed feed's daily row count with the rolling mean and standard deviation of the preceding days.

    A day more than ``deviations`` standard deviations from the mean is ``high`` or ``low``, which suggests a duplicate
    or partial load. Days without rows count as zero.
    """
    counts = _count_rows_per_day(spark, data_dir, TYPED_FEEDS)
    date_ranges = counts.groupBy("table_name").agg(
        F.min("load_date").alias("first"), F.max("load_date").alias("last")
    )
    date_spine = date_ranges.select(
        "table_name", explode_days("first", "last").alias("load_date")
    )

    baseline_window = (
        Window.partitionBy("table_name")
        .orderBy("load_date")
        .rowsBetween(-baseline_days, -1)
    )
    # Compare squared values in exact integer arithmetic, so rounding never flags a count exactly at the threshold.
    n = baseline_days
    count = col("row_count").cast("decimal(18,0)")
    rolling_sum = F.sum(count).over(baseline_window)
    sum_squares = F.sum(count * count).over(baseline_window)
    scaled_diff = count * n - rolling_sum
    is_anomaly = scaled_diff * scaled_diff * (n - 1) > (
        sum_squares * n - rolling_sum * rolling_sum
    ) * (deviations**2 * n)
    daily_stats = _join_daily_counts(date_spine, counts).withColumns(
        {
            "baseline_mean": avg("row_count").over(baseline_window),
            "baseline_stddev": stddev_samp("row_count").over(baseline_window),
            "verdict": when(~is_anomaly, "normal")
            .when(scaled_diff > 0, "high")
            .otherwise("low"),
            "_days_before": F.count("*").over(baseline_window),
        }
    )
    return daily_stats.filter(col("_days_before") == baseline_days).drop("_days_before")


def load_audit_ledger(
    spark: SparkSession, data_dir: str, *, late_after_hours: int = 24
) -> DataFrame:
    """Count rows, distinct records, keys, new keys and late-arriving records for each load of the typed feeds.

    A load that ran twice has more rows than distinct records.
    """
    lineage = ["load_id", "load_at", "source_file", "source_ts", *VERSION_ORDER]
    df = union_all(
        read_feed(spark, data_dir, name).select(
            lit(name).alias("table_name"), col(feed.key).alias("key"), *lineage
        )
        for name, feed in TYPED_FEEDS.items()
    )
    load_key = ["table_name", "load_id"]
    is_late = is_later_than("load_at", "source_ts", timedelta(hours=late_after_hours))
    # Rows with the same ingestion id are duplicates, so this single pass over the feeds leaves one row per record.
    records = checkpoint(df.groupBy(*df.columns).agg(F.count("*").alias("copies")))
    counts = records.groupBy(*load_key).agg(
        F.min("ingested_at").alias("ingested_at"),
        F.max("load_at").alias("load_at"),
        F.sum("copies").alias("row_count"),
        F.count("*").alias("record_count"),
        count_distinct("key").alias("key_count"),
        count_if(is_late).alias("late_records"),
    )
    # min() on a string forces a sort-based aggregation, so find it separately from the few distinct file names.
    source_files = first_per_key(
        records.select(*load_key, "source_file").distinct(), load_key, ["source_file"]
    )
    first_loads = first_per_key(records, ["table_name", "key"], VERSION_ORDER)
    new_key_counts = first_loads.groupBy(*load_key).agg(
        F.count("*").alias("new_key_count")
    )
    ledger = (
        source_files.join(counts, load_key)
        .join(new_key_counts, load_key, "left")
        .fillna({"new_key_count": 0})
    )
    return ledger.select(*ledger.drop("late_records").columns, "late_records")


def _loaded_at(feed: str) -> Column:
    return col("ingested_at" if feed in TYPED_FEEDS else "interval_start")


def _get_latest_load(
    df: DataFrame, table_name: str, loaded_at: Column, warn_after_hours: int
) -> DataFrame:
    return df.agg(
        lit(table_name).alias("table_name"),
        F.max(loaded_at).alias("last_loaded_at"),
        lit(warn_after_hours).alias("warn_after_hours"),
    )


def _assess_freshness(latest_loads: DataFrame, checked_at: datetime) -> DataFrame:
    age_micros = (
        unix_micros(utc_literal(checked_at)) - unix_micros("last_loaded_at")
    ).cast("decimal(20,0)")
    load_ages = latest_loads.withColumn(
        "age_seconds", floor(age_micros / 1_000_000).cast("bigint")
    )
    is_fresh = col("age_seconds") <= col("warn_after_hours") * SECONDS_PER_HOUR
    return load_ages.withColumn("verdict", when(is_fresh, "pass").otherwise("warn"))


def _count_rows_per_day(
    spark: SparkSession, data_dir: str, feeds: Iterable[str]
) -> DataFrame:
    load_dates = union_all(
        read_feed(spark, data_dir, name).select(
            lit(name).alias("table_name"), utc_day(_loaded_at(name)).alias("load_date")
        )
        for name in feeds
    )
    return checkpoint(
        load_dates.groupBy("table_name", "load_date").agg(
            F.count("*").alias("row_count")
        )
    )


def _join_daily_counts(date_spine: DataFrame, counts: DataFrame) -> DataFrame:
    return date_spine.join(counts, ["table_name", "load_date"], "left").fillna(
        {"row_count": 0}
    )
