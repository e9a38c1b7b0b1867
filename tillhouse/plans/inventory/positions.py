"""Inventory positions: daily snapshots, ageing and a conformed cross-channel view."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_diff,
    date_sub,
    greatest,
    lead,
    least,
    lit,
    max_by,
    struct,
    when,
)

from tillhouse.functions.dates import date_range
from tillhouse.functions.keys import surrogate_key
from tillhouse.functions.money import total
from tillhouse.functions.parsing import parse_quantity
from tillhouse.functions.text import non_blank
from tillhouse.operators.calendar import explode_days
from tillhouse.operators.dedup import last_per_key
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.inventory.ledger import (
    LEDGER_COLUMNS,
    POSITION_KEY,
    aggregate_daily_flows,
    filter_stock_movements,
)
from tillhouse.plans.period import LAST_DAY, LAST_MONTH
from tillhouse.plans.staging.products import filter_latest_pull
from tillhouse.sources.feeds import read_feed, read_latest
from tillhouse.sources.lake import Lake, Layer
from tillhouse.sources.seeds import INVENTORY_AGE_BUCKET
from tillhouse.sources.table import Layout

# Placeholder location: the marketplace reports one quantity per product, with no warehouse breakdown.
MARKETPLACE_LOCATION = "MARKETPLACE"


def fact_inventory_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    first_day: date = LAST_MONTH,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Write end-of-day stock per position for a date range, overwriting only the partitions in that range.

    Days without movements are included so that stock can be summed or averaged over any set of dates.
    """
    snapshots = build_daily_snapshots(
        filter_stock_movements(read_latest(spark, data_dir, "stock_moves")),
        first_day,
        last_day,
    )
    layout = Layout("snapshot_date", cluster_by=POSITION_KEY)
    table = Lake(spark, lake_dir).table(Layer.SEMANTIC, "fact_inventory_daily", layout)
    table.replace_partitions(snapshots, date_range(first_day, last_day))
    return table.read(first_day, last_day)


def inventory_ageing(
    spark: SparkSession, data_dir: str, *, as_of: date = LAST_DAY
) -> DataFrame:
    """Group on-hand stock into age buckets, assuming first-in, first-out (FIFO) shipping.

    Aged stock ties up capital and storage. Stock older than the last bucket gets a null bucket, and positions with a
    zero or negative balance are excluded.
    """
    movements = filter_stock_movements(
        read_latest(spark, data_dir, "stock_moves")
    ).filter(col("tx_date") <= as_of)
    position_window = Window.partitionBy(*POSITION_KEY)
    unshipped_units = F.sum("units_in").over(
        position_window.orderBy("tx_date")
    ) - F.sum("units_out").over(position_window)
    lots = (
        aggregate_daily_flows(movements)
        .withColumn("left", least("units_in", unshipped_units))
        .filter(col("left") > 0)
    )
    bucket = age_bucket(date_diff(lit(as_of), "tx_date")).alias("age_bucket")
    return lots.groupBy(*POSITION_KEY, bucket).agg(
        F.sum("left").alias("units"), F.min("tx_date").alias("oldest_date")
    )


def conformed_inventory(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    as_of: date = LAST_DAY,
) -> DataFrame:
    """Write one inventory position per channel, product and location at the end of ``as_of``.

    Wholesale stock is summed from the warehouse ledger and includes the latest physical count. Marketplace stock comes
    from the latest catalog pull. Each store or web shop depot uses its own latest snapshot, so a location that stops
    reporting keeps its stock, while products missing from that snapshot are dropped.
    """
    return Lake(spark, lake_dir).store(
        Layer.HARMONIZED,
        "conformed_inventory",
        build_inventory_positions(spark, data_dir, as_of),
    )


def build_inventory_positions(
    spark: SparkSession, data_dir: str, as_of: date
) -> DataFrame:
    """Build the ``conformed_inventory`` DataFrame for downstream jobs without writing it."""
    transactions = read_latest(spark, data_dir, "stock_moves").filter(
        col("tx_date") <= as_of
    )
    marketplace_stock = filter_latest_pull(
        read_feed(spark, data_dir, "market_catalog_rows").filter(
            col("pull_date") <= as_of
        )
    ).select(
        lit("AMZ").alias("channel_code"),
        "product_id",
        lit(MARKETPLACE_LOCATION).alias("location_id"),
        parse_quantity("quantity").alias("quantity"),
        col("pull_date").alias("snapshot_date"),
        "row_id",
    )
    snapshots = read_feed(spark, data_dir, "stock_snapshots").filter(
        col("snapshot_date") <= as_of
    )
    snapshots = get_latest_snapshots(
        snapshots.filter(col("channel_code").isin("POS", "DTC"))
    )
    positions = union_all(
        [
            build_ledger_positions(transactions, "WS"),
            build_reported_positions(union_all([marketplace_stock, snapshots])),
        ]
    )
    return positions.select(
        surrogate_key("channel_code", *POSITION_KEY).alias("inventory_key"), "*"
    )


def build_daily_snapshots(
    movements: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Build one row per position and day from its first movement, forward-filling the balance between movements."""
    if first_day > last_day:
        raise ValueError(f"The range from {first_day} to {last_day} has no days")
    quantity = col("quantity")
    in_range = col("tx_date") >= first_day
    # Roll movements before the range into its first day, so they count towards the balance but not the flows.
    daily_changes = (
        movements.filter(col("tx_date") <= last_day)
        .groupBy(*POSITION_KEY, greatest("tx_date", lit(first_day)).alias("day"))
        .agg(
            F.sum(quantity).alias("change"),
            total(when(in_range & (quantity > 0), quantity)).alias("units_in"),
            total(when(in_range & (quantity < 0), -quantity)).alias("units_out"),
        )
    )
    position_window = Window.partitionBy(*POSITION_KEY).orderBy("day")
    valid_until = coalesce(
        date_sub(lead("day").over(position_window), 1), lit(last_day)
    )
    balances = daily_changes.withColumns(
        {"on_hand": F.sum("change").over(position_window), "until": valid_until}
    )
    has_movements = col("snapshot_date") == col("day")
    flows = (
        when(has_movements, col(name)).otherwise(0).alias(name)
        for name in ("units_in", "units_out")
    )
    snapshots = balances.withColumn("snapshot_date", explode_days("day", "until"))
    return snapshots.select(*POSITION_KEY, "snapshot_date", "on_hand", *flows)


def build_ledger_positions(transactions: DataFrame, channel: str) -> DataFrame:
    """Aggregate ledger transactions into each position's on-hand balance and latest physical count."""
    is_count = col("tx_type") == "count"
    return (
        _drop_missing_position_keys(
            transactions.dropna(subset=[*LEDGER_COLUMNS, "tx_type"])
        )
        .groupBy(lit(channel).alias("channel_code"), *POSITION_KEY)
        .agg(
            total(when(~is_count, col("quantity"))).alias("on_hand"),
            F.max("tx_date").alias("position_date"),
            max_by("quantity", when(is_count, struct("tx_date", "tx_id"))).alias(
                "last_counted"
            ),
            F.max(when(is_count, col("tx_date"))).alias("last_count_date"),
        )
    )


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the rows with the latest ``snapshot_date`` for each channel and location."""
    snapshots = _drop_missing_position_keys(snapshots)
    latest_dates = snapshots.groupBy("channel_code", "location_id").agg(
        F.max("snapshot_date").alias("snapshot_date")
    )
    return lookup_join(snapshots, latest_dates, latest_dates.columns, "left_semi")


def build_reported_positions(reports: DataFrame) -> DataFrame:
    """Deduplicate reported stock by channel and position. A recount supersedes previously ingested rows."""
    latest_reports = last_per_key(
        _drop_missing_position_keys(reports),
        ["channel_code", *POSITION_KEY],
        ["ingested_at", "row_id"],
    )
    return latest_reports.selectExpr(
        "channel_code",
        *POSITION_KEY,
        "quantity AS on_hand",
        "snapshot_date AS position_date",
    )


def age_bucket(age_days: Column) -> Column:
    """Map an age in days to its bucket, or null if it exceeds the last bucket."""
    return coalesce(
        *(
            when(age_days.between(min_days, max_days), name)
            for name, min_days, max_days in INVENTORY_AGE_BUCKET.rows
        )
    )


def _drop_missing_position_keys(df: DataFrame) -> DataFrame:
    return df.withColumns({name: non_blank(name) for name in POSITION_KEY}).dropna(
        subset=POSITION_KEY
    )
