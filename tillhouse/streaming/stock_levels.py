"""Current stock levels from a stream of stock moves and their corrections.

Corrections can arrive arbitrarily late, so no watermark could bound the state. It is kept in tables instead: the
accepted versions of each move, the net change per position and day, and the resulting stock levels. All three are
hash-bucketed, and each batch reads and rewrites only the affected buckets.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64

from tillhouse.operators.dedup import VERSION_ORDER, latest_versions
from tillhouse.operators.frames import union_all
from tillhouse.plans.inventory.ledger import (
    LEDGER_COLUMNS,
    POSITION_KEY,
    filter_stock_movements,
)
from tillhouse.session import checkpoint
from tillhouse.sources.lake import Lake, Layer
from tillhouse.sources.schemas import parse_schema
from tillhouse.sources.table import Layout
from tillhouse.streaming.runner import MicroBatch, run_stream, read_feed_stream

_POSITION_KEYS = ("position", *POSITION_KEY)
_POSITION_SCHEMA = "position bigint, product_id string, location_id string"
_DAILY_CHANGES_SCHEMA = (
    f"{_POSITION_SCHEMA}, tx_date date, quantity bigint, move_count bigint"
)
_LEVELS_SCHEMA = (
    f"{_POSITION_SCHEMA}, on_hand bigint, move_count bigint, last_move_date date"
)


def stream_stock_levels(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    every: str | None = None,
    buckets: int = 32,
) -> DataFrame:
    """Update the stock level of each product and location after every batch, and return the levels.

    A newer version of a move retracts the previous one, even if its product or location differs. Duplicates and stale
    versions have no effect, regardless of arrival order. ``buckets`` cannot be changed after the first run and should
    be well above the number of moves in a typical batch.
    """
    lake = Lake(spark, lake_dir)
    moves = read_feed_stream(spark, data_dir, "stock_moves").select(
        *LEDGER_COLUMNS, "tx_type", *VERSION_ORDER
    )
    move_layout = Layout("tx_id", cluster_by=("tx_id",), buckets=buckets)
    position_layout = Layout("position", cluster_by=POSITION_KEY, buckets=buckets)
    accepted_moves = lake.table(
        Layer.STAGING, "accepted_stock_moves", move_layout
    ).create(moves.schema)
    daily = lake.table(Layer.HARMONIZED, "daily_stock_changes", position_layout).create(
        parse_schema(_DAILY_CHANGES_SCHEMA)
    )
    levels = lake.table(Layer.HARMONIZED, "stock_levels", position_layout).create(
        parse_schema(_LEVELS_SCHEMA)
    )

    def process_batch(batch: MicroBatch) -> None:
        existing_df = accepted_moves.read_partitions(
            accepted_moves.partitions_of(batch.rows)
        )
        updates = checkpoint(_find_newer_versions(batch.rows, existing_df))
        deltas = union_all(
            [
                _to_signed_deltas(updates.select("new.*"), 1),
                _to_signed_deltas(updates.select("old.*"), -1),
            ]
        )
        partitions = daily.partitions_of(deltas)
        positions = deltas.select(*POSITION_KEY).distinct()
        batch.replace_in(
            daily,
            _aggregate_daily_changes(
                union_all([daily.read_partitions(partitions), deltas])
            ),
            partitions,
        )
        updated_levels = _recompute_levels(
            levels.read_partitions(partitions),
            daily.read_partitions(partitions),
            positions,
        )
        batch.replace_in(levels, updated_levels, partitions)
        # Commit the accepted versions last, so that a replayed batch finds the same updates.
        batch.append_to(accepted_moves, updates.select("new.*"))

    run_stream(moves, "stock_levels", lake, process_batch, every)
    return levels.read_all().drop("position")


def _find_newer_versions(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return inserted and updated moves as ``new`` and ``old`` structs. ``old`` is null for a first version."""

    def pack_latest(df: DataFrame, alias: str) -> DataFrame:
        return latest_versions(df, "tx_id").select(
            "tx_id",
            struct(*incoming_df.columns).alias(alias),
            struct(*VERSION_ORDER).alias(f"{alias}_version"),
        )

    matched_df = existing_df.join(
        incoming_df.select("tx_id").distinct(), "tx_id", "left_semi"
    )
    joined_df = pack_latest(incoming_df, "new").join(
        pack_latest(matched_df, "old"), "tx_id", "left"
    )
    return joined_df.filter("old IS NULL OR new_version > old_version").select(
        "new", "old"
    )


def _to_signed_deltas(moves: DataFrame, sign: int) -> DataFrame:
    columns = {
        "position": xxhash64(*POSITION_KEY),
        "quantity": col("quantity") * sign,
        "move_count": lit(sign),
    }
    return filter_stock_movements(moves).withColumns(columns)


def _aggregate_daily_changes(deltas: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("quantity", "move_count"))
    return (
        deltas.groupBy(*_POSITION_KEYS, "tx_date")
        .agg(*sums)
        .filter(col("move_count") > 0)
    )


def _recompute_levels(
    levels: DataFrame, daily_changes: DataFrame, affected_positions: DataFrame
) -> DataFrame:
    """Recompute the levels of the affected positions from their daily changes, leaving other levels unchanged."""
    recomputed = daily_changes.join(
        affected_positions, list(POSITION_KEY), "left_semi"
    ).groupBy(*_POSITION_KEYS)
    recomputed = recomputed.agg(
        F.sum("quantity").alias("on_hand"),
        F.sum("move_count").alias("move_count"),
        F.max("tx_date").alias("last_move_date"),
    )
    return union_all(
        [recomputed, levels.join(affected_positions, list(POSITION_KEY), "left_anti")]
    )
