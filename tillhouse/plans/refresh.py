"""Incrementally refresh order lines, the order fact table and the channel mart from ranges of raw load dates.

The staging layer stores the current version of every online order line, receipt and wholesale order. Incoming rows
with newer versions determine which monthly line partitions change, and in turn which orders and mart partitions.

Each input file covers one load date or one month, and only rows that share a key are shuffled. The rest are written
without a shuffle. The new current versions are written once, as uncommitted snapshots, and the lines derive from those.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, isnull, lit, struct, when

from tillhouse.errors import ConcurrentWriteError, PartitionFilterError
from tillhouse.functions.dates import add_days, next_month, previous_month, utc_day
from tillhouse.functions.keys import rows_checksum
from tillhouse.operators.dedup import VERSION_ORDER, latest_versions
from tillhouse.operators.frames import labelled_union, literal_rows, union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.merge import filter_to_partitions
from tillhouse.operators.sieve import KeySet, sifted_last_per_key, stashed_last_per_key
from tillhouse.plans.analytics.channels import aggregate_by_channel_month
from tillhouse.plans.harmonized.order_lines import (
    ORDER_LINES_LAYOUT,
    conform_order_lines,
)
from tillhouse.plans.semantic.facts import ORDERS_LAYOUT, build_orders_from_lines
from tillhouse.plans.staging import order_lines as staging
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import read_feed
from tillhouse.sources.folders import is_clustered, stash
from tillhouse.sources.lake import Lake, Layer
from tillhouse.sources.table import Layout, Partition, Snapshot, Table

_ORDER_KEY = ["channel_code", "order_id"]
_ORDER_VALUES = (
    "order_date",
    "buyer_id",
    "currency",
    "line_count",
    "units",
    "amount",
    "amount_eur",
)


@dataclass(frozen=True)
class _OrderSource:
    """Order feed configuration. ``stage`` deduplicates raw rows by ``key``, keeping the highest ``version``."""

    feed: str
    loaded_at: str
    ordered_at: str
    key: str
    version: Sequence[str]
    stage: Callable[[DataFrame], DataFrame]


def _make_online_source(
    feed: str, parse: Callable[[DataFrame], DataFrame], order_by: Sequence[str]
) -> _OrderSource:
    def stage(df: DataFrame) -> DataFrame:
        return staging.get_latest_valid_lines(
            parse(df), order_by, keep=order_by, pick=stashed_last_per_key
        )

    return _OrderSource(
        feed, "interval_start", "created_at", "order_item_id", order_by, stage
    )


def _make_document_source(feed: str, ordered_at: str, key: str) -> _OrderSource:
    def stage(df: DataFrame) -> DataFrame:
        return latest_versions(df, key, pick=sifted_last_per_key)

    return _OrderSource(feed, "ingested_at", ordered_at, key, VERSION_ORDER, stage)


# Must match the parameter order of ``conform_order_lines``.
_SOURCES = (
    _make_online_source(
        "shop_order_lines", staging.parse_essentials, staging.SHOP_ARRIVAL_ORDER
    ),
    _make_online_source(
        "market_order_pulls", staging.parse_market_lines, staging.MARKET_ARRIVAL_ORDER
    ),
    _make_document_source("pos_receipts", "transaction_ts", "receipt_id"),
    _make_document_source("wholesale_orders", "order_ts", "order_id"),
)


@dataclass(frozen=True)
class _ChangeSet:
    """Changes to one source's current-state table: the rows to upsert and the existing rows they supersede.

    ``displaced_keys`` is None only on the initial load, when the table is empty.
    """

    current: Table
    added: DataFrame
    displaced: DataFrame
    displaced_keys: KeySet | None = None

    def draft(self) -> Snapshot:
        """Return a snapshot with the changes applied. Affected monthly partitions are written but not committed."""
        df, months = self.added, set()
        if self.displaced_keys:
            months = self.current.partitions_of(self.added.unionByName(self.displaced))
            df = self.displaced_keys.others(
                self.current.read_partitions(months)
            ).unionByName(self.added)
        snapshot = Snapshot(self.current)
        snapshot.replace_partitions(df, months, gathered=True)
        return snapshot


def refresh_warehouse_from_raw(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    since: date = date(2025, 6, 16),
) -> DataFrame:
    """Load the raw order feeds, backfill load dates before ``since``, and report how the rest change each order.

    Each order is labeled inserted, deleted, updated or unchanged, and has its post-refresh values if it still exists.
    """
    lake = Lake(spark, lake_dir)
    store_order_feeds(spark, data_dir, lake_dir=lake.root)
    orders = lake.table(Layer.SEMANTIC, "fact_orders")
    refresh_warehouse(
        spark,
        data_dir,
        lake_dir=lake.root,
        first_day=date.min,
        last_day=add_days(since, -1),
    )
    before = Snapshot(orders)
    refresh_warehouse(
        spark, data_dir, lake_dir=lake.root, first_day=since, last_day=date.max
    )
    return _diff_orders(before, Snapshot(orders))


def store_order_feeds(
    spark: SparkSession, data_dir: str, *, lake_dir: str
) -> DataFrame:
    """Write the four order feeds to the raw layer, overwriting the input's load dates, and return daily row counts."""

    def write_feed(source: _OrderSource) -> DataFrame:
        table = _raw_table(Lake(spark, lake_dir), source)
        df = read_feed(spark, data_dir, source.feed)
        table.replace_partitions(
            df, gathered=is_clustered(df, utc_day(source.loaded_at))
        )
        return (
            table.read_all(with_folder_column=True)
            .groupBy(col("dt").alias("load_day"))
            .count()
        )

    daily_counts = run_concurrently(spark, write_feed, _SOURCES)
    return labelled_union(
        {source.feed: df for source, df in zip(_SOURCES, daily_counts)}, "feed"
    )


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Refresh the order lines, order fact table and channel mart for a range of load dates and return the fact table.

    Only that range of the raw tables is read, and only affected monthly partitions are rewritten, regardless of age.
    Ranges may be processed in any order, overlap or repeat. An interrupted refresh is completed by the next run.
    Exchange rates are read from ``data_dir``; if they have changed, currency conversion is rerun for every order.
    """
    if first_day is None or last_day is None:
        raise PartitionFilterError("A refresh needs a first and a last load day")
    lake = Lake(spark, lake_dir)
    lines = lake.table(Layer.HARMONIZED, "conformed_order_lines", ORDER_LINES_LAYOUT)
    orders = lake.table(Layer.SEMANTIC, "fact_orders", ORDERS_LAYOUT)
    mart = lake.table(
        Layer.ANALYTICS, "know_your_sales_channel", Layout("order_month", monthly=True)
    )
    refresh_log = lake.table(Layer.REPORTS, "warehouse_refreshes")
    if not refresh_log.exists() and any(
        table.exists() for table in (lines, orders, mart)
    ):
        raise ConcurrentWriteError(
            f"The order tables in {lake.root} were made by a full build, not by refreshes"
        )

    pending_ranges = [
        *refresh_log.notes().get("unfinished", []),
        [str(first_day), str(last_day)],
    ]
    ranges_df = literal_rows(spark, "first_day date, last_day date", pending_ranges)
    refresh_log.append(ranges_df.limit(0), {"unfinished": pending_ranges})
    change_sets = run_concurrently(
        spark,
        lambda source: _compute_change_set(lake, source, pending_ranges),
        _SOURCES,
    )
    snapshots = run_concurrently(spark, _ChangeSet.draft, change_sets)
    changed_orders, changed_months = _refresh_lines(lines, change_sets, snapshots)
    fx_rates = read_feed(spark, data_dir, "dated_rules").filter("rule_kind = 'fx'")
    _refresh_orders(orders, lines, changed_orders, changed_months, fx_rates)
    _refresh_mart(mart, orders)
    # Commit the staging snapshots last so that a retry after a failure detects the same changes.
    for snapshot in snapshots:
        snapshot.publish()
    refresh_log.append(ranges_df, {"unfinished": []})
    refresh_log.merge_small_writes()
    return orders.read_all()


def _raw_table(lake: Lake, source: _OrderSource) -> Table:
    return lake.table(Layer.RAW, f"{source.feed}_by_load_day", Layout(source.loaded_at))


def _compute_change_set(
    lake: Lake, source: _OrderSource, ranges: Sequence[Sequence[str]]
) -> _ChangeSet:
    raw_df = union_all(
        _raw_table(lake, source).read(*map(date.fromisoformat, bounds)).drop("dt")
        for bounds in ranges
    )
    incoming_df = source.stage(raw_df)
    table = lake.table(
        Layer.STAGING, f"current_{source.feed}", Layout(source.ordered_at, monthly=True)
    )
    if not table.create(incoming_df.schema).partitions():
        return _ChangeSet(table, incoming_df, incoming_df.limit(0))
    incoming_df = stash(incoming_df)
    existing_df = stash(
        _read_rows_by_keys(
            table, KeySet(incoming_df.select(source.key)), table.partitions()
        )
    )
    existing_versions = existing_df.select(
        source.key, struct(*source.version).alias("stored_version")
    )
    is_outdated = struct(*source.version) <= col("stored_version")
    matched_df, inserts_df = KeySet(existing_df.select(source.key)).split(incoming_df)
    updates_df = stash(
        lookup_join(
            matched_df, existing_versions, [source.key], "left_anti", where=is_outdated
        )
    )
    replaced_df = stash(
        lookup_join(
            existing_df, updates_df.select(source.key), [source.key], "left_semi"
        )
    )
    return _ChangeSet(
        table,
        inserts_df.unionByName(updates_df),
        replaced_df,
        KeySet(replaced_df.select(source.key)),
    )


def _find_months_with_keys(
    table: Table, keys: KeySet, candidate_months: set[Partition]
) -> set[Partition]:
    """Return the candidate months that contain any of the keys. Only the key and date columns are read."""
    return (
        table.partitions_of(keys.matching(table.read_partitions(candidate_months)))
        if candidate_months
        else set()
    )


def _read_rows_by_keys(
    table: Table,
    keys: KeySet,
    candidate_months: set[Partition],
    known: Collection[Partition] = (),
) -> DataFrame:
    """Read rows matching ``keys`` from the ``known`` months and any ``candidate_months`` that contain a match."""
    months = _find_months_with_keys(
        table, keys, candidate_months.difference(known)
    ).union(known)
    return keys.matching(table.read_partitions(months))


def _symmetric_difference(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Return rows whose occurrence count differs between the two inputs, ignoring the derived ``order_key``."""
    signed_df = new_df.withColumn("sign", lit(1)).unionByName(
        old_df.withColumn("sign", lit(-1))
    )
    return (
        signed_df.groupBy(*new_df.drop("order_key").columns)
        .agg(F.sum("sign").alias("net"))
        .filter("net != 0")
    )


def _refresh_lines(
    lines: Table, change_sets: Sequence[_ChangeSet], snapshots: Sequence[Snapshot]
) -> tuple[DataFrame, set[Partition]]:
    """Rewrite partitions with inserted, updated or deleted lines, and return the affected order keys and months."""
    if not any(change_set.displaced_keys for change_set in change_sets):
        added_df = conform_order_lines(*(snapshot.read_all() for snapshot in snapshots))
        lines.create(added_df.schema).replace_partitions(added_df, gathered=True)
        return added_df.select(*_ORDER_KEY).distinct(), lines.partitions()
    added_df = conform_order_lines(*(change_set.added for change_set in change_sets))
    replaced_df = conform_order_lines(
        *(change_set.displaced for change_set in change_sets)
    )
    diff_df = stash(
        _symmetric_difference(added_df, replaced_df)
        .select(*_ORDER_KEY, "ordered_at")
        .distinct()
    )
    months = lines.create(added_df.schema).partitions_of(diff_df)
    refreshed_df = conform_order_lines(
        *(snapshot.read_partitions(months) for snapshot in snapshots)
    )
    lines.replace_partitions(refreshed_df, months, gathered=True)
    return diff_df.select(*_ORDER_KEY).distinct(), months


def _refresh_orders(
    orders: Table,
    lines: Table,
    changed_orders: DataFrame,
    changed_months: set[Partition],
    fx_rates: DataFrame,
) -> None:
    metadata = {"rates": str(fx_rates.agg(rows_checksum(*fx_rates.columns)).first()[0])}
    if orders.notes().get("rates") != metadata["rates"]:
        orders.replace_all(
            build_orders_from_lines(lines.read_all(), fx_rates), metadata
        )
        return
    keys = KeySet(stash(changed_orders))
    stale_months = _find_months_with_keys(orders, keys, orders.partitions())
    # An order is dated by its earliest line, so its unchanged lines are in that month, later or in the null partition.
    earliest_month = min(stale_months - {None}, default=date.max)
    candidates = {
        month
        for month in lines.partitions()
        if month is None or month >= earliest_month
    }
    new_df = stash(
        build_orders_from_lines(
            _read_rows_by_keys(lines, keys, candidates, known=changed_months), fx_rates
        )
    )
    old_df = keys.matching(orders.read_partitions(stale_months))
    months = orders.partitions_of(_symmetric_difference(new_df, old_df))
    unchanged_df = keys.others(orders.read_partitions(months))
    orders.replace_partitions(
        unchanged_df.unionByName(filter_to_partitions(orders, new_df, months)), months
    )


def _refresh_mart(mart: Table, orders: Table) -> None:
    """Recompute each month whose orders were rewritten, plus the following month, whose trend depends on it."""
    versions = {
        str(month): version
        for month, version in orders.partition_versions().items()
        if month
    }
    stale_months = {
        date.fromisoformat(month)
        for month, _ in versions.items() ^ mart.notes().get("orders", {}).items()
    }
    months = stale_months | set(map(next_month, stale_months))
    df = aggregate_by_channel_month(
        orders.read_partitions(months | set(map(previous_month, months)))
    )
    mart.create(df.schema).replace_partitions(
        filter_to_partitions(mart, df, months), months, {"orders": versions}
    )


def _diff_orders(before: Snapshot, after: Snapshot) -> DataFrame:
    """Classify each order's change between two snapshots. Unchanged partitions are read once and skip the join."""
    old_versions = before.partition_versions()
    new_versions = after.partition_versions()
    unchanged_months = {
        month for month, _ in old_versions.items() & new_versions.items()
    }
    state = struct(*_ORDER_VALUES)
    old_df = before.read_partitions(old_versions.keys() - unchanged_months).select(
        *_ORDER_KEY, state.alias("old")
    )
    new_df = after.read_partitions(new_versions.keys() - unchanged_months).select(
        *_ORDER_KEY, state.alias("new")
    )
    change_kind = when(isnull("old"), "inserted").when(isnull("new"), "deleted")
    change_kind = change_kind.when(col("old") == col("new"), "unchanged").otherwise(
        "updated"
    )
    value_cols = (coalesce("new", "old")[name].alias(name) for name in _ORDER_VALUES)
    diff_df = old_df.join(new_df, _ORDER_KEY, "full").select(
        *_ORDER_KEY, change_kind.alias("change_kind"), *value_cols
    )
    # Mirror the join's null semantics: a null order_id never matches, so report it as both deleted and inserted.
    kinds = when(isnull("order_id"), lit(["deleted", "inserted"])).otherwise(
        lit(["unchanged"])
    )
    unchanged_df = after.read_partitions(unchanged_months).select(
        *_ORDER_KEY, explode(kinds).alias("change_kind"), *_ORDER_VALUES
    )
    return diff_df.unionByName(unchanged_df)
