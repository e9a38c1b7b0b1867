"""Schema evolution: run the hourly loads across a change to their table contracts."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.dates import utc_literal
from tillhouse.operators.frames import labelled_union
from tillhouse.plans.ingest import market_orders, shop_customers, shop_orders
from tillhouse.plans.period import CLOSING_TIME
from tillhouse.session import run_concurrently
from tillhouse.sources.feeds import read_with_source_schema, read_buyer_lookups
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import conform_to_schema


def evolve_hourly_loads(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    changed_at: datetime = datetime(2025, 4, 1),
    load_at: datetime = CLOSING_TIME,
) -> DataFrame:
    """Execute the three hourly loads with the contract in effect for each run, and return the union of their records.

    At ``changed_at``, ``is_b2b`` was added to marketplace orders, ``session_id`` to customers and ``total_items`` to
    web shop orders. Files from earlier runs are not rewritten, and their rows read as null in the new column.
    """
    lake, (customers, accounts) = Lake(spark, lake_dir), read_buyer_lookups(
        spark, data_dir
    )
    load_market_orders = partial(
        market_orders.load_market_orders, customers=customers, accounts=accounts
    )
    loads = {
        "ingest_market_orders": (
            "market_order_pulls",
            load_market_orders,
            market_orders.LOAD,
            "is_b2b",
        ),
        "ingest_shop_customers": (
            "shop_customer_rows",
            shop_customers.load_shop_customers,
            shop_customers.LOAD,
            "session_id",
        ),
        "ingest_shop_orders": (
            "shop_order_lines",
            shop_orders.load_shop_orders,
            shop_orders.LOAD,
            "total_items",
        ),
    }

    def load_both_periods(load_name: str) -> DataFrame:
        feed, load_fn, current_load, added_col = loads[load_name]
        df = read_with_source_schema(spark, data_dir, feed)
        is_before_change = col("interval_start") < utc_literal(changed_at)
        for period_filter, load in (
            (
                is_before_change,
                current_load.under(current_load.contract.without(added_col)),
            ),
            (~is_before_change, current_load),
        ):
            if not df.filter(period_filter).isEmpty():
                load_fn(
                    df.filter(period_filter),
                    lake=lake,
                    run=None,
                    load_at=load_at,
                    load=load,
                )
        stored_df = conform_to_schema(
            lake.raw_table(current_load.contract).read_all(),
            current_load.contract.schema,
        )
        return stored_df.select(
            "ingested_at",
            col(current_load.contract.key).alias("record_id"),
            "load_id",
            added_col,
        )

    return labelled_union(
        dict(zip(loads, run_concurrently(spark, load_both_periods, loads))), "load_name"
    )
