"""Tests for persisted side outputs: reports, quarantined rows and tables. Malformed values are synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest

from tests.support import (
    at,
    get_file_mtimes,
    collect_rows,
    stopped_before_commit,
    collect_values,
)
from tillhouse.errors import MissingInputError
from tillhouse.plans.harmonized.history import (
    product_history_table,
    product_snapshot_merge,
)
from tillhouse.plans.harmonized.returns import conformed_returns
from tillhouse.plans.inventory.positions import fact_inventory_daily
from tillhouse.plans.quality.loads import source_freshness
from tillhouse.plans.quality.quarantine import quarantine_shop_lines
from tillhouse.plans.staging.customers import buyer_directory, sample_customers
from tillhouse.plans.staging.order_lines import stage_shop_lines
from tillhouse.plans.staging.products import sellable_products
from tillhouse.sources.lake import Layer

LINE = {
    "order_item_id": "l1",
    "order_id": "o1",
    "created_at": "2025-03-01T00:00:00",
    "quantity": "1",
    "price": "2",
    "total_price": "2",
}


def test_staging_reports_invalid_and_superseded_rows(spark, feeds, lake):
    lines = [
        LINE,
        {**LINE, "order_item_id": " l1", "quantity": "5"},
        {**LINE, "price": "n/a"},
        {},
    ]
    assert collect_values(
        stage_shop_lines(spark, feeds(shop_order_lines=lines), lake_dir=lake.root),
        "quantity",
    ) == [5]
    assert collect_rows(lake.table(Layer.REPORTS, "stage_shop_lines").read_all()) == [
        (4, 2, 1, 1)
    ]


def test_every_input_line_is_accepted_or_quarantined(spark, feeds, lake):
    lines = [LINE, {**LINE, "order_id": " ", "price": "", "quantity": None}]
    quarantine_shop_lines(spark, feeds(shop_order_lines=lines), lake_dir=lake.root)
    accepted_df = lake.table(Layer.STAGING, "accepted_shop_lines").read_all()
    rejected_df = lake.table(Layer.QUARANTINE, "shop_order_lines").read_all()
    assert collect_rows(accepted_df, "created_at", "price") == [(at("2025-03-01"), 2)]
    assert collect_rows(rejected_df, "order_id", "price", "reasons") == [
        (" ", "", ["order_id_missing", "price_malformed", "quantity_missing"])
    ]
    assert collect_rows(
        lake.table(Layer.REPORTS, "quarantine_shop_lines").read_all()
    ) == [(at("2025-03-01"), 1, 1)]


def test_malformed_refunds_are_counted(spark, feeds, lake):
    payloads = [json.dumps([{"quantity": 2}]), "[]", "[{", "[1]", None]
    data_dir = feeds(
        payment_tx=[
            {"tx_type": "refund", "refund_line_items": payload} for payload in payloads
        ]
    )
    assert collect_values(
        conformed_returns(spark, data_dir, lake_dir=lake.root), "quantity"
    ) == [2]
    assert collect_rows(lake.table(Layer.REPORTS, "conformed_returns").read_all()) == [
        ("DTC", 5, 1, 2)
    ]


def test_unpriced_products_are_quarantined_and_minimum_row_count_is_enforced(
    spark, feeds, lake
):
    prices = ["4.945", "4.955", "call us", None]
    data_dir = feeds(
        market_catalog_rows=[
            {"product_id": "p", "status": "Available", "price": price}
            for price in prices
        ]
    )
    with pytest.raises(MissingInputError, match="2 rows"):
        sellable_products(spark, data_dir, lake_dir=lake.root)
    assert collect_values(
        lake.table(Layer.QUARANTINE, "unpriced_products").read_all(), "price"
    ) == [None, "call us"]
    assert collect_values(sellable_products(spark, data_dir, at_least=2), "price") == [
        Decimal("4.94"),
        Decimal("4.96"),
    ]


@pytest.mark.parametrize("job", [buyer_directory, sample_customers])
def test_buyer_jobs_fail_without_valid_buyers(spark, feeds, job):
    with pytest.raises(MissingInputError):
        job(spark, feeds(master_accounts=[{"account_id": ""}]))


def test_source_is_stale_when_past_freshness_threshold_or_never_loaded(spark, feeds):
    loads = {
        "payment_tx": "2025-06-30",
        "stock_moves": "2025-06-29T23:59:59",
        "price_list": "2025-07-01T00:00:00.5",
    }
    data_dir = feeds(**{feed: [{"ingested_at": at(ts)}] for feed, ts in loads.items()})
    assert set(
        collect_rows(
            source_freshness(spark, data_dir), "table_name", "age_seconds", "verdict"
        )
    ) >= {
        ("payment_tx", 86400, "pass"),
        ("stock_moves", 86401, "warn"),
        ("price_list", -1, "pass"),
        ("pos_receipts", None, "warn"),
    }


def test_product_history_resumes_and_skips_already_merged_snapshots(spark, feeds, lake):
    day1, day2, day3 = (date(2025, 3, day) for day in (1, 2, 3))
    prices_by_day = {
        day1: {"back": "1", "dearer": "1"},
        day2: {"dearer": "2"},
        day3: {"back": "1", "dearer": "2"},
    }
    data_dir = feeds(
        market_catalog_rows=[
            {"pull_date": day, "product_id": product, "price": price}
            for day, snapshot in prices_by_day.items()
            for product, price in snapshot.items()
        ]
    )
    with stopped_before_commit(product_history_table(lake).path, after=1):
        product_snapshot_merge(spark, data_dir, lake_dir=lake.root)
    history_df = product_snapshot_merge(spark, data_dir, lake_dir=lake.root)
    assert collect_rows(
        history_df, "product_id", "valid_from", "valid_to", "end_reason"
    ) == [
        ("back", day1, day2, "removed"),
        ("back", day3, None, None),
        ("dearer", day1, day2, "changed"),
        ("dearer", day2, None, None),
    ]
    mtimes_before = get_file_mtimes(lake.root)
    product_snapshot_merge(spark, data_dir, lake_dir=lake.root)
    assert get_file_mtimes(lake.root) == mtimes_before


def test_inventory_snapshot_rerun_overwrites_only_requested_days(spark, feeds, lake):
    day1, day2, day3 = (date(2025, 3, day) for day in (1, 2, 3))
    move = {
        "tx_id": "t",
        "product_id": "p",
        "location_id": "w",
        "tx_type": "receipt",
        "tx_date": day1,
        "quantity": 5,
    }
    fact_inventory_daily(
        spark,
        feeds(stock_moves=[move]),
        lake_dir=lake.root,
        first_day=day1,
        last_day=day3,
    )
    corrected_dir = feeds(stock_moves=[{**move, "tx_date": day3, "quantity": 7}])
    fact_inventory_daily(
        spark, corrected_dir, lake_dir=lake.root, first_day=day2, last_day=day3
    )
    stored_df = lake.table(Layer.SEMANTIC, "fact_inventory_daily").read_all()
    assert collect_rows(stored_df, "snapshot_date", "on_hand") == [(day1, 5), (day3, 7)]
