"""Tests for incremental refresh of the order tables by load date range. All orders are synthetic."""

from datetime import date
from functools import partial

import pytest

from tests.support import (
    assert_matches_sql,
    at,
    bytes_shuffled,
    collect_rows,
    rows_read,
    make_shop_lines,
    stopped_before_commit,
)
from tillhouse.errors import PartitionFilterError
from tillhouse.plans.refresh import (
    refresh_warehouse,
    refresh_warehouse_from_raw,
    store_order_feeds,
)
from tillhouse.plans.sql import MODEL_STATEMENTS
from tillhouse.sources.lake import Layer

TABLES = [
    (Layer.HARMONIZED, "conformed_order_lines"),
    (Layer.SEMANTIC, "fact_orders"),
    (Layer.ANALYTICS, "know_your_sales_channel"),
]


def line(loaded_at, item, order, created_at):
    amounts = {"quantity": "1", "price": "5", "total_price": "5", "currency": "EUR"}
    return {
        "interval_start": at(loaded_at),
        "order_item_id": item,
        "order_id": order,
        "created_at": created_at,
        **amounts,
    }


def test_late_corrections_update_old_orders_and_preserve_unaffected_partitions(
    spark, feeds, lake
):
    wholesale = {
        "order_id": "w",
        "order_ts": at("2025-04-02"),
        "order_lines": [{"quantity": 1, "unit_price": 3}],
    }
    data_dir = feeds(
        shop_order_lines=[
            line("2025-06-01", "untouched", "a", "2025-01-05T00:00:00"),
            line("2025-06-01", "moves", "b", "2025-03-31T00:00:00"),
            line("2025-06-01", "stays", "b", "2025-04-01T00:00:00"),
            line("2025-06-02", "moves", "c", "2025-05-01T00:00:00"),
            line("2025-06-02", "untouched", "a", "2025-01-05T00:00:00"),
        ],
        wholesale_orders=[
            {**wholesale, "ingested_at": at("2025-06-01")},
            {**wholesale, "ingested_at": at("2025-06-02"), "status": "cancelled"},
        ],
    )
    store_order_feeds(spark, data_dir, lake_dir=lake.root)
    refresh = partial(refresh_warehouse, spark, data_dir, lake_dir=lake.root)
    day1 = date(2025, 6, 1)
    day2 = date(2025, 6, 2)
    january = date(2025, 1, 1)

    assert refresh(first_day=day1, last_day=day1).count() == 3
    versions_before = [
        lake.table(*table).partition_versions()[january] for table in TABLES
    ]
    with stopped_before_commit("know_your_sales_channel"):
        refresh(first_day=day2, last_day=day2)
    orders = collect_rows(
        refresh(first_day=day1, last_day=day1), "order_id", "order_date"
    )

    assert orders == [
        ("a", date(2025, 1, 5)),
        ("b", date(2025, 4, 1)),
        ("c", date(2025, 5, 1)),
    ]
    assert [
        lake.table(*table).partition_versions()[january] for table in TABLES
    ] == versions_before
    for table in TABLES:
        assert_matches_sql(
            lake.table(*table).read_all(), MODEL_STATEMENTS[table], data_dir
        )
    with pytest.raises(PartitionFilterError):
        refresh(first_day=None, last_day=day2)


def test_lines_with_unique_keys_are_not_shuffled(spark, feeds, lake):
    lines = make_shop_lines(20_000)
    data_dir = feeds(
        shop_order_lines=[
            *lines,
            {**lines[0], "quantity": "2", "interval_start": at("2025-03-02")},
        ]
    )
    store_order_feeds(spark, data_dir, lake_dir=lake.root)
    line_id_bytes = sum(len(row["order_item_id"]) for row in lines)

    for day in (date(2025, 3, 1), date(2025, 3, 2)):
        refresh = partial(
            refresh_warehouse,
            spark,
            data_dir,
            lake_dir=lake.root,
            first_day=day,
            last_day=day,
        )
        assert 0 < bytes_shuffled(spark, refresh) < line_id_bytes
    for table in TABLES:
        assert_matches_sql(
            lake.table(*table).read_all(), MODEL_STATEMENTS[table], data_dir
        )


def test_new_lines_are_staged_once_and_older_line_partitions_are_pruned(
    spark, feeds, lake
):
    history = make_shop_lines(5_000)
    data_dir = feeds(
        shop_order_lines=[
            *history,
            line("2025-06-01", "late", "new", "2025-06-01T00:00:00"),
        ]
    )
    store_order_feeds(spark, data_dir, lake_dir=lake.root)

    def count_scans(day):
        refresh = partial(
            refresh_warehouse,
            spark,
            data_dir,
            lake_dir=lake.root,
            first_day=day,
            last_day=day,
        )
        return rows_read(spark, refresh) // len(history)

    # One scan to parse, two to deduplicate, and one each for the current versions, order lines and fact table.
    assert count_scans(date(2025, 3, 1)) == 6
    # One scan to find versions superseded by the new line.
    assert count_scans(date(2025, 6, 1)) == 1


def test_change_report_handles_multi_month_orders_duplicates_and_missing_dates_or_ids(
    spark, feeds
):
    def make_receipt(loaded_at, receipt_id, sold_at, quantity=1):
        sale = {
            "transaction_ts": sold_at and at(sold_at),
            "receipt_lines": [{"quantity": quantity}] if quantity else [],
        }
        return {"ingested_at": at(loaded_at), "receipt_id": receipt_id, **sale}

    data_dir = feeds(
        shop_order_lines=[
            line("2025-06-01", "first", "scattered", "2025-02-05T00:00:00"),
            line("2025-06-01", "second", "scattered", "2025-03-05T00:00:00"),
            line("2025-06-01", "fourth", "scattered", "2025-05-05T00:00:00"),
            *[line("2025-06-20", "third", "scattered", "2025-04-05T00:00:00")] * 2,
            line("2025-06-20", None, "unusable", "2025-04-05T00:00:00"),
        ],
        pos_receipts=[
            make_receipt("2025-06-01", None, "2025-01-05"),
            *(
                make_receipt(loaded_at, "resent", "2025-01-05")
                for loaded_at in ("2025-06-01", "2025-06-20")
            ),
            make_receipt("2025-06-01", "undated", None),
            make_receipt("2025-06-20", "undated", None, quantity=2),
            make_receipt("2025-06-01", "emptied", "2025-06-01"),
            make_receipt("2025-06-20", "emptied", "2025-06-01", quantity=None),
            make_receipt("2025-06-20", "", "2025-04-20"),
        ],
    )
    assert collect_rows(
        refresh_warehouse_from_raw(spark, data_dir),
        "order_id",
        "change_kind",
        "order_date",
        "units",
    ) == [
        (None, "deleted", date(2025, 1, 5), 1),
        (None, "inserted", date(2025, 1, 5), 1),
        ("", "inserted", date(2025, 4, 20), 1),
        ("emptied", "deleted", date(2025, 6, 1), 1),
        ("resent", "unchanged", date(2025, 1, 5), 1),
        ("scattered", "updated", date(2025, 2, 5), 4),
        ("undated", "updated", None, 2),
    ]
