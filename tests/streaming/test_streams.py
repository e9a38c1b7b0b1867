"""Streaming recovery tests: each stream runs several micro-batches, is interrupted between commits, and is restarted.

All rows, including the malformed ones, are synthetic.
"""

import csv
import random
from datetime import date, timedelta
from functools import partial

import pytest

from tests.support import (
    assert_matches_sql,
    at,
    executed_plan,
    collect_rows,
    stopped_before_commit,
    collect_values,
)
from tillhouse.errors import ConcurrentWriteError
from tillhouse.sources.feeds import get_feed_path, get_feed_schema
from tillhouse.sources.lake import Lake, Layer
from tillhouse.streaming import runner, sql
from tillhouse.streaming.customer_files import ingest_customer_files
from tillhouse.streaming.enrichment import stream_enrich_orders
from tillhouse.streaming.hourly_orders import total_orders_by_hour
from tillhouse.streaming.payment_dedup import dedup_payments
from tillhouse.streaming.payment_matching import stream_order_payment_match
from tillhouse.streaming.runner import deduplicate_stream, run_stream, read_feed_stream
from tillhouse.streaming.stock_levels import stream_stock_levels


def read_state_keys(lake, stream, column):
    return collect_values(
        lake.spark.read.format("statestore").load(lake.stream_progress(stream)),
        f"key.{column}",
    )


def test_stateful_stream_batches_use_adaptive_query_execution(spark, feeds, lake):
    duplicates_df = read_feed_stream(
        spark, feeds(payment_tx=[{}] * 50), "payment_tx"
    ).select("source_ts")
    batch_results = []

    def record_batch(batch):
        batch_results.append((batch.rows.count(), executed_plan(batch.rows.distinct())))

    run_stream(
        deduplicate_stream(duplicates_df.withWatermark("source_ts", "1 day")),
        "probe",
        lake,
        record_batch,
    )
    ((row_count, plan),) = batch_results
    assert row_count == 1
    assert plan.startswith("AdaptiveSparkPlan")


def test_each_customer_file_is_ingested_once(spark, tmp_path, lake):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_csv(name, *rows):
        with (landing_dir / name).open("w", newline="") as file:
            writer = csv.DictWriter(file, get_feed_schema("shop_customer_rows").names)
            writer.writeheader()
            writer.writerows(
                {"interval_start": "2025-03-01T05:00:00Z", **row} for row in rows
            )

    run = partial(ingest_customer_files, spark, str(landing_dir), lake_dir=lake.root)
    write_csv(
        "first.csv",
        {"row_id": 1, "id": " a ", "addresses_json": '{"street":\r\n"x"\n}'},
        {"row_id": 2, "id": "nan"},
    )
    with stopped_before_commit("l0_raw/streamed_customers", after=1):
        run()
    run()
    write_csv(
        "first.csv", {"row_id": 9, "id": "would show if the file were read again"}
    )
    write_csv("second.csv", {"row_id": 3, "id": "b"})
    customers = run()
    assert collect_rows(customers, "row_id", "id", "addresses_json") == [
        (1, "a", '{"street":\r\n"x"\n}'),
        (3, "b", None),
    ]
    assert [
        path.rpartition("/")[2] for path in collect_values(customers, "source_file")
    ] == ["first.csv", "second.csv"]
    assert collect_values(
        lake.table(Layer.QUARANTINE, "streamed_customers").read_all(), "id"
    ) == ["nan"]


def test_enrichment_resumes_with_new_files(spark, feeds, lake):
    data_dir = feeds(
        shop_order_lines=[{"customer_id": "c"}, {}],
        master_customers=[
            {"customer_id": "c", "first_name": "Old"},
            {"customer_id": "c", "first_name": "New"},
            {},
        ],
        master_accounts=[{"account_id": "a", "company_name": "Elm Ltd"}],
    )
    stream_enrich_orders(spark, data_dir, lake_dir=lake.root)
    feeds(shop_order_lines=[{"customer_id": "a"}])
    with stopped_before_commit("enriched_shop_lines"):
        stream_enrich_orders(spark, data_dir, lake_dir=lake.root)
    enriched_df = stream_enrich_orders(spark, data_dir, lake_dir=lake.root)
    assert collect_rows(enriched_df, "matched", "buyer_name") == [
        ("account", "Elm Ltd"),
        ("customer", "New"),
        ("none", ""),
    ]


def test_stream_with_lost_checkpoint_cannot_write_to_existing_table(
    spark, feeds, lake, tmp_path, monkeypatch
):
    data_dir = feeds(shop_order_lines=[{}])
    stream_enrich_orders(spark, data_dir, lake_dir=lake.root)
    monkeypatch.setattr(Lake, "stream_progress", lambda *_: str(tmp_path / "elsewhere"))
    with pytest.raises(ConcurrentWriteError, match="progress is lost"):
        stream_enrich_orders(spark, data_dir, lake_dir=lake.root)


def test_payment_dedup_retains_state_only_within_allowed_lateness(spark, feeds, lake):
    run = partial(
        dedup_payments, spark, get_feed_path(feeds(), "payment_tx"), lake_dir=lake.root
    )

    def write_payments(ingested_at, **event_times):
        messages = [
            {"payment_tx_id": tx_id, "source_ts": at(ts)}
            for tx_id, ts in event_times.items()
        ]
        feeds(
            payment_tx=[
                {**message, "ingested_at": at(ingested_at)} for message in messages * 2
            ]
        )

    write_payments("2025-03-01", repeated="2025-03-01", ahead="2026-01-01")
    run()
    write_payments("2025-03-08", late="2025-02-28T23:59:59", fresh="2025-03-08")
    with stopped_before_commit("payment_messages"):
        run()
    write_payments("2025-03-08", repeated="2025-03-01", just_in_time="2025-03-01")
    run()
    for day in ("2025-05-01", "2025-05-02"):
        write_payments(day, ahead="2026-01-01")
        messages = run()
    assert collect_values(messages, "payment_tx_id") == [
        "ahead",
        "fresh",
        "just_in_time",
        "repeated",
    ]
    assert collect_values(
        lake.table(Layer.QUARANTINE, "late_payments").read_all(), "payment_tx_id"
    ) == ["late", "late"]
    assert read_state_keys(lake, "payment_dedup", "payment_tx_id") == ["ahead"]

    write_payments("2025-03-02", straggler="2025-03-02", repeated="2025-03-01")
    assert collect_values(run(), "payment_tx_id") == [
        "ahead",
        "fresh",
        "just_in_time",
        "repeated",
        "straggler",
    ]


def test_hourly_totals_handle_late_lines_count_distinct_orders_and_evict_state(
    spark, feeds, lake
):
    run = partial(
        total_orders_by_hour,
        spark,
        get_feed_path(feeds(), "shop_order_lines"),
        lake_dir=lake.root,
    )

    def write_order_lines(interval_start, **event_times):
        lines = [
            {"order_id": order_id, "created_at": ts, "quantity": "2"}
            for order_id, ts in event_times.items()
        ]
        feeds(
            shop_order_lines=[
                {**line, "interval_start": at(interval_start)} for line in lines
            ]
        )

    write_order_lines(
        "2025-03-01T10:00",
        split="2025-03-01T10:59:59",
        ahead="2030-01-01T00:00:00",
        broken="soon",
    )
    run()
    write_order_lines(
        "2025-03-03T10:00", split="2025-03-01T10:59:59", late="2025-03-01T09:59:59"
    )
    with stopped_before_commit("l4_analytics/hourly_orders"):
        run()
    write_order_lines("2025-03-03T10:00", just_in_time="2025-03-01T10:00:00")
    run()
    for day in ("2025-04-01", "2025-04-02"):
        write_order_lines(day, ahead="2030-01-01T00:00:00")
        totals_df = run()
    assert collect_rows(totals_df) == [
        (at("2025-03-01T10:00"), "UNKNOWN", 3, 2, 6, 0),
        (at("2030-01-01T00:00"), "UNKNOWN", 3, 1, 6, 0),
    ]
    rejected_counts_df = lake.table(Layer.REPORTS, "hourly_orders").read_all()
    assert collect_rows(rejected_counts_df, "refused_as", "row_count") == [
        ("too_late", 1),
        ("unusable", 1),
    ]
    assert read_state_keys(lake, "hourly_orders", "order_id") == ["ahead"]

    write_order_lines(
        "2025-03-01T11:00", split="2025-03-01T10:00:00", straggler="2025-03-01T10:00:00"
    )
    assert collect_rows(run())[0] == (at("2025-03-01T10:00"), "UNKNOWN", 5, 3, 10, 0)


def test_backlog_is_split_into_micro_batches(spark, feeds, lake, monkeypatch):
    monkeypatch.setattr(runner, "_BYTES_PER_CORE_AND_BATCH", 1)
    for day in ("2025-05-01", "2025-03-01"):
        data_dir = feeds(payment_tx=[{"ingested_at": at(day)}])
    assert (
        dedup_payments(
            spark,
            get_feed_path(data_dir, "payment_tx"),
            lake_dir=lake.root,
            state_partitions=2,
        ).count()
        == 2
    )
    assert lake.table(Layer.STAGING, "payment_messages").notes()["last_batch"] == 1


def test_timestamp_after_year_9999_does_not_block_streams(spark, feeds):
    data_dir = feeds(
        shop_order_lines=[{"order_id": "o1", "created_at": "9999-12-31T23:59:59-05:00"}]
    )
    assert (
        total_orders_by_hour(spark, get_feed_path(data_dir, "shop_order_lines")).count()
        == 1
    )
    assert stream_order_payment_match(spark, data_dir).count() == 1


def test_single_row_batch_rewrites_only_affected_partitions(spark, feeds, lake):
    def run_and_get_partition_versions(data_dir):
        stream_stock_levels(spark, data_dir, lake_dir=lake.root)
        stream_order_payment_match(spark, data_dir, lake_dir=lake.root)
        table_names = ("stock_levels", "order_payment_matches")
        return [
            lake.table(Layer.HARMONIZED, name).partition_versions().items()
            for name in table_names
        ]

    move = {
        "location_id": "w",
        "quantity": 1,
        "tx_type": "receipt",
        "tx_date": date(2025, 3, 1),
    }
    moves = [{**move, "product_id": str(product_id)} for product_id in range(40)]
    lines = [
        {"order_id": "o", "created_at": f"2025-03-{day}T00:00:00"}
        for day in range(10, 30)
    ]
    before = run_and_get_partition_versions(
        feeds(stock_moves=moves, shop_order_lines=lines)
    )
    after = run_and_get_partition_versions(
        feeds(stock_moves=moves[:1], shop_order_lines=lines[:1])
    )
    assert all(
        len(old) >= 15 and len(new - old) == 1
        for old, new in zip(before, after, strict=True)
    )


def test_stock_levels_apply_out_of_order_corrections(spark, feeds, lake):
    rng = random.Random(5)

    def write_stock_moves():
        moves = [
            {
                "tx_id": f"t{rng.randrange(25)}",
                "product_id": rng.choice([*"abcdefgh", None]),
                "location_id": rng.choice("vw"),
                "quantity": rng.randint(-5, 5),
                "tx_type": rng.choice(["receipt", "shipment", "count"]),
                "tx_date": date(2025, rng.randint(1, 6), 1),
                "ingested_at": at(f"2025-03-0{rng.randint(1, 9)}"),
            }
            for _ in range(30)
        ]
        return feeds(stock_moves=moves)

    data_dir = write_stock_moves()
    assert_matches_sql(
        stream_stock_levels(spark, data_dir, lake_dir=lake.root),
        sql.STREAM_STOCK_LEVELS,
        data_dir,
    )
    for table in ("l2_harmonized/stock_levels", "accepted_stock_moves"):
        with stopped_before_commit(table):
            stream_stock_levels(spark, write_stock_moves(), lake_dir=lake.root)
    assert_matches_sql(
        stream_stock_levels(spark, data_dir, lake_dir=lake.root),
        sql.STREAM_STOCK_LEVELS,
        data_dir,
    )


def test_orders_and_payments_match_regardless_of_arrival_order(spark, feeds, lake):
    rng = random.Random(6)
    timestamps = [
        at("2025-03-30") + timedelta(hours=12 * step, seconds=second)
        for step in range(8)
        for second in (0, 1)
    ]

    def make_orders():
        return [
            {
                "order_id": rng.choice("abc"),
                "created_at": rng.choice(timestamps).isoformat(),
            }
            for _ in range(20)
        ]

    def make_payments():
        choices = {
            "order_id": "abd",
            "payment_tx_id": "pqr",
            "tx_ts": timestamps,
            "tx_type": ["payment"],
        }
        return [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(12)
        ]

    run = partial(stream_order_payment_match, spark, lake_dir=lake.root)
    assert run(feeds(payment_tx=make_payments())).count() == 0
    run(feeds(shop_order_lines=make_orders()))
    with stopped_before_commit("order_payment_matches"):
        run(feeds(shop_order_lines=make_orders(), payment_tx=make_payments()))
    next_month_payments = [
        {"order_id": "c", "tx_ts": at("2025-04-01"), "tx_type": "payment"}
    ]
    data_dir = feeds(payment_tx=next_month_payments)
    assert_matches_sql(run(data_dir), sql.STREAM_ORDER_PAYMENT_MATCH, data_dir)
