"""Tests for the ingestion jobs. All buyers, exports and responses, including the malformed ones, are synthetic."""

import hashlib
import json
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import (
    at,
    get_file_mtimes,
    collect_rows,
    stopped_before_commit,
    collect_values,
)
from tillhouse.errors import CheckFailedError, MissingInputError, SchemaError
from tillhouse.plans.ingest import dropped_files, shop_orders
from tillhouse.plans.ingest.loader import require_rows_on
from tillhouse.plans.ingest.lookups import load_lookup_files, load_seeds
from tillhouse.plans.ingest.market_catalog import PRODUCT_FIELDS, refresh_market_catalog
from tillhouse.plans.ingest.market_orders import ingest_market_orders
from tillhouse.plans.ingest.market_payloads import payload_validation
from tillhouse.plans.ingest.shop_customers import EXPORT_COLUMNS, ingest_shop_customers
from tillhouse.plans.ingest.shop_orders import ingest_shop_orders, load_shop_orders
from tillhouse.sources.catalog import web_shop
from tillhouse.sources.feeds import get_feed_path, get_feed_schema, read_feed
from tillhouse.sources.lake import Layer

MORNING = at("2025-03-01T05:00")
NOON = at("2025-03-01T11:00")
NIGHT = at("2025-03-02T00:00")

LINE = {
    "order_id": "o1",
    "created_at": "2025-03-01T00:30:00+01:00",
    "processed_at": "2025-03-01T01:00:00Z",
    "currency": "EUR",
    "customer_id": "c1",
    "is_b2b": "false",
    "quantity": "1",
    "total_price": "1.00",
}


def line(run, **overrides):
    return {**LINE, "interval_start": run, **overrides}


def make_api_response(*record_overrides, **metadata):
    return json.dumps(
        {
            "metadata": metadata,
            "data": [
                {**LINE, "is_b2b": False, **overrides} for overrides in record_overrides
            ],
        }
    )


def write_lookups(output_dir):
    customer_header, account_header = (
        ",".join(get_feed_schema(name).names)
        for name in ("master_customers", "master_accounts")
    )
    (output_dir / "master_customers.csv").write_text(
        f"{customer_header}\n1,c1,Ada,Oak,ada@mail.example,007,,,\n"
    )
    (output_dir / "master_accounts.csv").write_text(
        f"{account_header}\n1,a1,Elm Ltd,,,,,,100.5,EUR\n"
    )


def test_shop_orders_load_from_latest_file_of_each_valid_run(spark, feeds, lake):
    lines = [
        line(MORNING, order_id="old", file_modified_at=at("2025-02-01")),
        line(MORNING, total_price="0.100"),
        line(MORNING, total_price="0.025", quantity=None),
        line(MORNING, customer_id=None, quantity="dropped before it can spoil the run"),
        line(NOON),
        line(NOON, order_id="o2", quantity="two"),
    ]
    orders_df = ingest_shop_orders(
        spark, feeds(shop_order_lines=lines), lake_dir=lake.root
    )
    source_file = "datasets/source/shopify_orders/dt=2025-03-01/hr=05/shopify_orders_20250301T050000.csv"
    assert collect_rows(
        orders_df, "id", "total_items", "total_price", "source_file", "load_id"
    ) == [
        (
            "o1",
            1,
            Decimal("0.12"),
            source_file,
            hashlib.sha256(source_file.encode()).hexdigest(),
        )
    ]
    (landing_file,) = Path(lake.root).glob(
        f"landing/*/{Path(source_file).parent}/*.csv"
    )
    assert landing_file.read_text().startswith("ingested_at,id,created_at,")
    quarantined_df = lake.table(Layer.QUARANTINE, "raw_shopify_order").read_all()
    assert collect_rows(quarantined_df) == [(NOON, "malformed time or number", 1)]


def test_ingestion_is_idempotent_across_single_runs_restarts_and_reruns(
    spark, feeds, lake
):
    customer_rows = [
        {"interval_start": run, "id": customer_id}
        for run, customer_id in [(MORNING, "a"), (NOON, "b"), (NOON, "b")]
    ]
    data_dir = feeds(
        shop_customer_rows=[*customer_rows, {"interval_start": NIGHT, "id": "nan"}]
    )
    assert collect_values(
        ingest_shop_customers(spark, data_dir, lake_dir=lake.root, run=MORNING), "id"
    ) == ["a"]
    with stopped_before_commit("l0_raw/raw_shopify_customer"):
        ingest_shop_customers(spark, data_dir, lake_dir=lake.root)
    resumed_rows = collect_rows(
        ingest_shop_customers(spark, data_dir, lake_dir=lake.root),
        "id",
        "ingestion_uuid",
    )
    assert [customer_id for customer_id, _ in resumed_rows] == ["a", "b", "b"]
    assert len(set(resumed_rows)) == 3
    assert (
        collect_rows(
            ingest_shop_customers(spark, data_dir, lake_dir=lake.root, run=NOON),
            "id",
            "ingestion_uuid",
        )
        == resumed_rows
    )
    assert collect_values(
        lake.table(Layer.QUARANTINE, "raw_shopify_customer").read_all(),
        "interval_start",
    ) == [NIGHT]


def test_run_delivered_in_two_batches_matches_full_load(spark, feeds, lake):
    def write_batch(modified_at, *order_ids):
        return feeds(
            shop_order_lines=[
                line(MORNING, order_id=order_id, file_modified_at=modified_at)
                for order_id in order_ids
            ],
            shop_customer_rows=[{"id": order_id} for order_id in order_ids],
            market_order_pulls=[
                {"payload": make_api_response({"order_id": order_id})}
                for order_id in order_ids
            ],
        )

    key_by_loader = {
        ingest_shop_orders: "id",
        ingest_shop_customers: "id",
        ingest_market_orders: "amazon_order_id",
    }
    feeds(shop_order_lines=[line(NOON, order_id="other run")])
    for modified_at, order_ids in [(MORNING, "ab"), (NOON, "bc")]:
        data_dir = write_batch(modified_at, *order_ids)
        loaded_ids = [
            collect_values(loader(spark, data_dir, lake_dir=lake.root), key)
            for loader, key in key_by_loader.items()
        ]
    assert loaded_ids == [
        ["b", "c", "other run"],
        ["a", "b", "b", "c"],
        ["a", "b", "c"],
    ]


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(
    spark, feeds, lake
):
    lines_df = read_feed(
        spark, feeds(shop_order_lines=[line(MORNING), line(NOON)]), "shop_order_lines"
    )
    load_shop_orders(
        lines_df,
        lake,
        MORNING,
        NIGHT,
        shop_orders.LOAD.under(web_shop.ORDER.without("total_items")),
    )
    initial_files = lake.raw_table(web_shop.ORDER).read_all().inputFiles()
    stored_df = load_shop_orders(lines_df, lake, None, NIGHT).read_all()
    assert collect_rows(stored_df, "ingested_at", "total_items") == [
        (MORNING, None),
        (NOON, 1),
    ]
    assert set(initial_files) < set(stored_df.inputFiles())

    incompatible_contract = replace(
        web_shop.ORDER,
        columns=web_shop.ORDER.columns.replace("currency string", "currency int"),
    )
    with pytest.raises(SchemaError, match="currency"):
        load_shop_orders(
            lines_df, lake, None, NIGHT, shop_orders.LOAD.under(incompatible_contract)
        )


def test_load_fails_on_missing_columns_or_rows(spark, feeds, lake):
    lines_df = read_feed(
        spark, feeds(shop_order_lines=[line(MORNING)]), "shop_order_lines"
    )
    with pytest.raises(SchemaError, match="currency, quantity"):
        load_shop_orders(lines_df.drop("quantity", "currency"), lake, None, NIGHT)
    with pytest.raises(MissingInputError):
        load_shop_orders(lines_df, lake, NOON, NIGHT)


def test_load_rejects_run_timestamps_without_time_zone(spark, tmp_path, feeds):
    lines_df = read_feed(
        spark, feeds(shop_order_lines=[line(MORNING)]), "shop_order_lines"
    )
    ntz_df = lines_df.withColumn(
        "interval_start", lines_df["interval_start"].cast("timestamp_ntz")
    )
    ntz_df.write.parquet(get_feed_path(str(tmp_path), "shop_order_lines"))
    with pytest.raises(SchemaError, match="interval_start"):
        ingest_shop_orders(spark, str(tmp_path))


def test_loaded_day_without_rows_fails_check(lake):
    table = lake.raw_table(web_shop.ORDER)
    with pytest.raises(CheckFailedError, match="2025-03-01"):
        require_rows_on([date(2025, 3, 1)], table, table.read_all())


def test_payload_validation_returns_first_matching_verdict(spark, feeds, lake):
    expected_by_payload = {
        make_api_response({}, {}, record_count=2, unique_orders=1): ("ok", 2, 1, True),
        make_api_response(
            {"currency": None, "note": 1}, record_count=2, unique_orders=1
        ): ("ok", 1, 1, False),
        make_api_response({"is_b2b": "true"}): ("bad_value", 1, 1, False),
        make_api_response({"order_id": None}): ("bad_value", 1, 0, False),
        make_api_response({"total_price": "1,5"}): ("bad_value", 1, 1, False),
        make_api_response({"total_price": "1,5"}).replace("currency", "Currency"): (
            "missing_field",
            1,
            1,
            False,
        ),
        '{"data": [{}, 1]}': ("not_list", None, None, False),
        '{"data": null}': ("empty", None, None, False),
        make_api_response({"total_price": 12345678.5}, {"total_price": 0.0005}): (
            "ok",
            2,
            1,
            False,
        ),
        make_api_response({"total_price": 7777}).replace("7777", "1e3"): (
            "bad_value",
            1,
            1,
            False,
        ),
        make_api_response({}) + '], "x": [1': ("invalid_json", None, None, False),
        make_api_response({}) + ', "x": null': ("invalid_json", None, None, False),
        make_api_response({})
        + '}, "x": {"y": null': ("invalid_json", None, None, False),
        make_api_response({}) + " trailing": ("invalid_json", None, None, False),
        None: ("invalid_json", None, None, False),
    }
    data_dir = feeds(
        market_order_pulls=[{"payload": payload} for payload in expected_by_payload]
    )
    assert [
        row[1:]
        for row in collect_rows(payload_validation(spark, data_dir, lake_dir=lake.root))
    ] == list(expected_by_payload.values())
    quarantined_rows = collect_rows(
        lake.table(Layer.QUARANTINE, "market_order_pulls").read_all(),
        "payload",
        "verdict",
    )
    assert dict(quarantined_rows) == {
        payload: verdict
        for payload, (verdict, *_) in expected_by_payload.items()
        if verdict != "ok"
    }


def test_market_order_buyer_join_is_null_safe_and_fans_out_on_duplicates(
    spark, feeds, lake
):
    orders = [
        {"order_id": order_id, "customer_id": buyer_id}
        for order_id, buyer_id in [("1", "both"), ("2", None), ("3", "nobody")]
    ]
    data_dir = feeds(
        market_order_pulls=[
            {"payload": make_api_response(*orders, *orders)},
            {"payload": "<html>"},
        ],
        master_customers=[
            {"customer_id": "both", "first_name": "Ada"},
            {"last_name": "Oak"},
            {"last_name": "Elm"},
        ],
        master_accounts=[{"account_id": "both", "company_name": ""}],
    )
    loaded_df = ingest_market_orders(spark, data_dir, lake_dir=lake.root)
    assert collect_rows(loaded_df, "amazon_order_id", "buyer_name") == [
        ("1", ""),
        ("2", "Elm"),
        ("2", "Oak"),
        ("3", ""),
    ]
    assert set(collect_values(loaded_df, "purchase_date")) == {date(2025, 2, 28)}
    assert collect_values(
        lake.table(Layer.QUARANTINE, "raw_amazon_order").read_all(), "payload"
    ) == ["<html>"]


def test_daily_catalog_refresh_is_atomic_and_idempotent(spark, feeds, lake):
    first_day = date(2025, 3, 1)
    second_day = date(2025, 3, 2)
    data_dir = feeds(
        market_catalog_rows=[
            {"pull_date": first_day, "asin": "old"},
            *[{"pull_date": second_day, "asin": ""}] * 2,
        ]
    )
    table = lake.table(Layer.RAW, "raw_amazon_catalog")
    refresh_market_catalog(spark, data_dir, lake_dir=lake.root, day=first_day)
    with stopped_before_commit(table.path):
        refresh_market_catalog(spark, data_dir, lake_dir=lake.root)
    with pytest.raises(MissingInputError):
        refresh_market_catalog(
            spark, data_dir, lake_dir=lake.root, day=date(2025, 3, 3)
        )
    assert collect_values(table.read_all(), "asin") == ["old"]

    assert collect_values(
        refresh_market_catalog(spark, data_dir, lake_dir=lake.root), "asin"
    ) == [""]
    mtimes_before = get_file_mtimes(lake.root)
    refresh_market_catalog(spark, data_dir, lake_dir=lake.root)
    assert get_file_mtimes(lake.root) == mtimes_before


def test_lookup_files_overwrite_their_tables(spark, tmp_path, lake):
    write_lookups(tmp_path)
    load_lookup_files(spark, str(tmp_path), lake_dir=lake.root)
    column_stats = collect_rows(
        load_lookup_files(spark, str(tmp_path), lake_dir=lake.root)
    )
    assert ("master_customers", "phone", 1, 1, 1, 3) in column_stats
    assert ("master_customers", "city", 1, 0, 0, 0) in column_stats
    assert ("master_accounts", "company_credit_limit", 1, 1, 1, None) in column_stats


def test_seed_tables_pass_data_quality_checks(spark, lake):
    assert set(collect_values(load_seeds(spark, lake.root), "passed")) == {True}
    assert lake.table(Layer.LOOKUPS, "order_status_mapping").read_all().count() == 14


def test_csv_exports_are_loaded_as_one_run(spark, tmp_path, lake):
    run_kwargs = {"lake_dir": lake.root, "run": MORNING, "load_at": NOON}
    for name in ("orders", "customers"):
        (tmp_path / name).mkdir()
    header = ",".join(LINE)
    row = ",".join(LINE.values())
    (tmp_path / "orders/export.csv").write_text(f"{header}\n{row}\n{row}\n")
    (tmp_path / "customers/export.csv").write_text(
        ",".join(EXPORT_COLUMNS) + "\n,c1 ,none,Y,,,,,soon,\n"
    )
    orders_df = dropped_files.ingest_shop_order_export(
        spark, str(tmp_path / "orders"), **run_kwargs
    )
    assert collect_rows(orders_df, "ingested_at", "id", "total_price", "load_at") == [
        (MORNING, "o1", 2, NOON)
    ]
    customers_df = dropped_files.ingest_shop_customer_export(
        spark, str(tmp_path / "customers"), **run_kwargs
    )
    assert collect_rows(customers_df, "id", "email", "verified_email", "source_ts") == [
        ("c1", None, True, NOON)
    ]


def test_saved_responses_are_loaded_as_one_run(spark, tmp_path, lake):
    write_lookups(tmp_path)
    load_lookup_files(spark, str(tmp_path), lake_dir=lake.root)
    (tmp_path / "orders.json").write_text(make_api_response({}))
    orders_df = dropped_files.ingest_market_order_responses(
        spark,
        str(tmp_path / "orders.json"),
        lake_dir=lake.root,
        run=MORNING,
        load_at=NOON,
    )
    assert collect_rows(orders_df, "amazon_order_id", "buyer_name") == [
        ("o1", "Ada Oak")
    ]

    def refresh_catalog(product, day):
        (tmp_path / f"{day}.json").write_text(json.dumps({"data": [product]}, indent=2))
        path = str(tmp_path / f"{day}.json")
        return dropped_files.ingest_market_catalog_responses(
            spark, path, lake_dir=lake.root, day=day, load_at=NOON
        )

    assert collect_values(
        refresh_catalog(dict.fromkeys(PRODUCT_FIELDS, "x"), date(2025, 3, 1)), "title"
    ) == ["x"]
    with pytest.raises(MissingInputError, match="missing_field"):
        refresh_catalog({"title": "y"}, date(2025, 3, 2))
