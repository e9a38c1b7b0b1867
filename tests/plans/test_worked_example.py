"""Job tests against a small synthetic retail dataset with hand-calculated expected results.

The data covers ties (two versions of a receipt in one run, two rates with the same start date), nulls (a buyer, a
price, an array element) and boundary values (the last second a rate is valid, a UTC offset that moves a timestamp into
April, half-cent rounding).
"""

import json
from datetime import date
from decimal import Decimal

import pytest

from tests.support import at, collect_rows, write_feeds
from tillhouse.cli import find_jobs

MARCH, APRIL = "2025-03-01", "2025-04-01"


def line(item, product, quantity, price, total_price, **order):
    amounts = {"quantity": quantity, "price": price, "total_price": total_price}
    return {
        "order_item_id": item,
        "product_id": product,
        "processed_at": "2025-04-02T00:00:00",
        **amounts,
        **order,
    }


def record(table, **fields):
    return {"raw_table": table, "record": json.dumps(fields)}


SHOP_ORDER = {
    "order_id": "o1",
    "customer_id": "c1",
    "currency": " eur",
    "created_at": "2025-03-31T23:30:00-02:00",
}
MARKET_ORDER = {
    "order_id": "m1",
    "customer_id": "a1",
    "currency": "GBP",
    "created_at": "2025-03-31T23:59:59Z",
}
MARKET_LINES = [
    line(item, "p1", 1, price, price, is_b2b=True, **MARKET_ORDER)
    for item, price in [("k1", "4"), ("k2", "3"), ("k2", "4.0")]
]
RECEIPT = {
    "receipt_id": "r1",
    "ingestion_uuid": "b",
    "transaction_ts": at("2025-03-15"),
    **{
        "subtotal": Decimal("1.01"),
        "tax_amount": Decimal("0.19"),
        "total_amount": Decimal("1.20"),
    },
    "receipt_lines": [
        {
            "receipt_line_id": "x1",
            "product_id": "p1",
            "quantity": 3,
            "unit_price": Decimal("0.335"),
        },
        None,
    ],
    "tenders": [
        {"tender_id": "t1", "tender_type": " CASH ", "amount": Decimal("1.19")}
    ],
    "return_lines": [
        {
            "product_id": "p1",
            "quantity": 1,
            "return_date": date(2025, 3, 20),
            "amount": Decimal("0.335"),
        }
    ],
}
RATE = {
    "rule_kind": "fx",
    "from_currency": "GBP",
    "to_currency": "EUR",
    "valid_from": date(2025, 3, 1),
}
PAYOUT = {
    "channel_code": "AMZ",
    "settlement_id": "s1",
    "currency": "GBP",
    "order_id": "m1",
}
QUOTE = {"org_account_id": "a9", "product_id": "p2"}

FEEDS = {
    "shop_order_lines": [
        line("l1", "p1", "1", "9", "9", is_b2b="false", **SHOP_ORDER),
        line("l1", "p1", "2", "5", "10", is_b2b="false", **SHOP_ORDER),
        line("l2", None, "1", "0.125", "0.12", is_b2b="false", **SHOP_ORDER),
        line(
            "l3",
            "p9",
            "1",
            "7",
            "7",
            is_b2b="maybe",
            order_id="o2",
            currency="USD",
            created_at=f"{MARCH} 00:00:00",
        ),
    ],
    "market_order_pulls": [{"payload": json.dumps({"data": MARKET_LINES})}],
    "pos_receipts": [
        RECEIPT,
        {"receipt_id": "r1", "ingestion_uuid": "a", "store_id": "s1"},
        RECEIPT,
    ],
    "wholesale_orders": [
        {
            **{
                "order_id": "w1",
                "org_account_id": "a1",
                "status": " Cancelled ",
                "order_ts": at("2025-03-10"),
            },
            "order_lines": [
                {
                    "order_line_id": "y1",
                    "product_id": "p1",
                    "quantity": 1,
                    "unit_price": 50,
                }
            ],
        },
        {
            **{
                "order_id": "w2",
                "org_account_id": "a9",
                "currency": "EUR",
                "order_ts": at("2025-04-30T23:59:59"),
            },
            "order_lines": [{"order_line_id": "y2", "product_id": "p2", "quantity": 2}],
            "source_ts": at("2025-02-27T23:59:59"),
        },
    ],
    "payment_tx": [
        {
            **PAYOUT,
            "tx_type": "payment",
            "amount": 8,
            "fee_amount": 1,
            "tx_ts": at("2025-03-31T23:59:59"),
        },
        {**PAYOUT, "tx_type": "refund", "amount": 2, "source_ts": at("2025-02-28")},
        {"order_id": "", "tx_type": "payment"},
    ],
    "dated_rules": [
        {**RATE, "rate": Decimal("1.1")},
        {**RATE, "rate": Decimal("1.2"), "valid_to": date(2025, 3, 31)},
    ],
    "master_customers": [
        {"customer_id": "c1", "first_name": "Old"},
        {
            "customer_id": " c1 ",
            "first_name": "Ada",
            "email": " ADA@mail.example",
            "country": " de",
        },
    ],
    "master_accounts": [
        {
            "account_id": "a1",
            "company_name": "Elm Ltd",
            "company_email": "ada@mail.example",
        }
    ],
    "market_catalog_rows": [
        {"product_id": "p1", "price": "5"},
        {"product_id": "p1", "price": "6"},
        {"product_id": "p2", "price": "x", "product_type": " "},
        {
            "product_id": "p1",
            "price": "7",
            "product_type": " Ball ",
            "quantity": "4",
            "pull_date": date(2025, 4, 1),
        },
    ],
    "shop_customer_rows": [
        {"id": "nan", "addresses_json": " "},
        {
            "id": "c2",
            "addresses_json": '{"zip_code": "1"',
            "source_file": "f",
            "load_id": "x",
            "session_id": "y",
        },
        {
            **{
                "id": " c1 ",
                "email": "ada@mail.example",
                "addresses_json": '{"zip_code": 10.50}',
            },
            "interval_start": at("2025-04-01T01:00"),
        },
    ],
    "stock_snapshots": [
        {
            "channel_code": "POS",
            "location_id": store,
            "product_id": product,
            "quantity": units,
            "snapshot_date": day,
        }
        for store, product, units, day in [
            ("s1", "gone", 9, date(2025, 6, 29)),
            ("s1", "p1", 1, date(2025, 6, 30)),
            (" s1", "p1", -2, date(2025, 6, 30)),
            ("s1", "p1", 99, date(2025, 7, 1)),
            ("silent", "p1", 5, date(2025, 6, 24)),
        ]
    ],
    "source_records": [
        record(
            "raw_amazon_shipment_item",
            shipment_item_id=1,
            amazon_order_id="m1",
            delivery_date="2025-04-05",
        ),
        record(
            "raw_amazon_shipment_item",
            shipment_item_id=2,
            amazon_order_id="m1",
            ship_date="2025-03-30",
        ),
        record(
            "raw_shopify_fulfillment",
            id="f1",
            order_id="o1",
            status=" SUCCESS",
            created_at="2025-04-03T00:00:00",
        ),
        record(
            "raw_shopify_fulfillment",
            id="f1",
            order_id="o1",
            status="cancelled",
            created_at="unreadable",
        ),
        record(
            "raw_pos_purchase_orders",
            order_id="b1",
            supplier_id="v1",
            order_date=MARCH,
            delivery_date=APRIL,
        ),
        record(
            "raw_wholesale_purchase_orders",
            po_id="b1",
            expected_delivery="2025-02-30",
            status=" Open",
        ),
        record("raw_wholesale_purchase_orders", po_id="b2", status=["open"]),
        record("raw_supplier", supplier_id="v1", supplier_name="Old"),
        record("raw_supplier", supplier_id="v1", supplier_name="[New]"),
        record(
            "raw_wholesale_quotes",
            quote_id="q1",
            quote_date=APRIL,
            expiration_date="2025-04-30",
            **QUOTE,
        ),
        record(
            "raw_wholesale_quotes",
            quote_id="q2",
            quote_date=APRIL,
            expiration_date="2025-04-29",
            **QUOTE,
        ),
        record("raw_wholesale_quotes", quote_id="q3", quote_date="2025-04-30", **QUOTE),
        record("raw_wholesale_quotes", quote_id="q4", **QUOTE),
    ],
}

# Maps each job to the columns to select (with an optional "where" filter) and the expected rows.
EXPECTED = {
    "stage_market_lines": (
        "order_item_id total_price is_b2b",
        [("k1", 4, True), ("k2", 4, True)],
    ),
    "market_order_grain_audit": (
        "line_count distinct_totals order_total lost_amount",
        [(2, 1, 8, 4)],
    ),
    "buyer_name_by_flag": (
        "order_id buyer_name buyer_email",
        [("m1", "Elm Ltd", "ada@mail.example")],
    ),
    "cap_orders_per_buyer": (
        "order_id order_no buyer_orders",
        [("m1", 1, 1), ("o1", 1, 1)],
    ),
    "shop_order_rollup": (
        "order_id currency product_count total_quantity total_price",
        [("o1", "EUR", 1, 3, 10.12)],
    ),
    "normalize_order_status": (
        "order_id standard_status",
        [
            ("m1", "Unmapped"),
            ("o1", "Completed"),
            ("o2", "Completed"),
            ("w1", "Cancelled"),
            ("w2", "Unmapped"),
        ],
    ),
    "flatten_customer_addresses": (
        "customer_id address_state zip_code",
        [
            (None, "default", "UNKNOWN"),
            ("c1", "parsed", "10.50"),
            ("c2", "invalid", None),
        ],
    ),
    "latest_receipts": (
        "ingestion_uuid store_id line_count return_count rows_seen",
        [("b", None, 2, 1, 3)],
    ),
    "conformed_order_lines": (
        "line_id amount is_cancelled where channel_code != 'AMZ'",
        [
            *[
                (None, None, False),
                ("l1", 10, False),
                ("l2", 0.12, False),
                ("l3", 7, False),
                ("x1", 1.01, False),
            ],
            *[("y1", 50, True), ("y2", None, False)],
        ],
    ),
    "conformed_inventory": (
        "channel_code location_id product_id on_hand",
        [
            ("AMZ", "MARKETPLACE", "p1", 4),
            ("POS", "s1", "p1", -2),
            ("POS", "silent", "p1", 5),
        ],
    ),
    "customer_email_xref": (
        "email distinct_ids primary_id source_count",
        [("ada@mail.example", 2, "a1", 3)],
    ),
    "lines_at_catalog_version": (
        "order_item_id pull_date is_listed catalog_price",
        [
            ("l1", APRIL, True, 7),
            ("l2", APRIL, False, None),
            ("l3", MARCH, False, None),
        ],
    ),
    "orders_at_customer_version": (
        "order_id version_no email",
        [("o1", 1, "ada@mail.example")],
    ),
    "fact_orders": (
        "order_id order_date buyer_id line_count units amount amount_eur",
        [
            ("m1", "2025-03-31", "a1", 2, 2, 8, 9.6),
            ("o1", APRIL, "c1", 2, 3, 10.12, 10.12),
            ("o2", MARCH, None, 1, 1, 7, None),
            ("r1", "2025-03-15", None, 2, 3, 1.01, 1.01),
            ("w2", "2025-04-30", "a9", 1, 2, 0, 0),
        ],
    ),
    "fact_payments": (
        "channel_code tender_type signed_amount fee_amount net_amount",
        [
            *[("AMZ", None, -2, 0, -2), ("AMZ", None, 8, 1, 7)],
            *[("DTC", None, None, 0, None), ("POS", "cash", 1.19, 0, 1.19)],
        ],
    ),
    "fact_returns": (
        "order_id product_id amount amount_eur",
        [("r1", "p1", 0.335, 0.34)],
    ),
    "fact_fulfillment": (
        "order_id shipment_count delivered_date days_to_ship",
        [("m1", 2, None, -1), ("o1", 1, None, 2), ("o2", 0, None, None)],
    ),
    "fact_purchase_orders": (
        "channel_code purchase_order_id supplier_name standard_status lead_days",
        [("POS", "b1", "[New]", "Completed", 31), ("WS", "b1", None, "Pending", None)],
    ),
    "dim_date": (
        "date_key iso_year iso_week is_weekend "
        "where date_key <= 20250101 OR date_key IN (20251228, 20251229, 20260101)",
        [
            (20250101, 2025, 1, False),
            (20251228, 2025, 52, True),
            (20251229, 2026, 1, False),
        ],
    ),
    "dim_product": (
        "product_id product_type list_price first_seen is_listed",
        [("p1", "Ball", 7, MARCH, True), ("p2", None, None, MARCH, False)],
    ),
    "dim_buyer": (
        "buyer_id is_b2b buyer_name country_code region_name",
        [("a1", True, "Elm Ltd", None, "Unmapped"), ("c1", False, "Ada", "DE", "EU")],
    ),
    "dim_country": (
        "country_code buyer_count where country_code < 'F'",
        [("DE", 1), ("ES", 0)],
    ),
    "dim_sales_channel": (
        "first_order_date last_order_date where channel_code = 'DTC'",
        [(MARCH, APRIL)],
    ),
    "know_your_sales_channel": (
        "channel_code order_month buyer_count revenue_eur unconverted_orders average_order_eur ratio_to_previous",
        [
            ("AMZ", MARCH, 1, 9.6, 0, 9.6, None),
            ("DTC", MARCH, 0, 0, 1, None, None),
            ("DTC", APRIL, 1, 10.12, 0, 10.12, None),
            ("POS", MARCH, 0, 1.01, 0, 1.01, None),
            ("WS", APRIL, 1, 0, 0, 0, None),
        ],
    ),
    "product_sales_cube": (
        "product_type line_count order_count units amount "
        "where currency = 'EUR' AND channel_code IS NULL AND order_month IS NULL",
        [(None, 5, 3, 8, 11.13), ("Ball", 2, 2, 5, 11.01), ("Unknown", 3, 3, 3, 0.12)],
    ),
    "region_rollup": (
        "region_name country_code order_count buyer_count revenue_eur",
        [
            *[
                (None, None, 5, 3, 20.73),
                ("EU", None, 1, 1, 10.12),
                ("EU", "DE", 1, 1, 10.12),
            ],
            *[("Unmapped", None, 4, 2, 10.61), ("Unmapped", "Unknown", 4, 2, 10.61)],
        ],
    ),
    "stock_cover": (
        "product_id location_count on_hand units_sold last_sold_date days_of_cover where channel_code >= 'POS'",
        [("p1", 2, 3, 0, "2025-03-15", None), ("p2", 0, None, 0, "2025-04-30", None)],
    ),
    "quote_conversion": (
        "quote_id order_count order_id days_to_order ordered_units",
        [
            ("q1", 1, "w2", 29, 2),
            ("q2", 0, None, None, None),
            ("q3", 1, "w2", 0, 2),
            ("q4", 0, None, None, None),
        ],
    ),
    "settlement_net_of_fees": (
        "last_tx_date order_count net_payout fee_share",
        [("2025-03-31", 1, 5, 0.125)],
    ),
    "load_audit_ledger": (
        "table_name row_count record_count key_count new_key_count late_records",
        [
            ("payment_tx", 3, 3, 3, 3, 0),
            ("pos_receipts", 3, 2, 1, 1, 0),
            ("wholesale_orders", 2, 2, 2, 2, 1),
        ],
    ),
    "daily_row_count_check": (
        "load_date row_count last_loaded_date where table_name = 'shop_customer_rows' AND load_date >= '2025-03-31'",
        [("2025-03-31", 0, MARCH), (APRIL, 1, APRIL)],
    ),
    "foreign_key_orphans": (
        "relationship orphan_value child_rows",
        [
            *[("payment_shop_order", "", 1), ("shop_customer", "c1", 3)],
            *[("shop_product", "p9", 1), ("wholesale_account", "a9", 1)],
        ],
    ),
    "cross_layer_tests": (
        "child_model parent_model total_rows null_rows orphan_rows passed where child_model LIKE 'fact%'",
        [
            *[
                ("fact_inventory_daily", "dim_product", 0, 0, 0, True),
                ("fact_orders", "dim_buyer", 5, 2, 1, False),
            ],
            *[
                ("fact_orders", "dim_date", 5, 0, 0, True),
                ("fact_payments", "fact_orders", 4, 0, 1, False),
            ],
        ],
    ),
    "composite_key_duplicates": (
        "key_text row_count price_count conflicting",
        [("2025-03-01|p1", 2, 2, True)],
    ),
    "line_total_check": (
        "order_item_id expected_total difference",
        [("l2", 0.13, -0.01)],
    ),
    "receipt_balance_check": (
        "line_sum tender_sum lines_ok total_ok tenders_ok",
        [(1.01, 1.19, True, True, False)],
    ),
    "layer_reconciliation": (
        "order_date currency raw_orders staged_orders amount_gap",
        [(MARCH, "USD", 0, 1, -7), (APRIL, "EUR", 1, 1, 9)],
    ),
    "type_conversion_report": (
        "column_name missing_count malformed_count converted_count where malformed_count > 0",
        [("is_b2b", 0, 1, 3), ("price", 0, 1, 3)],
    ),
    "export_lineage_check": (
        "load_date untraceable_rows wrong_load_ids",
        [(MARCH, 1, 1), (APRIL, 1, 0)],
    ),
}


def plain(value):
    return (
        float(value)
        if isinstance(value, Decimal)
        else str(value) if isinstance(value, date) else value
    )


@pytest.fixture(scope="module")
def retailer(spark, tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("retailer"), FEEDS)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(spark, retailer, job):
    selection, expected = EXPECTED[job]
    columns, _, condition = selection.partition(" where ")
    actual = collect_rows(
        find_jobs()[job](spark, retailer).filter(condition or "true"), *columns.split()
    )
    assert [tuple(map(plain, row)) for row in actual] == expected
