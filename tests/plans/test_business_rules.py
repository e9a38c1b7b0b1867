"""Example-based tests for the business rules and their edge cases. All people, orders and prices are synthetic."""

import json
from datetime import date, timedelta
from decimal import Decimal

from tests.support import at, collect_rows, collect_values
from tillhouse.plans.analytics.customers import cohort_retention, know_your_base
from tillhouse.plans.analytics.products import product_abc_classes
from tillhouse.plans.analytics.stores import local_trading_hours, promotion_window_sales
from tillhouse.plans.finance.currency import payments_in_euro
from tillhouse.plans.finance.pricing import contract_price_as_of, tax_by_jurisdiction
from tillhouse.plans.finance.receivables import (
    credit_limit_exposure,
    fact_order_to_cash,
    receivables_ageing,
)
from tillhouse.plans.finance.revenue import net_sales
from tillhouse.plans.harmonized import identity
from tillhouse.plans.harmonized.history import customer_history_scd2
from tillhouse.plans.harmonized.identity import (
    customer_identity_clusters,
    near_duplicate_customers,
)
from tillhouse.plans.inventory.ledger import stock_count_variance, stock_running_balance
from tillhouse.plans.inventory.positions import inventory_ageing
from tillhouse.plans.period import LAST_DAY
from tillhouse.plans.quality.loads import load_volume_anomalies
from tillhouse.plans.semantic.facts import fact_orders


def march(day):
    return date(2025, 3, day)


def make_sale_line(product_id="p", unit_price="10", quantity=1):
    return {
        "product_id": product_id,
        "quantity": quantity,
        "unit_price": Decimal(unit_price),
    }


def test_payment_uses_latest_effective_fx_rate_or_null(spark, feeds):
    gbp_rule = {"rule_kind": "fx", "from_currency": "GBP", "to_currency": "EUR"}
    rules = [
        {
            **gbp_rule,
            "rule_id": 2,
            "rate": Decimal("1.1"),
            "valid_from": march(1),
            "valid_to": march(3),
        },
        {
            **gbp_rule,
            "rule_id": 1,
            "rate": Decimal("1.2345"),
            "valid_from": march(2),
            "valid_to": march(2),
        },
        {**gbp_rule, "rule_id": 3, "rate": None, "valid_from": march(3)},
    ]
    payments = [
        {"currency": "GBP", "amount": 10, "tx_ts": at(f"2025-03-0{day}T23:59")}
        for day in (1, 2, 3, 4)
    ]
    data_dir = feeds(
        dated_rules=rules, payment_tx=[*payments, {"currency": "EUR", "amount": 10}]
    )
    assert collect_rows(
        payments_in_euro(spark, data_dir), "tx_date", "rule_id", "amount_eur"
    ) == [
        (None, None, 10),
        (march(1), 2, 11),
        (march(2), 1, Decimal("12.35")),
        (march(3), 2, 11),
        (march(4), None, None),
    ]


def test_order_line_uses_effective_tax_and_price_with_default_tax_fallback(
    spark, feeds
):
    order = {"org_account_id": "a", "order_ts": at("2025-03-02"), "currency": "EUR"}
    tax_rule = {
        "rule_kind": "tax",
        "jurisdiction": "DE",
        "tax_category": "standard",
        "rate": Decimal("0.19"),
    }
    price = {"product_id": "ball", "currency": "EUR"}
    data_dir = feeds(
        wholesale_orders=[
            {**order, "order_lines": [make_sale_line("ball"), make_sale_line("book")]}
        ],
        master_accounts=[{"account_id": "a", "company_country": " de"}],
        market_catalog_rows=[
            {"product_id": "book", "attributes_json": '{"tax_category": "reduced"}'}
        ],
        dated_rules=[{**tax_rule, "valid_from": march(2)}],
        price_list=[
            {**price, "effective_from": march(day), "contract_price": day}
            for day in (1, 2, 3)
        ],
    )
    assert collect_rows(
        tax_by_jurisdiction(spark, data_dir), "line_no", "is_default", "tax_amount"
    ) == [
        (1, False, Decimal("1.90")),
        (2, True, Decimal("0.70")),
    ]
    assert collect_rows(
        contract_price_as_of(spark, data_dir), "line_no", "price_gap"
    ) == [(1, 8), (2, None)]


def test_invoice_lifecycle_from_credit_breach_to_settlement_and_refund(spark, feeds):
    invoice = {
        "order_id": "w",
        "org_account_id": "a",
        "invoice_id": "i",
        "amount_due": 100,
    }
    transactions = [(3, "payment", 60), (5, "payment", 40), (7, "refund", 100)]
    invoice_keys = {"channel_code": "WS", "order_id": "w", "invoice_id": "i"}
    data_dir = feeds(
        wholesale_orders=[{**invoice, "invoice_date": march(1), "due_date": march(3)}],
        master_accounts=[{"account_id": "a", "company_credit_limit": 99}],
        payment_tx=[
            {
                **invoice_keys,
                "tx_ts": at(f"2025-03-0{day}"),
                "tx_type": tx_type,
                "amount": amount,
            }
            for day, tx_type, amount in transactions
        ],
    )
    assert collect_rows(
        fact_order_to_cash(spark, data_dir), "settled_date", "days_to_cash"
    ) == [(march(5), 4)]
    assert collect_rows(credit_limit_exposure(spark, data_dir)) == [
        ("a", 99, 100, 100, march(1), march(1))
    ]
    for day, expected in {3: [(40, "current")], 4: [(40, "1-30")], 5: []}.items():
        assert (
            collect_rows(
                receivables_ageing(spark, data_dir, as_of=march(day)),
                "open_amount",
                "age_bucket",
            )
            == expected
        )


def test_order_with_two_returns_is_counted_once_in_order_month(spark, feeds):
    return_line = {"amount": 3, "return_date": date(2025, 5, 1)}
    receipt = {
        "transaction_ts": at("2025-03-31T23:30"),
        "receipt_lines": [make_sale_line()],
        "return_lines": [return_line] * 2,
    }
    assert collect_rows(net_sales(spark, feeds(pos_receipts=[receipt]))) == [
        ("POS", march(1), "EUR", 1, 1, 10, 6, 4)
    ]


def test_inventory_uses_fifo_and_stock_counts_do_not_change_balance(spark, feeds):
    ledger = [(400, 5), (390, -5), (366, 4), (365, 2), (31, 7), (30, 1), (0, -1)]
    transactions = [(age, quantity, "move") for age, quantity in ledger] + [
        (365, 8, "count"),
        (0, 12, "count"),
    ]
    position = {"product_id": "p", "location_id": "w"}
    data_dir = feeds(
        stock_moves=[
            {
                **position,
                "tx_date": LAST_DAY - timedelta(days=age),
                "quantity": quantity,
                "tx_type": tx_type,
            }
            for age, quantity, tx_type in transactions
        ]
    )
    balances_df = stock_running_balance(spark, data_dir)
    assert [
        balance for _, balance in collect_rows(balances_df, "tx_date", "balance")
    ] == [5, 0, 4, 6, 13, 14, 13]
    assert collect_values(balances_df.filter("ran_out"), "quantity") == [-5]
    age_buckets = collect_rows(inventory_ageing(spark, data_dir), "age_bucket", "units")
    assert age_buckets == [(None, 3), ("0-30", 1), ("181-365", 2), ("31-60", 7)]
    assert collect_rows(
        stock_count_variance(spark, data_dir), "book_balance", "variance_change"
    ) == [(6, None), (13, -3)]


def test_retention_tracks_lapsed_and_reactivated_buyers(spark, feeds):
    orders = [("back", 1), ("back", 4), ("loyal", 1), ("loyal", 2)]
    data_dir = feeds(
        wholesale_orders=[
            {
                "org_account_id": buyer,
                "order_ts": at(f"2025-0{month}-01"),
                "currency": "EUR",
                "order_lines": [make_sale_line()],
            }
            for buyer, month in orders
        ]
    )
    customer_base_df = know_your_base(spark, data_dir).filter("segment = 'ALL'")
    monthly_counts = collect_rows(
        customer_base_df,
        "order_month",
        "new_buyers",
        "retained_buyers",
        "reactivated_buyers",
        "lapsed_buyers",
    )
    assert [counts for _, *counts in monthly_counts] == [
        [2, 0, 0, 0],
        [0, 1, 0, 1],
        [0, 0, 0, 1],
        [0, 0, 1, 0],
    ]
    cohort = collect_rows(
        cohort_retention(spark, data_dir),
        "months_since",
        "retention",
        "cumulative_revenue_eur",
    )
    assert cohort == [(0, 1, 20), (1, 0.5, 30), (2, 0, 30), (3, 0.5, 40)]


def test_abc_class_ends_at_exact_share_threshold(spark, feeds):
    lines = [
        make_sale_line("a", "80"),
        make_sale_line("b", "15"),
        make_sale_line("c", "5"),
        make_sale_line("returned", quantity=-1),
    ]
    classes_df = product_abc_classes(
        spark, feeds(pos_receipts=[{"receipt_lines": lines}])
    )
    assert collect_rows(classes_df, "product_id", "abc_class") == [
        ("a", "A"),
        ("b", "B"),
        ("c", "C"),
    ]


def test_promotion_bounds_are_inclusive_and_local_hours_respect_dst(spark, feeds):
    times = [at(f"2025-03-30T0{hour}:30") for hour in range(3)]
    windows = {1: (times[0], times[1]), 2: (times[1], None), 3: (times[1], times[0])}
    data_dir = feeds(
        pos_receipts=[{"transaction_ts": time} for time in times],
        dated_rules=[
            {
                "rule_kind": "promotion",
                "rule_id": rule_id,
                "start_ts": start,
                "end_ts": end,
            }
            for rule_id, (start, end) in windows.items()
        ],
    )
    promotion_sales = collect_rows(
        promotion_window_sales(spark, data_dir),
        "rule_id",
        "receipt_count",
        "sole_receipts",
    )
    assert promotion_sales == [(1, 2, 1), (2, 2, 1), (3, 0, 0)]
    assert collect_values(local_trading_hours(spark, data_dir), "local_hour") == [
        1,
        3,
        4,
    ]


def test_reverting_to_previous_email_creates_new_scd2_version(spark, feeds):
    emails = ["a@mail.example", " A@mail.example", "nan", "a@mail.example"]
    customer_rows = [
        {"id": "c", "email": email, "interval_start": at(f"2025-03-0{day}")}
        for day, email in enumerate(emails, 1)
    ]
    history_df = customer_history_scd2(spark, feeds(shop_customer_rows=customer_rows))
    assert collect_rows(history_df, "version_no", "email", "valid_to") == [
        (1, "a@mail.example", at("2025-03-03")),
        (2, None, at("2025-03-04")),
        (3, "a@mail.example", None),
    ]


def test_customers_are_linked_by_contact_details_and_fuzzy_name_match(spark, feeds):
    customers = {
        "a": ("Zoë", "z@mail.example", None),
        "b": ("zoe ", "Z@mail.example", "555 0100"),
        "c": ("Zeo", None, "(555) 01-00"),
        "d": ("Maximilian", "no address", "555010"),
        "e": (" ", "no address", "555010"),
    }
    shared_fields = {
        "last_name": "Oak",
        "address_json": json.dumps({"zip_code": "01050"}),
    }
    data_dir = feeds(
        master_customers=[
            {
                **shared_fields,
                "customer_id": customer_id,
                "first_name": name,
                "email": email,
                "phone": phone,
            }
            for customer_id, (name, email, phone) in customers.items()
        ]
    )
    clusters = collect_rows(customer_identity_clusters(spark, data_dir))
    assert clusters == [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]
    pairs = collect_rows(
        near_duplicate_customers(spark, data_dir), "left_id", "right_id", "distance"
    )
    assert pairs == [("a", "b", 1), ("a", "c", 2), ("b", "c", 2)]


def test_volume_change_after_constant_two_week_baseline_is_anomalous(spark, feeds):
    days = [*range(1, 16), 17, *[18] * 9]
    data_dir = feeds(
        payment_tx=[{"ingested_at": at(f"2025-03-{day:02d}")} for day in days]
    )
    verdicts = collect_rows(
        load_volume_anomalies(spark, data_dir), "load_date", "verdict"
    )
    assert verdicts == [
        (march(15), "normal"),
        (march(16), "low"),
        (march(17), "normal"),
        (march(18), "high"),
    ]


def test_fact_orders_preserves_precision_for_barcode_scanned_as_quantity(spark, feeds):
    data_dir = feeds(
        pos_receipts=[
            {
                "receipt_lines": [
                    {"quantity": 4006381333931, "unit_price": Decimal("1.99")}
                ]
            }
        ]
    )
    assert collect_rows(fact_orders(spark, data_dir), "amount", "amount_eur") == [
        (Decimal("7972698854522.69"),) * 2
    ]


def test_common_name_pairs_are_emitted_once_across_tiles(spark, feeds, monkeypatch):
    monkeypatch.setattr(identity, "_BEARERS_PER_TILE", 3)
    shared_fields = {"last_name": "Oak", "address_json": '{"zip_code": "1"}'}
    names = ["Ada"] * 10 + ["Ida"] * 5
    customers = [
        {**shared_fields, "customer_id": f"c{i}", "first_name": name}
        for i, name in enumerate(names)
    ]
    pairs = collect_rows(
        near_duplicate_customers(spark, feeds(master_customers=customers)),
        "left_id",
        "right_id",
    )
    assert len(set(pairs)) == len(pairs) == 15 * 14 // 2
