"""Cross-layer referential integrity tests. All test data is synthetic."""

from tests.support import (
    assert_matches_sql,
    at,
    bytes_shuffled,
    collect_rows,
    rows_read,
)
from tillhouse.operators.frames import literal_rows
from tillhouse.plans.quality.declared import Relationship
from tillhouse.plans.quality.layers import cross_layer_tests, run_relationship_tests
from tillhouse.plans.quality.sql import CROSS_LAYER_TESTS
from tillhouse.session import scoped_settings
from tillhouse.sources.lake import Layer


def test_relationships_handle_null_blank_and_duplicate_keys_and_empty_models(
    spark, lake
):
    rows_by_model = {
        "orders": [("a", "1"), ("a", "1"), ("a", None), (None, "2")],
        "payments": [
            ("a", "1"),
            ("a", "1"),
            ("a", "2"),
            ("a", "2"),
            ("a", ""),
            ("a", None),
            (None, None),
        ],
        "returns": [("A", "1"), ("a", "2")],
        "nothing": [],
    }
    models = {
        name: literal_rows(spark, "shop string, id string", rows)
        for name, rows in rows_by_model.items()
    }
    model_pairs = [
        ("payments", "orders"),
        ("returns", "orders"),
        ("nothing", "orders"),
        ("orders", "nothing"),
    ]
    relationships = [
        Relationship(*pair, {"shop": "shop", "id": "id"}) for pair in model_pairs
    ]

    assert collect_rows(run_relationship_tests(models, relationships, lake)) == [
        ("nothing", "orders", 0, 0, 0, 0, True),
        ("orders", "nothing", 4, 2, 2, 1, False),
        ("payments", "orders", 7, 2, 3, 2, False),
        ("returns", "orders", 2, 0, 2, 2, False),
    ]
    assert collect_rows(
        lake.table(Layer.REPORTS, "cross_layer_orphans").read_all()
    ) == [
        ("orders", "nothing", ["a", "1"], 2),
        ("payments", "orders", ["a", ""], 1),
        ("payments", "orders", ["a", "2"], 2),
        ("returns", "orders", ["A", "1"], 1),
        ("returns", "orders", ["a", "2"], 1),
    ]


def test_shared_parent_model_is_shuffled_once(spark, lake):
    def make_ids_df(row_count):
        return spark.range(row_count).selectExpr("sha2(string(id), 256) AS id")

    models = {
        "orders": make_ids_df(20_000),
        "payments": make_ids_df(10),
        "returns": make_ids_df(5),
    }
    tests = [
        Relationship(child, "orders", {"id": "id"}) for child in ("payments", "returns")
    ]
    baseline = bytes_shuffled(spark, models["orders"].repartition("id").collect)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            bytes_shuffled(
                spark, lambda: run_relationship_tests(models, tests, lake).collect()
            )
            < 1.5 * baseline
        )


def test_payments_are_deduplicated_once_for_both_fact_tables(spark, feeds):
    refund = {
        "payment_tx_id": "r",
        "tx_type": "refund",
        "refund_line_items": '[{"product_id": "p"}, {}]',
    }
    corrected_refund = {**refund, "order_id": "o", "ingested_at": at("2025-03-02")}
    payments = [
        refund,
        corrected_refund,
        corrected_refund,
        *[{"tx_type": "payment"}] * 5_000,
    ]
    sale = {"transaction_ts": at("2025-03-01"), "receipt_lines": [{"product_id": ""}]}
    data_dir = feeds(
        payment_tx=payments,
        pos_receipts=[{**sale, "tenders": [None, {}], "return_lines": [{}]}, {}],
    )
    reports = []

    # The second scan reads only the payment dates, for the date dimension.
    assert (
        rows_read(spark, lambda: reports.append(cross_layer_tests(spark, data_dir)))
        // len(payments)
        == 2
    )
    assert_matches_sql(reports[0], CROSS_LAYER_TESTS, data_dir)
