from dataclasses import replace
from datetime import date
from functools import partial

import pytest

from tests.support import (
    assert_matches_sql,
    at,
    bytes_shuffled,
    get_file_mtimes,
    collect_rows,
    rows_read,
    make_shop_lines,
    stopped_before_commit,
    collect_values,
)
from tillhouse.errors import CheckFailedError
from tillhouse.plans import warehouse
from tillhouse.plans.analytics.customers import know_your_customer
from tillhouse.plans.semantic.facts import read_or_build_orders, fact_orders
from tillhouse.plans.sql import BUILD_WAREHOUSE, MODEL_STATEMENTS
from tillhouse.plans.warehouse import build_warehouse, select_models
from tillhouse.sources.lake import Layer


def marts_read_stored_fact(lake, data_dir: str) -> bool:
    return {
        "/fact_orders/" in path
        for path in read_or_build_orders(lake, data_dir).inputFiles()
    } == {True}


def test_interrupted_build_resumes_and_matches_reference_sql(spark, tiny_dir, lake):
    with stopped_before_commit("l3_semantic/fact_orders"):
        build_warehouse(spark, tiny_dir, lake_dir=lake.root)
    assert lake.table(Layer.SEMANTIC, "dim_buyer").exists()
    assert not lake.table(Layer.ANALYTICS, "know_your_base").exists()
    mtimes_before = get_file_mtimes(f"{lake.root}/{Layer.HARMONIZED}")

    assert_matches_sql(
        build_warehouse(spark, tiny_dir, lake_dir=lake.root), BUILD_WAREHOUSE, tiny_dir
    )
    assert get_file_mtimes(f"{lake.root}/{Layer.HARMONIZED}") == mtimes_before
    lake.register_views()
    assert "dim_buyer" in collect_values(
        spark.table("reports_cross_layer_orphans"), "parent_model"
    )
    for (layer, name), statement in MODEL_STATEMENTS.items():
        assert_matches_sql(
            spark.table(f"{layer}_{name}").drop("month"), statement, tiny_dir
        )


def test_new_input_triggers_rebuild_and_failed_key_check_preserves_table(
    spark, feeds, lake, monkeypatch
):
    def build_and_count_buyers(customer_id, revision):
        data_dir = feeds(master_customers=[{"customer_id": customer_id}])
        report_df = build_warehouse(
            spark, data_dir, lake_dir=lake.root, select=["dim_buyer"], revision=revision
        )
        return collect_values(report_df, "row_count")

    assert build_and_count_buyers("a", revision=0) == [1]
    assert build_and_count_buyers("b", revision=0) == [2]
    assert build_and_count_buyers("c", revision=1) == [3]

    monkeypatch.setattr(
        warehouse,
        "MODELS",
        [replace(model, key=("is_b2b",)) for model in warehouse.MODELS],
    )
    with pytest.raises(ExceptionGroup) as exc_info:
        build_and_count_buyers("d", revision=2)
    assert exc_info.group_contains(CheckFailedError)
    assert lake.table(Layer.SEMANTIC, "dim_buyer").read_all().count() == 3


def test_partial_builds_converge_in_any_order_and_preserve_unaffected_partitions(
    spark, feeds, lake
):
    def build_and_get_versions(data_dir, *selectors):
        build_warehouse(spark, data_dir, lake_dir=lake.root, select=selectors)
        return lake.table(Layer.SEMANTIC, "fact_orders").partition_versions()

    def land_receipt(day):
        return feeds(
            pos_receipts=[
                {"transaction_ts": at(day), "receipt_lines": [{"quantity": 1}]}
            ]
        )

    old_versions = build_and_get_versions(
        land_receipt("2025-01-05"), "conformed_order_lines", "fact_orders"
    )
    data_dir = land_receipt("2025-02-05")
    assert build_and_get_versions(data_dir, "fact_orders") == old_versions
    assert not marts_read_stored_fact(lake, data_dir)
    new_versions = build_and_get_versions(
        data_dir, "conformed_order_lines", "fact_orders"
    )
    assert (
        set(new_versions) == {date(2025, 1, 1), date(2025, 2, 1)}
        and old_versions.items() < new_versions.items()
    )
    assert marts_read_stored_fact(lake, data_dir)


def test_marts_read_materialized_fact_table_until_feed_changes(spark, feeds, lake):
    receipt = {"transaction_ts": at("2025-01-05"), "receipt_lines": [{"quantity": 1}]}
    data_dir = feeds(pos_receipts=[receipt])
    fact_orders(spark, data_dir, lake_dir=lake.root)
    assert marts_read_stored_fact(lake, data_dir)
    assert read_or_build_orders(lake, feeds(pos_receipts=[receipt])).count() == 2


def test_model_overwritten_by_another_job_is_rebuilt(spark, tiny_dir, lake):
    def build_and_count_buyers():
        report_df = build_warehouse(
            spark, tiny_dir, lake_dir=lake.root, select=["know_your_customer"]
        )
        return collect_values(report_df, "row_count")

    fact_orders(spark, tiny_dir, lake_dir=lake.root)
    expected = build_and_count_buyers()
    assert know_your_customer(
        spark, tiny_dir, lake_dir=lake.root, as_of=date(2000, 1, 1)
    ).isEmpty()
    assert build_and_count_buyers() == expected != [0]


def test_staging_shuffles_only_keys_for_lines_without_duplicates(spark, feeds, lake):
    lines = make_shop_lines(20_000)
    data_dir = feeds(
        shop_order_lines=[
            *lines,
            {**lines[0], "quantity": "2"},
            {**lines[1], "quantity": "unusable"},
        ]
    )
    build = partial(build_warehouse, spark, data_dir, lake_dir=lake.root)
    total_id_bytes = sum(
        len(line["order_item_id"] + line["product_id"]) for line in lines
    )
    assert (
        0
        < bytes_shuffled(spark, partial(build, select=["stage_shop_lines"]))
        < total_id_bytes
    )

    model = (Layer.HARMONIZED, "conformed_order_lines")
    build(select=["stage_shop_lines", "conformed_order_lines"])
    assert_matches_sql(lake.table(*model).read_all(), MODEL_STATEMENTS[model], data_dir)


def test_row_count_from_validation_is_reused_without_rescanning_model(
    spark, feeds, lake
):
    line_count, row_counts = 5_000, []
    data_dir = feeds(
        pos_receipts=[
            {
                "transaction_ts": at("2025-01-05"),
                "receipt_lines": [{"quantity": 1}] * line_count,
            }
        ]
    )

    def build():
        report_df = build_warehouse(
            spark,
            data_dir,
            lake_dir=lake.root,
            select=["conformed_order_lines", "dim_product"],
        )
        row_counts.extend(collect_rows(report_df, "model_name", "row_count"))

    assert rows_read(spark, build) // line_count == 1
    assert row_counts == [("conformed_order_lines", line_count), ("dim_product", 0)]


def test_null_and_duplicate_lines_are_counted_and_null_keys_are_rejected(
    spark, feeds, lake, monkeypatch
):
    def build_and_count_lines(receipts, *extra_models):
        data_dir = feeds(pos_receipts=receipts)
        report_df = build_warehouse(
            spark,
            data_dir,
            lake_dir=lake.root,
            select=["conformed_order_lines", *extra_models],
        )
        return dict(collect_rows(report_df, "model_name", "row_count"))[
            "conformed_order_lines"
        ]

    # Synthetic edge case: a receipt with no date and with null, empty and duplicate lines.
    undated_receipt = {
        "receipt_id": "r",
        "receipt_lines": [None, {}, {"product_id": ""}, {"product_id": ""}],
    }
    dated_receipt = {
        "transaction_ts": at("2025-01-05"),
        "receipt_lines": [{"product_id": "p"}],
    }
    assert build_and_count_lines([]) == 0
    assert build_and_count_lines([undated_receipt, undated_receipt], "dim_product") == 4

    with monkeypatch.context() as patch, pytest.raises(ExceptionGroup) as exc_info:
        rekeyed_models = [
            replace(model, key=("order_key", "product_id"))
            for model in warehouse.MODELS
        ]
        patch.setattr(warehouse, "MODELS", rekeyed_models)
        build_and_count_lines([dated_receipt])
    assert exc_info.group_contains(CheckFailedError, match="has 2 null")
    assert build_and_count_lines([dated_receipt]) == 6
    assert build_and_count_lines([dated_receipt]) == 7


def test_models_are_selected_by_name_layer_and_downstream_selector():
    def get_selected_names(*selectors):
        return [model.name for model in select_models(selectors)]

    marts = ["know_your_customer", "know_your_base", "know_your_sales_channel"]
    assert len(get_selected_names()) == 11
    assert get_selected_names("l4_analytics", "dim_date") == ["dim_date", *marts]
    assert get_selected_names("conformed_order_lines+") == [
        "conformed_order_lines",
        "fact_orders",
        *marts,
    ]
    with pytest.raises(ValueError, match="dim_nothing"):
        get_selected_names("dim_nothing")
