"""Check that samples and sketches stay within their stated error bounds."""

import json
from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import pytest

from tests.support import collect_rows, run_sql, write_feeds
from tillhouse.functions import sql
from tillhouse.plans.analytics.activity import (
    approx_distinct_orders,
    estimate_distinct_counts_by_period,
    summarize_days,
)
from tillhouse.plans.analytics.stores import approx_receipt_quantiles
from tillhouse.plans.quality.profile import approx_column_profile, profile_text_columns
from tillhouse.plans.staging.customers import sample_customers
from tillhouse.sources.seeds import DEFAULT_ADDRESS


def test_sample_is_uniform_and_independent_of_input_order(spark, tmp_path):
    customers = [
        {"row_id": i**3, "customer_id": "same", "address_json": " "} for i in range(30)
    ]
    write_feeds(tmp_path / "split", {"master_customers": customers[:10:-1]})
    multi_file_dir = write_feeds(
        tmp_path / "split", {"master_customers": customers[:11]}
    )
    single_file_dir = write_feeds(tmp_path / "whole", {"master_customers": customers})

    sample = collect_rows(
        sample_customers(spark, single_file_dir), "draw_no", "row_id", "address_json"
    )
    draw_numbers, sampled_ids, addresses = zip(*sample, strict=True)
    assert draw_numbers == tuple(range(1, 201))
    assert 70 <= sum(row_id < 15**3 for row_id in sampled_ids) <= 130
    assert max(Counter(sampled_ids).values()) <= 25
    assert json.loads(addresses[0]) == DEFAULT_ADDRESS
    assert (
        collect_rows(
            sample_customers(spark, multi_file_dir), "draw_no", "row_id", "address_json"
        )
        == sample
    )
    assert (
        collect_rows(
            sample_customers(spark, single_file_dir, seed=1),
            "draw_no",
            "row_id",
            "address_json",
        )
        != sample
    )


def test_distinct_counts_are_exact_at_low_cardinality(spark, rough_dir):
    exact_query = f"""
    SELECT ['day', 'month', NULL, 'all'][1 + grouping(m, d)], coalesce(d, m), count(*),
        count(DISTINCT {sql.null_if_blank("order_id")}), count(DISTINCT {sql.null_if_blank("customer_id")})
    FROM (SELECT *, {sql.utc_day("interval_start")} AS d, {sql.truncate_to_month("d")} AS m FROM shop_order_lines)
    GROUP BY ROLLUP (m, d)"""
    expected = {
        tuple(row.values()) for row in run_sql(exact_query, rough_dir).to_pylist()
    }
    assert set(collect_rows(approx_distinct_orders(spark, rough_dir))) == expected


def test_high_cardinality_estimates_are_unaffected_by_duplicate_rows(spark):
    lines_df = spark.range(150_000).selectExpr(
        "timestamp_seconds(id) AS interval_start",
        "string(id) AS order_id",
        "string(id % 50000) AS customer_id",
    )
    estimates = collect_rows(
        estimate_distinct_counts_by_period(summarize_days(lines_df)).drop("row_count")
    )
    assert estimates[0] == (
        "all",
        None,
        pytest.approx(150_000, rel=0.05),
        pytest.approx(50_000, rel=0.05),
    )
    assert (
        collect_rows(
            estimate_distinct_counts_by_period(
                summarize_days(lines_df.union(lines_df).repartition(3))
            ).drop("row_count")
        )
        == estimates
    )


def test_quantiles_are_observed_totals_within_rank_tolerance(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    query = f"SELECT store_id, total_amount FROM {sql.latest('pos_receipts')} WHERE total_amount IS NOT NULL"
    receipts = run_sql(query, data_dir).to_pylist()
    actual = collect_rows(approx_receipt_quantiles(spark, data_dir))
    assert len(actual) == len({receipt["store_id"] for receipt in receipts}) + 1
    for grain, store_id, count, *estimates in actual:
        group = [
            receipt
            for receipt in receipts
            if grain == "all" or receipt["store_id"] == store_id
        ]
        totals = sorted(receipt["total_amount"] for receipt in group)
        assert count == len(totals)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(totals, estimate) + 1
            max_rank = bisect_right(totals, estimate)
            tolerance = 0.01 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_quantiles_preserve_decimal_precision(spark, feeds):
    amount = Decimal("123456789.123456789")
    data_dir = feeds(pos_receipts=[{"total_amount": amount}])
    assert (
        collect_rows(approx_receipt_quantiles(spark, data_dir), "p50")
        == [(amount,)] * 2
    )


def assert_profile_is_close(profile, values_by_column):
    assert [name for name, *_ in profile] == sorted(values_by_column)
    for (
        name,
        row_count,
        null_count,
        blank_count,
        distinct_count,
        top_value,
        top_count,
    ) in profile:
        counts = Counter(values_by_column[name])
        assert (row_count, null_count) == (counts.total(), counts.pop(None, 0))
        assert blank_count == sum(
            count for value, count in counts.items() if not value.strip()
        )
        assert distinct_count == pytest.approx(len(counts), rel=0.05, abs=2)
        assert top_value in counts if counts else (top_value, top_count) == (None, 0)
        assert counts[top_value] >= max(counts.values(), default=0) - 0.01 * row_count
        assert top_count == pytest.approx(counts[top_value], abs=0.01 * row_count)


def test_shop_order_lines_profile_is_within_tolerance(spark, rough_dir):
    query = "SELECT * EXCLUDE (row_id, interval_start, file_name, file_modified_at) FROM shop_order_lines"
    assert_profile_is_close(
        collect_rows(approx_column_profile(spark, rough_dir)),
        run_sql(query, rough_dir).to_pydict(),
    )


def test_profile_handles_unique_sparse_and_all_null_columns(spark):
    df = spark.range(30_000).selectExpr(
        "string(id) AS id", "if(id < 9, '', NULL) AS sparse", "string(NULL) AS empty"
    )
    assert_profile_is_close(
        collect_rows(profile_text_columns(df, df.columns)), df.toArrow().to_pydict()
    )
