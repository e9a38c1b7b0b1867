"""Evaluate the ML jobs on holdout periods and check that holdout data does not leak into them."""

from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import assert_matches_sql, at, collect_rows, run_sql
from tillhouse.functions.sql import parse_time
from tillhouse.operators.frames import literal_rows
from tillhouse.plans.learning import sql
from tillhouse.plans.learning.features import customer_feature_table
from tillhouse.plans.learning.forecast import (
    compute_forecast_errors,
    forecast_receipts,
    store_demand_forecast,
)
from tillhouse.plans.learning.predictions import (
    predict_customer_value,
    predict_repeat_purchase,
)
from tillhouse.plans.learning.segments import customer_segments
from tillhouse.session import scoped_settings
from tillhouse.sources.feeds import get_feed_path
from tillhouse.sources.lake import Layer

LINE = {
    "order_item_id": "l1",
    "order_id": "o1",
    "customer_id": "c1",
    "created_at": "2025-01-30T10:00:00",
    "currency": "EUR",
    "quantity": "1",
    "price": "10",
    "total_price": "10",
}


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_four_weeks_of_history_are_enough_to_rank_customers(spark, data_root, tmp_path):
    query = f"SELECT * FROM shop_order_lines WHERE {parse_time('created_at')} >= '2025-05-03 00:00:00+00'"
    pq.write_table(
        run_sql(query, str(data_root / "sf0.1")),
        get_feed_path(str(tmp_path), "shop_order_lines"),
    )
    scored = predict_repeat_purchase(spark, str(tmp_path)).toPandas()
    labels = scored["bought_again"]
    assert (
        area_under_roc(scored["probability"], labels)
        >= area_under_roc(-scored["recency_days"], labels) - 0.05
    )
    assert scored["probability"].mean() == pytest.approx(labels.mean(), abs=0.12)


def test_late_correction_does_not_change_earlier_features(spark, feeds):
    lines = [
        {**LINE, "interval_start": at("2025-01-31T23:00")},
        {**LINE, "interval_start": at("2025-03-01"), "total_price": "7"},
    ]
    cutoffs = [date(2025, month, 1) for month in (1, 2, 3, 4)]
    features_df = customer_feature_table(
        spark, feeds(shop_order_lines=lines), cutoffs=cutoffs
    )
    assert collect_rows(features_df, "recency_days", "orders_30d", "spend_eur") == [
        (2, 1, 10),
        (30, 1, 10),
        (61, 0, 7),
    ]


def test_repeat_purchase_auc_is_near_or_above_recency_baseline(spark, data_dir, lake):
    predictions_df = predict_repeat_purchase(spark, data_dir, lake_dir=lake.root)
    assert_matches_sql(
        predictions_df.drop("probability"), sql.OBSERVED_REPEAT_PURCHASES, data_dir
    )
    scored = predictions_df.toPandas()
    auc = area_under_roc(scored.probability, scored.bought_again)
    assert auc >= area_under_roc(-scored.recency_days, scored.bought_again) - 0.05
    assert scored.probability.between(0, 1).all()
    assert scored.probability.mean() == pytest.approx(
        scored.bought_again.mean(), abs=0.12
    )
    metrics = lake.table(Layer.ANALYTICS, "repeat_purchase_quality").read_all().first()
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.01)
    assert lake.table(Layer.ANALYTICS, "repeat_purchase_model").read_all().count() == 4


def test_predicted_spend_ranks_better_than_past_spend_and_approximates_total(
    spark, data_dir, lake
):
    predictions_df = predict_customer_value(spark, data_dir, lake_dir=lake.root)
    assert_matches_sql(
        predictions_df.drop("predicted_spend"), sql.OBSERVED_SPEND, data_dir
    )
    spend = predictions_df.drop("customer_id").toPandas().astype(float)
    rank_correlation = spend.rank().corr()["actual_spend"]
    assert rank_correlation["predicted_spend"] > rank_correlation["past_spend"]
    assert spend.predicted_spend.sum() == pytest.approx(
        spend.actual_spend.sum(), rel=0.35
    )
    assert spend.predicted_spend.min() >= 0
    assert lake.table(Layer.ANALYTICS, "customer_value_quality").read_all().first()[
        "customers"
    ] == len(spend)


@pytest.mark.parametrize(
    ("job", "learned"),
    [
        (predict_repeat_purchase, "probability"),
        (predict_customer_value, "predicted_spend"),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, data_dir, tmp_path, job, learned
):
    is_holdout = f"{parse_time('created_at')} >= TIMESTAMPTZ '2025-06-01 00:00:00+00'"
    query = f"SELECT * REPLACE (if({is_holdout}, 'somebody else', customer_id) AS customer_id) FROM shop_order_lines"
    pq.write_table(
        run_sql(query, data_dir), get_feed_path(str(tmp_path), "shop_order_lines")
    )
    before, after = (
        collect_rows(job(spark, path), "customer_id", learned)
        for path in (data_dir, str(tmp_path))
    )
    assert before == after


def test_segments_have_low_within_cluster_variance_and_do_not_depend_on_partitioning(
    spark, data_dir, lake
):
    segments_df = customer_segments(spark, data_dir, lake_dir=lake.root)
    assert_matches_sql(
        segments_df.drop("segment"), sql.OBSERVED_SEGMENT_MEASURES, data_dir
    )
    customers = segments_df.toPandas()
    log_features = np.log1p(
        customers[["recency_days", "order_count", "spend_eur"]]
        .astype(float)
        .clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    residuals = scaled_features - scaled_features.groupby(customers.segment).transform(
        "mean"
    )
    assert (residuals**2).to_numpy().sum() <= 0.4 * (
        scaled_features**2
    ).to_numpy().sum()
    sizes = collect_rows(
        lake.table(Layer.ANALYTICS, "customer_segment_centres").read_all(),
        "segment",
        "customers",
    )
    assert sizes == [
        (segment, (customers.segment == segment).sum()) for segment in range(5)
    ]
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert collect_rows(customer_segments(spark, data_dir)) == collect_rows(
            segments_df
        )


@pytest.mark.parametrize(
    "job", [predict_repeat_purchase, predict_customer_value, customer_segments]
)
def test_single_customer_input_produces_prediction(spark, feeds, job):
    ((*_, prediction),) = collect_rows(
        job(spark, feeds(shop_order_lines=[{**LINE, "total_price": "-10"}]))
    )
    assert 0 <= prediction < 1


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    spark, data_dir, tmp_path, lake
):
    forecast_df = store_demand_forecast(spark, data_dir, lake_dir=lake.root)
    assert_matches_sql(
        forecast_df.drop("forecast_receipts"), sql.OBSERVED_STORE_DEMAND, data_dir
    )
    daily_demand = forecast_df.toPandas()
    predictions = (daily_demand.forecast_receipts, daily_demand.naive_receipts)
    rmses = [
        np.sqrt(((prediction - daily_demand.actual_receipts) ** 2).mean())
        for prediction in predictions
    ]
    assert rmses[0] < rmses[1]
    assert list(
        lake.table(Layer.REPORTS, "store_demand_forecast").read_all().first()
    ) == pytest.approx(rmses)

    query = "SELECT * REPLACE (if(business_date >= DATE '2025-06-17', 'new', store_id) AS store_id) FROM pos_receipts"
    pq.write_table(
        run_sql(query, data_dir), get_feed_path(str(tmp_path), "pos_receipts")
    )
    rerun_df = store_demand_forecast(spark, str(tmp_path))
    assert collect_rows(rerun_df.drop("actual_receipts")) == collect_rows(
        forecast_df.drop("actual_receipts")
    )


@pytest.mark.parametrize("busiest", [3, 3000])
def test_forecast_tracks_seasonal_level_shift_and_ignores_outlier_spike(spark, busiest):
    rng, rows = np.random.default_rng(4), []
    for offset in range(140):
        day = date(2025, 1, 1) + timedelta(days=offset)
        demand = (
            busiest * (1.25 if offset > 95 else 1) * (1.6 if day.weekday() == 5 else 1)
        )
        demand *= 60 if offset == 100 else 1
        rows += [
            (f"store {rank}", day, int(rng.poisson(demand / rank)))
            for rank in range(1, 9)
        ]
    daily_counts_df = literal_rows(
        spark, "store_id string, day date, receipts bigint", rows
    )
    errors = compute_forecast_errors(
        forecast_receipts(daily_counts_df, date(2025, 5, 7), days=14)
    ).first()
    assert errors["forecast_rmse"] < errors["naive_rmse"]
