"""Segment web shop customers by recency, frequency and monetary value (RFM)."""

import math
from datetime import date

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillhouse.plans.learning.features import (
    expand_purchases_by_cutoff,
    aggregate_daily_purchases,
    compute_purchase_features,
)
from tillhouse.plans.learning.linear_model import LEARNED_DECIMALS
from tillhouse.plans.period import CLOSING_DAY
from tillhouse.plans.staging.order_lines import build_shop_lines
from tillhouse.session import checkpoint
from tillhouse.sources.lake import Lake, Layer

_MEASURES = ("recency_days", "order_count", "spend_eur")
_SCALED_FEATURES = tuple(f"scaled_{name}" for name in _MEASURES)
_CUSTOMERS_PER_TASK = 250_000
_MAX_STARTS = 4
# Accept a fit when the within-cluster sum of squares is at most this fraction of the total sum of squares.
_GOOD_FIT_COST_RATIO = 0.3


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    as_of: date = CLOSING_DAY,
    segments: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Cluster customers with k-means, number segments by ascending spend, and write their centroids and sizes."""
    purchases = expand_purchases_by_cutoff(
        aggregate_daily_purchases(build_shop_lines(spark, data_dir)), [as_of]
    )
    features = _with_scaled_features(
        checkpoint(
            compute_purchase_features(purchases).select("customer_id", *_MEASURES)
        )
    )
    assignments = features.withColumn(
        "segment", _nearest_centroid(_fit_centroids(features, segments, seed))
    )
    centroids = assignments.groupBy("segment").agg(
        count("*").alias("customers"),
        *(
            avg(name).cast("double").alias(name)
            for name in _SCALED_FEATURES + _MEASURES
        ),
    )
    Lake(spark, lake_dir).table(
        Layer.ANALYTICS, "customer_segment_centres"
    ).replace_all(centroids)
    return assignments.drop(*_SCALED_FEATURES)


def _with_scaled_features(customers: DataFrame) -> DataFrame:
    """Add log-transformed measures, standardized to zero mean and unit variance. Constant measures become 0."""
    log_cols = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in _MEASURES
    ]
    moments = customers.agg(
        *(
            array(
                F.round(avg(log_col), LEARNED_DECIMALS),
                F.round(stddev_pop(log_col), LEARNED_DECIMALS),
            )
            for log_col in log_cols
        )
    ).first()
    for feature, log_col, (mean, stddev) in zip(
        _SCALED_FEATURES, log_cols, moments, strict=True
    ):
        customers = customers.withColumn(
            feature, (log_col - mean) / stddev if stddev else lit(0.0)
        )
    return customers


def _fit_centroids(features: DataFrame, segments: int, seed: int) -> list[list[float]]:
    """Return centroids sorted by ascending spend. With at most ``segments`` distinct points, each is a centroid."""
    centroids = [
        list(point)
        for point in features.select(*_SCALED_FEATURES).distinct().take(segments + 1)
    ] or [[0.0] * len(_SCALED_FEATURES)]
    if len(centroids) > segments:
        model = _fit_best_kmeans(features, segments, seed)
        centroids = [
            centroid.round(LEARNED_DECIMALS).tolist()
            for centroid in model.clusterCenters()
        ]
    return sorted(centroids, key=lambda centroid: centroid[::-1])


def _fit_best_kmeans(features: DataFrame, segments: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with new seeds after a poor initialization, and return the lowest-cost model."""
    customer_count, total_sum_of_squares = features.agg(
        count("*"), F.sum(sum(col(feature) ** 2 for feature in _SCALED_FEATURES))
    ).first()
    # Initial centroids are sampled per partition, so partitioning must depend only on the data to be reproducible.
    repartitioned = features.repartition(
        math.ceil(customer_count / _CUSTOMERS_PER_TASK), "customer_id"
    )
    vectors = repartitioned.sortWithinPartitions("customer_id").select(
        array_to_vector(array(*_SCALED_FEATURES)).alias("features")
    )
    models = []
    for attempt in range(_MAX_STARTS):
        models.append(KMeans(k=segments, seed=seed + attempt, tol=0.01).fit(vectors))
        if (
            models[-1].summary.trainingCost
            <= _GOOD_FIT_COST_RATIO * total_sum_of_squares
        ):
            break
    return min(
        models,
        key=lambda model: round(
            model.summary.trainingCost / total_sum_of_squares, LEARNED_DECIMALS
        ),
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (col(feature) - coordinate) ** 2
            for feature, coordinate in zip(_SCALED_FEATURES, centroid, strict=True)
        )

    candidates = [
        struct(
            squared_distance(centroid).alias("distance"),
            lit(segment_id).alias("segment"),
        )
        for segment_id, centroid in enumerate(centroids)
    ]
    return array_min(array(*candidates))["segment"]
