"""Predict each web shop customer's repeat purchase probability and spend over the next 30 days.

Both models use rates rather than cumulative totals. Totals grow over time, so a model trained on earlier cutoffs would
overestimate customer activity. Training uses all past periods, with lower sample weights for older ones.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, greatest, lit, log, log1p, sqrt

from tillhouse.operators.frames import literal_rows, union_all
from tillhouse.plans.learning.features import HORIZON_DAYS, build_model_datasets
from tillhouse.plans.learning.linear_model import LinearModel
from tillhouse.plans.period import LAST_MONTH
from tillhouse.plans.staging.order_lines import build_shop_lines
from tillhouse.sources.lake import Lake, Layer

# Priors, encoded as pseudo-observations with the weight of one or two customers: recent, frequent buyers reorder more
# often than lapsed ones, and spend stays at its baseline. They allow the same models to be fitted to any history.
_PRIOR_SCHEMA = """recency_days int, tenure_days int, order_count bigint, spend_eur int, bought_again boolean,
    next_spend int, relevance double"""
_PRIOR_REPEAT_PURCHASES = [
    (5, 30, 3, 0, True, 0, 0.7),
    (5, 30, 3, 0, False, 0, 0.3),
    (30, 30, 1, 0, True, 0, 0.3),
    (30, 30, 1, 0, False, 0, 0.7),
]
_PRIOR_SPEND = [(5, 30, 3, 0, True, 1, 1.0)]
# Lower bound on the spend multiplier, so that predicted spend is always positive.
_MIN_FACTOR = 0.05


def predict_repeat_purchase(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    cutoff: date = LAST_MONTH,
) -> DataFrame:
    """Return each customer's predicted repeat purchase probability after ``cutoff`` and the actual outcome.

    The model is trained on data before the cutoff and evaluated on the period after it. Its weights and evaluation
    metrics are written to the analytics layer.
    """
    training, scoring, training_days = build_model_datasets(
        build_shop_lines(spark, data_dir), cutoff
    )
    model = fit_repeat_purchase(training)
    # Rescale to the horizon: when order rates vary across customers, the odds are proportional to the period length.
    probability = 1 / (
        1 + exp(-model.apply(_activity_terms())) * training_days / HORIZON_DAYS
    )
    predictions = scoring.select(
        "customer_id", "recency_days", "bought_again", probability.alias("probability")
    )

    labelled = predictions.withColumn("label", col("bought_again").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled
    )
    metrics = labelled.agg(
        count("*").alias("customers"),
        lit(auc).alias("area_under_roc"),
        avg((col("probability") - col("label")) ** 2).alias("brier_score"),
        avg("probability").alias("predicted_share"),
        avg("label").alias("actual_share"),
    )
    _save_model(Lake(spark, lake_dir), "repeat_purchase", model, metrics)
    return predictions


def predict_customer_value(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    cutoff: date = LAST_MONTH,
) -> DataFrame:
    """Return each customer's predicted and actual spend in euros after ``cutoff``.

    The model is trained on data before the cutoff and evaluated on the period after it. Its weights and evaluation
    metrics are written to the analytics layer.
    """
    training, scoring, training_days = build_model_datasets(
        build_shop_lines(spark, data_dir), cutoff
    )
    model = fit_customer_value(
        training.withColumn(
            "next_spend", col("next_spend") * (HORIZON_DAYS / training_days)
        )
    )
    predictions = scoring.select(
        "customer_id",
        col("spend_eur").alias("past_spend"),
        col("next_spend").alias("actual_spend"),
        (
            _baseline_spend() * greatest(model.apply(_value_terms()), lit(_MIN_FACTOR))
        ).alias("predicted_spend"),
    )
    error = col("predicted_spend") - col("actual_spend")
    metrics = predictions.agg(
        count("*").alias("customers"),
        avg(F.abs(error)).alias("mean_absolute_error"),
        sqrt(avg(error**2)).alias("root_mean_squared_error"),
        F.sum("predicted_spend").alias("predicted_total"),
        F.sum("actual_spend").alias("actual_total"),
    )
    _save_model(Lake(spark, lake_dir), "customer_value", model, metrics)
    return predictions


def fit_repeat_purchase(training: DataFrame) -> LinearModel:
    """Fit a logistic regression that predicts repeat purchases from order recency and frequency."""
    estimator = LogisticRegression(weightCol="weight", regParam=0.01, maxIter=30)
    label = col("bought_again").cast("double")
    examples = _with_prior(training, _PRIOR_REPEAT_PURCHASES)
    return LinearModel.fit(
        estimator, examples, _activity_terms(), label=label, weight=col("relevance")
    )


def fit_customer_value(training: DataFrame) -> LinearModel:
    """Fit a linear regression that predicts the ratio of next-period spend to baseline spend.

    Examples are weighted by baseline spend, so predictions sum to the training total. Terms are bounded between 0 and
    1 so that a single very large reseller cannot skew the model.
    """
    estimator = LinearRegression(
        weightCol="weight", solver="normal", regParam=0.001, standardization=False
    )
    label = _clip_at_zero("next_spend") / _baseline_spend()
    weight = col("relevance") * _baseline_spend()
    return LinearModel.fit(
        estimator,
        _with_prior(training, _PRIOR_SPEND),
        _value_terms(),
        label=label,
        weight=weight,
    )


def _with_prior(training: DataFrame, prior_rows: list[tuple]) -> DataFrame:
    prior = literal_rows(training.sparkSession, _PRIOR_SCHEMA, prior_rows)
    return union_all(
        [training.withColumn("relevance", col("periods_ago") ** -2), prior]
    )


def _per_period(amount: Column) -> Column:
    """Convert an amount to a rate per 30 days of tenure, adding one period to avoid inflating new customers' rates."""
    return amount * HORIZON_DAYS / (col("tenure_days") + HORIZON_DAYS)


def _clip_at_zero(column_name: str) -> Column:
    return greatest(col(column_name).cast("double"), lit(0.0))


def _baseline_spend() -> Column:
    return 1 + _per_period(_clip_at_zero("spend_eur"))


def _activity_terms() -> dict[str, Column]:
    order_rate = _per_period(col("order_count"))
    return {
        "log_recency": log1p("recency_days"),
        "log_order_rate": log(order_rate),
        "log_orders_missed": log1p(order_rate * col("recency_days") / HORIZON_DAYS),
    }


def _value_terms() -> dict[str, Column]:
    return {
        "freshness": exp(-col("recency_days") / HORIZON_DAYS),
        "inverse_orders": 1 / col("order_count"),
    }


def _save_model(lake: Lake, name: str, model: LinearModel, metrics: DataFrame) -> None:
    lake.table(Layer.ANALYTICS, f"{name}_model").replace_all(model.as_rows(lake.spark))
    lake.table(Layer.ANALYTICS, f"{name}_quality").replace_all(metrics)
