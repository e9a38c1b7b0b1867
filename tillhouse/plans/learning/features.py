"""Point-in-time features and outcome labels for web shop customers."""

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    desc,
    explode,
    isnull,
    lit,
    when,
)

from tillhouse.functions.dates import utc_day
from tillhouse.functions.money import total
from tillhouse.operators.dedup import last_per_key
from tillhouse.plans.finance.currency import EURO
from tillhouse.plans.staging.order_lines import (
    REQUIRED_COLUMNS,
    parse_detail_columns,
    parse_essentials,
)
from tillhouse.session import checkpoint
from tillhouse.sources.feeds import read_feed
from tillhouse.sources.lake import Lake, Layer
from tillhouse.sources.table import Layout

MONTHLY_CUTOFFS = tuple(date(2025, month, 1) for month in range(2, 8))
HORIZON_DAYS = 30
FEATURES = (
    "recency_days",
    "tenure_days",
    "order_count",
    "orders_30d",
    "orders_90d",
    "product_count",
    "spend_eur",
)

_FEATURE_KEY = ["cutoff_date", "customer_id"]


def customer_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    cutoffs: Sequence[date] = MONTHLY_CUTOFFS
) -> DataFrame:
    """Write point-in-time features per customer and cutoff, using only rows that landed before the cutoff.

    Late-arriving rows and corrections never change an earlier cutoff, which prevents data leakage in training. Only
    the partitions for the given cutoffs are overwritten.
    """
    versions = checkpoint(
        build_line_versions(read_feed(spark, data_dir, "shop_order_lines"), cutoffs)
    )
    # Pre-aggregate lines by order and by product before exploding them across cutoffs.
    purchases = versions.groupBy(
        "customer_id", "order_id", "day", "known_from", "replaced_from"
    )
    purchases = _explode_cutoffs(
        purchases.agg(F.sum("spend").alias("spend")), cutoffs
    ).filter(_is_valid_at_cutoff(col("cutoff_date")))
    valid_cutoffs = array(
        *(
            when(bool_or(_is_valid_at_cutoff(lit(cutoff))), cutoff)
            for cutoff in set(cutoffs)
        )
    )
    product_counts = (
        versions.groupBy("customer_id", "product_id")
        .agg(explode(valid_cutoffs).alias("cutoff_date"))
        .groupBy(*_FEATURE_KEY)
        .agg(count("product_id").alias("product_count"))
    )
    features = (
        compute_purchase_features(purchases)
        .join(product_counts, _FEATURE_KEY)
        .select(*_FEATURE_KEY, *FEATURES)
    )
    table = Lake(spark, lake_dir).table(
        Layer.ANALYTICS, "customer_feature_table", Layout("cutoff_date")
    )
    table.replace_partitions(features, cutoffs)
    return table.read_partitions(cutoffs)


def build_line_versions(raw_lines: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Return the valid versions of each order line, with the cutoffs at which they take effect and are superseded.

    This lets the feed be parsed and deduplicated once rather than once per cutoff.
    """
    landing_date = utc_day("interval_start")
    next_cutoff = coalesce(
        *(when(landing_date < cutoff, cutoff) for cutoff in sorted(cutoffs))
    )
    parsed_lines = parse_essentials(raw_lines).withColumn("known_from", next_cutoff)
    valid_lines = parsed_lines.dropna(subset=[*REQUIRED_COLUMNS, "known_from"])
    latest_first_window = Window.partitionBy("order_item_id").orderBy(desc("row_id"))
    replaced_from = F.min("known_from").over(
        latest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        parse_detail_columns(
            last_per_key(valid_lines, ["order_item_id", "known_from"], ["row_id"])
        )
        .select(
            *_purchase_columns(),
            "product_id",
            "known_from",
            replaced_from.alias("replaced_from")
        )
        .dropna(subset=["customer_id"])
    )


def aggregate_daily_purchases(staged_lines: DataFrame) -> DataFrame:
    """Sum euro ``spend`` per customer, order and ``day``, dropping lines without a customer."""
    lines = staged_lines.select(*_purchase_columns()).dropna(subset=["customer_id"])
    return lines.groupBy("customer_id", "order_id", "day").agg(
        F.sum("spend").alias("spend")
    )


def expand_purchases_by_cutoff(
    purchases: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Explode each purchase into one row per ``cutoff_date`` after the purchase date."""
    return _explode_cutoffs(purchases, cutoffs).filter(col("day") < col("cutoff_date"))


def compute_purchase_features(purchases: DataFrame) -> DataFrame:
    """Compute recency, tenure, order counts and spend per cutoff and customer."""
    age_days = date_diff("cutoff_date", "day")
    orders = purchases.groupBy(*_FEATURE_KEY, "order_id").agg(
        F.min(age_days).alias("newest"),
        F.max(age_days).alias("oldest"),
        F.sum("spend").alias("spend"),
    )
    return orders.groupBy(*_FEATURE_KEY).agg(
        F.min("newest").alias("recency_days"),
        F.max("oldest").alias("tenure_days"),
        count("*").alias("order_count"),
        count_if(col("newest") <= 30).alias("orders_30d"),
        count_if(col("newest") <= 90).alias("orders_90d"),
        total("spend").alias("spend_eur"),
    )


class ModelDatasets(NamedTuple):
    """Training and scoring features with the labels ``bought_again`` and ``next_spend``.

    ``training`` holds earlier cutoffs, with a label window of ``training_days``. ``scoring`` holds the prediction
    cutoff, with a 30-day label window.
    """

    training: DataFrame
    scoring: DataFrame
    training_days: int


def build_model_datasets(staged_lines: DataFrame, cutoff: date) -> ModelDatasets:
    """Build the training and scoring datasets for ``cutoff``.

    Training examples are taken at the end of each earlier period with purchases and tagged with ``periods_ago``. The
    period length is 30 days, or half the number of distinct purchase dates if there are fewer than 60.
    """
    purchases = checkpoint(aggregate_daily_purchases(staged_lines))
    distinct_ages = (
        purchases.filter(col("day") < cutoff)
        .select(date_diff(lit(cutoff), "day"))
        .distinct()
    )
    purchase_ages = [age for (age,) in distinct_ages.collect()]
    period_days = min(max(len(purchase_ages) // 2, 1), HORIZON_DAYS)
    cutoffs = [
        cutoff - timedelta(days=offset)
        for offset in {
            0,
            *((age - 1) // period_days * period_days for age in purchase_ages),
        }
    ]

    horizon = when(col("cutoff_date") == cutoff, HORIZON_DAYS).otherwise(period_days)
    future_purchases = _explode_cutoffs(purchases, cutoffs).filter(
        date_diff("day", "cutoff_date").between(0, horizon - 1)
    )
    labels = future_purchases.groupBy(*_FEATURE_KEY).agg(
        lit(True).alias("bought_again"), total("spend").alias("next_spend")
    )
    examples = compute_purchase_features(
        expand_purchases_by_cutoff(purchases, cutoffs)
    ).join(labels, _FEATURE_KEY, "left")
    examples = examples.withColumn(
        "periods_ago", date_diff(lit(cutoff), "cutoff_date") / period_days
    )
    examples = checkpoint(examples.fillna({"bought_again": False, "next_spend": 0}))
    return ModelDatasets(
        examples.filter("periods_ago > 0"),
        examples.filter("periods_ago = 0"),
        period_days,
    )


def _purchase_columns() -> list[Column | str]:
    spend = when(col("currency") == EURO, col("total_price"))
    return [
        "customer_id",
        "order_id",
        utc_day("created_at").alias("day"),
        spend.alias("spend"),
    ]


def _explode_cutoffs(purchases: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    return purchases.withColumn("cutoff_date", explode(lit(sorted(set(cutoffs)))))


def _is_valid_at_cutoff(cutoff: Column) -> Column:
    """Check whether a line version was current at the cutoff and has a purchase date before it."""
    is_latest = (col("known_from") <= cutoff) & (
        isnull("replaced_from") | (col("replaced_from") > cutoff)
    )
    return is_latest & (col("day") < cutoff)
