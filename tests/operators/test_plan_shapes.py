"""Check the physical plan properties that the jobs rely on at scale."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import executed_plan
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.analytics.stores import local_trading_hours
from tillhouse.plans.finance.currency import payments_in_euro
from tillhouse.plans.staging.order_lines import build_market_lines
from tillhouse.session import scoped_settings


@pytest.mark.parametrize("nulls_match", [False, True])
def test_skew_join_applies_between_aggregations_on_the_join_key(spark, nulls_match):
    df = spark.range(0, 90_000, 1, 12).selectExpr(
        "if(id < 30000, 0, id) AS key", "sha2(string(id), 256) AS payload"
    )
    for name in ("first", "second"):
        lookup_df = (
            spark.range(90_000)
            .groupBy((col("id") % 80_000).alias("key"))
            .agg(F.max("id").alias("value"))
        )
        df = lookup_join(
            df, lookup_df, ["key"], nulls_match=nulls_match
        ).withColumnRenamed("value", name)
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with scoped_settings(spark, skew_join_settings):
        aggregated_df = df.groupBy("key").agg(
            F.max("payload"), F.sum("first"), F.sum("second")
        )
        assert executed_plan(aggregated_df).count("SortMergeJoin(skew=true)") == 2


def test_versions_are_partially_deduplicated_before_shuffle_and_columns_are_pruned(
    spark, tiny_dir
):
    plan = executed_plan(local_trading_hours(spark, tiny_dir))
    assert "row_number(), 1, Partial" in plan
    assert "receipt_lines" not in plan


def test_fx_rates_use_broadcast_hash_join(spark, tiny_dir):
    plan = executed_plan(payments_in_euro(spark, tiny_dir))
    assert "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan


def test_payloads_are_parsed_once_without_python_udfs(spark, tiny_dir):
    plan = executed_plan(build_market_lines(spark, tiny_dir))
    assert plan.count("MapType(StringType,StringType") == 1
    assert "Python" not in plan
