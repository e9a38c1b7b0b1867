"""Approximate column profiling of a landed feed, in a single pass with bounded memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    least,
    lit,
)

from tillhouse.functions.text import trimmed
from tillhouse.operators.frames import literal_rows
from tillhouse.sources.feeds import read_feed

# 2^14 HLL registers give a standard error of 0.8%; 2,000 top-k counters keep the error below 0.2% of the row count.
_DISTINCT_SKETCH_BITS = 14
_FREQUENT_VALUE_COUNTERS = 2000


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the exported web shop order line columns: nulls, blanks, cardinality and most frequent value.

    Use it as the first check when an export changes, and to find skewed keys.
    """
    lines = read_feed(spark, data_dir, "shop_order_lines")
    return profile_text_columns(lines, lines.columns[lines.columns.index("order_id") :])


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one profile row per column. Row, null and blank counts are exact; other metrics use mergeable sketches."""
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    # The HLL sketch ignores empty strings, and the most frequent value may be null; both cases are handled below.
    hll_estimate = hll_sketch_estimate(hll_sketch_agg("value", _DISTINCT_SKETCH_BITS))
    top_values = expr(f"approx_top_k(value, 2, {_FREQUENT_VALUE_COUNTERS})")
    column_stats = unpivoted.groupBy("column_name").agg(
        count("*").alias("row_count"),
        count_if(isnull("value")).alias("null_count"),
        count_if(trimmed("value") == "").alias("blank_count"),
        (hll_estimate + least(count_if(col("value") == ""), lit(1))).alias(
            "distinct_estimate"
        ),
        get(F.filter(top_values, lambda entry: entry["item"].isNotNull()), 0).alias(
            "top"
        ),
        F.min("value").alias("any_value"),
    )
    # The top-k sketch may be empty if no value is frequent, in which case any value is an acceptable fallback.
    profile = column_stats.withColumns(
        {
            "top_value": coalesce("top.item", "any_value"),
            "top_count_estimate": coalesce(
                "top.count", isnotnull("any_value").cast("bigint")
            ),
        }
    )
    column_names = literal_rows(
        df.sparkSession, "column_name string", [(name,) for name in columns]
    )
    return column_names.join(
        profile.drop("top", "any_value"), "column_name", "left"
    ).fillna(0)
