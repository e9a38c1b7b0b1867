"""Exact quantile scores without a single-partition sort."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, expr, lit, when

from tillhouse.functions.money import MONEY
from tillhouse.operators.running import with_running_aggregates, running_sum
from tillhouse.session import checkpoint


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], levels: int
) -> DataFrame:
    """Add a score from 1 to ``levels`` per numeric measure, based on the share of rows with a strictly smaller value.

    Ties get the same score. Distinct values are ranked across range partitions to find each score's lower bound, and
    rows are then scored against those thresholds without another shuffle.
    """
    df = checkpoint(df)
    values_df = df.select(
        *(value.cast(MONEY).alias(name) for name, value in measures.items())
    )
    counts_df = (
        values_df.unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    cumulative_df = with_running_aggregates(
        counts_df, ["measure"], ["value"], {"up_to": running_sum("count")}
    )
    score = expr(
        f"CAST(1 + {levels} * (up_to - count) DIV {max(df.count(), 1)} AS int)"
    ).alias("score")
    thresholds = cumulative_df.groupBy("measure", score).agg(F.min("value")).collect()

    def score_measure(name: str) -> Column:
        scores = [
            when(measures[name] >= cutoff, level)
            for measure, level, cutoff in thresholds
            if measure == name
        ]
        return array_max(array(lit(1), *scores))

    return df.withColumns({name: score_measure(name) for name in measures})
