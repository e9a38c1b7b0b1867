"""Temporal joins: interval joins, effective-dated rule lookups and as-of joins.

With only a range condition, Spark would compare every row with every interval for its key, so each join here adds a
time-based equi-join key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    last,
    lead,
    least,
    lit,
    sequence,
    struct,
)
from pyspark.sql.types import DateType

from tillhouse.functions.dates import month_index, utc_day
from tillhouse.operators.dedup import last_per_key
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.session import checkpoint

_MAX_BROADCAST_ROWS = 500_000


def interval_join(
    df: DataFrame,
    intervals_df: DataFrame,
    on: Sequence[str],
    time_col: str,
    start: str,
    end: str,
    how: str = "inner",
) -> DataFrame:
    """Join each row to the intervals for its key that contain the date or timestamp in ``time_col``.

    Both bounds are inclusive, and a null end is open-ended. Intervals are exploded into monthly buckets, and each row
    joins only to its own month. Buckets are capped at the latest start month, which bounds open-ended intervals. The
    exploded intervals are broadcast if small enough, and otherwise shuffled like any other lookup.
    """
    intervals_df = _filter_valid_intervals(intervals_df, start, end)
    start_month = _month(intervals_df, start)
    count, first_month, last_month = intervals_df.agg(
        F.count("*"), F.min(start_month), F.max(start_month)
    ).first()
    month_cap = lit(last_month).cast("int")
    months = sequence(start_month, least(_month(intervals_df, end), month_cap))
    exploded_df = intervals_df.withColumn("_month", explode(months))
    if count == 0 or count * (last_month - first_month + 1) <= _MAX_BROADCAST_ROWS:
        exploded_df = broadcast(exploded_df)
    bucketed_df = df.withColumn("_month", least(_month(df, time_col), month_cap))
    in_interval = col(time_col).between(col(start), coalesce(end, time_col))
    return lookup_join(
        bucketed_df, exploded_df, [*on, "_month"], how, where=in_interval
    ).drop("_month")


def split_into_disjoint_spans(
    df: DataFrame, on: Sequence[str], start: str, end: str
) -> DataFrame:
    """Split each interval at the boundaries of others with the same key, adding ``span_start`` and ``span_end``.

    Any two resulting spans for a key are either identical or disjoint.
    """
    df = _filter_valid_intervals(df, start, end)
    step = expr("INTERVAL 1 DAY" if _is_date(df, start) else "INTERVAL 1 MICROSECOND")
    bounds_df = (
        df.select(*on, explode(array(start, col(end) + step)).alias("span_start"))
        .dropna()
        .distinct()
    )
    next_start = lead("span_start").over(Window.partitionBy(*on).orderBy("span_start"))
    return interval_join(
        bounds_df.withColumn("span_end", next_start - step),
        df,
        on,
        "span_start",
        start,
        end,
    )


def join_effective_rule(
    df: DataFrame, rules_df: DataFrame, on: Sequence[str], date_col: str
) -> DataFrame:
    """Add the columns of the rule in effect on each row's ``date_col``, or nulls if there is none.

    Rules have a ``rule_id`` and apply from ``valid_from`` to ``valid_to``. Overlaps are resolved by latest start, then
    highest ID. This happens before the join, so ``df`` is scanned once and never fans out.
    """
    spans_df = split_into_disjoint_spans(rules_df, on, "valid_from", "valid_to")
    effective_df = last_per_key(
        spans_df, [*on, "span_start"], ["valid_from", "rule_id"]
    ).drop("valid_from", "valid_to")
    joined_df = interval_join(
        df, checkpoint(effective_df), on, date_col, "span_start", "span_end", "left"
    )
    return joined_df.drop("span_start", "span_end")


def as_of_join(
    df: DataFrame, changes_df: DataFrame, on: Sequence[str], time_col: str, start: str
) -> DataFrame:
    """Add the value columns of the latest change for each row's key with ``start`` on or before ``time_col``.

    ``changes_df`` must have one row per key and ``start``. Both time columns should hold dates or run hours: results
    are computed once per key and distinct time, so the window size is bounded by the time range, not the row count.
    """
    value_cols = [name for name in changes_df.columns if name not in (*on, start)]
    probe_df = (
        df.select(*on, col(time_col), lit(True).alias("_asked")).dropna().distinct()
    )
    history_df = changes_df.select(
        *on,
        col(start).alias(time_col),
        lit(False).alias("_asked"),
        struct(*value_cols).alias("_value"),
    )
    window = (
        Window.partitionBy(*on)
        .orderBy(time_col, "_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = union_all([probe_df, history_df.dropna()]).withColumn(
        "_value", last("_value", ignorenulls=True).over(window)
    )
    return lookup_join(
        df,
        filled_df.filter("_asked").select(*on, time_col, "_value.*"),
        [*on, time_col],
    )


def _filter_valid_intervals(intervals_df: DataFrame, start: str, end: str) -> DataFrame:
    """Keep intervals with a non-null start and an end that is either null or on or after the start."""
    return intervals_df.filter(col(start) <= coalesce(end, start))


def _is_date(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, DateType)


def _month(df: DataFrame, column: str) -> Column:
    return month_index(column if _is_date(df, column) else utc_day(column))
