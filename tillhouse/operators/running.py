"""Running aggregates over groups that may be too large for a single task.

A window function sorts each group in one task. Here, rows are first range-partitioned into evenly sized slices,
regardless of group boundaries. The window is evaluated per slice, and for a group that spans several slices the result
is combined with one partial aggregate from each preceding slice.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
)

from tillhouse.functions import ColumnOrName, as_column
from tillhouse.functions.money import zero_if_null
from tillhouse.operators.joins import lookup_join
from tillhouse.session import checkpoint

Combine = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class RunningAggregate:
    """A mergeable aggregate: ``combine`` merges the result for preceding slices with that for the current slice."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Combine
    includes_own_row: bool = True


def running_sum(value: ColumnOrName, add: Combine = operator.add) -> RunningAggregate:
    """Define a cumulative sum up to and including the current row, ignoring nulls."""
    return RunningAggregate(
        as_column(value), F.sum, lambda acc, x: add(zero_if_null(acc), zero_if_null(x))
    )


def running_count() -> RunningAggregate:
    """Define a 1-based row number."""
    return running_sum(lit(1))


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Define a cumulative minimum up to and including the current row."""
    return RunningAggregate(as_column(value), F.min, least)


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Define a maximum over preceding rows. For a struct that starts with the sort columns, this acts as ``lag``."""
    return RunningAggregate(as_column(value), F.max, greatest, includes_own_row=False)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    columns: Mapping[str, RunningAggregate],
    slices: int | None = None,
) -> DataFrame:
    """Add running aggregates within each group of ``keys``, or over all rows if there are no keys.

    Spark chooses the number of range partitions from the data size unless ``slices`` is given.
    """
    partitioned_df = (
        df.repartitionByRange(slices, *keys, *order)
        if slices
        else df.repartitionByRange(*keys, *order)
    )
    # Range boundaries are sampled, so checkpoint to keep the slices consistent across both reads.
    sliced_df = checkpoint(partitioned_df.withColumn("_slice", spark_partition_id()))
    slice_window = Window.partitionBy("_slice", *keys).orderBy(*order)

    def build_running_column(name: str, agg: RunningAggregate) -> Column:
        frame = slice_window.rowsBetween(
            Window.unboundedPreceding, 0 if agg.includes_own_row else -1
        )
        return agg.combine(
            col(f"_earlier_{name}"), agg.aggregate(agg.value).over(frame)
        )

    # Only one group can span each slice boundary, so there is at most one row per slice to broadcast.
    preceding_df = broadcast(_aggregate_preceding_slices(sliced_df, keys, columns))
    return lookup_join(
        sliced_df, preceding_df, ["_slice", *keys], nulls_match=True
    ).select(
        *df.columns,
        *(build_running_column(name, agg).alias(name) for name, agg in columns.items()),
    )


def _aggregate_preceding_slices(
    df: DataFrame, keys: Sequence[str], columns: Mapping[str, RunningAggregate]
) -> DataFrame:
    partials_df = df.groupBy("_slice", *keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in columns.items())
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_df = partials_df.select(
        "_slice",
        *keys,
        *(
            agg.aggregate(col(name)).over(window).alias(f"_earlier_{name}")
            for name, agg in columns.items()
        ),
        count("*").over(window).alias("_slices_before"),
    )
    return preceding_df.filter(col("_slices_before") > 0).drop("_slices_before")
