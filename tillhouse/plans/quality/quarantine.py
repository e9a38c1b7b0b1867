"""Quarantine invalid order lines so that one bad value does not fail the whole load."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    isnull,
    size,
    sort_array,
    struct,
    when,
)

from tillhouse.operators.frames import union_all
from tillhouse.plans.staging.order_lines import (
    REQUIRED_COLUMNS,
    parse_detail_columns,
    parse_essentials,
)
from tillhouse.session import checkpoint
from tillhouse.sources.feeds import read_feed
from tillhouse.sources.lake import Lake, Layer
from tillhouse.sources.table import Layout

_IDENTIFIERS = ("order_id", "order_item_id")


def quarantine_shop_lines(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Split the exported web shop lines into a typed table and a quarantine table, and return the quarantined rows.

    The accepted and quarantined row counts for each run are stored in a report table.
    """
    lake = Lake(spark, lake_dir)
    layout = Layout("interval_start", monthly=True, cluster_by=("interval_start",))
    accepted, rejected = split_valid_invalid_lines(
        read_feed(spark, data_dir, "shop_order_lines")
    )
    accepted = lake.store(Layer.STAGING, "accepted_shop_lines", accepted, layout)
    rejected = lake.store(Layer.QUARANTINE, "shop_order_lines", rejected, layout)

    outcomes = union_all(
        [
            accepted.select("interval_start"),
            rejected.select("interval_start", "reasons"),
        ]
    )
    counts = outcomes.groupBy("interval_start").agg(
        count_if(isnull("reasons")).alias("accepted_rows"),
        count("reasons").alias("quarantined_rows"),
    )
    lake.table(Layer.REPORTS, "quarantine_shop_lines").replace_all(counts)
    return rejected.select("row_id", "file_name", *_IDENTIFIERS, "reasons")


def split_valid_invalid_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return parsed valid lines and raw invalid lines with all rejection ``reasons``. Each row is in exactly one."""
    parsed = parse_essentials(lines.withColumn("written", struct(*lines.columns)))
    reasons = sort_array(
        array_compact(array(*map(_rejection_reason, REQUIRED_COLUMNS)))
    )
    is_invalid = size("reasons") > 0
    raw_if_invalid = when(is_invalid, col("written"))
    validated = checkpoint(
        parsed.withColumn("reasons", reasons).withColumn("written", raw_if_invalid)
    )
    accepted = parse_detail_columns(validated.filter(~is_invalid)).select(
        *lines.columns
    )
    return accepted, validated.filter(is_invalid).select("written.*", "reasons")


def _rejection_reason(name: str) -> Column:
    parse_failure_reason = (
        f"{name}_missing" if name in _IDENTIFIERS else f"{name}_malformed"
    )
    return when(isnull(f"written.{name}"), f"{name}_missing").when(
        isnull(name), parse_failure_reason
    )
