"""Online order lines, parsed into a common schema and deduplicated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from tillhouse.functions.parsing import (
    parse_amount,
    parse_flag,
    parse_quantity,
    parse_time,
)
from tillhouse.functions.text import non_blank, upper_code
from tillhouse.operators.dedup import LastPerKey, last_per_key
from tillhouse.operators.frames import compute_once
from tillhouse.plans.ingest.market_payloads import validate_pulls, extract_order_records
from tillhouse.session import checkpoint
from tillhouse.sources.feeds import read_feed
from tillhouse.sources.lake import Lake, Layer

LINE_PARSERS = {
    "order_item_id": non_blank,
    "order_id": non_blank,
    "customer_id": non_blank,
    "product_id": non_blank,
    "currency": upper_code,
    "created_at": parse_time,
    "processed_at": parse_time,
    "quantity": parse_quantity,
    "price": parse_amount,
    "total_price": parse_amount,
    "is_b2b": parse_flag,
}

# A line is valid if all of these columns are non-null after parsing.
REQUIRED_COLUMNS = (
    "order_item_id",
    "order_id",
    "created_at",
    "quantity",
    "price",
    "total_price",
)

SHOP_ARRIVAL_ORDER = ("row_id",)
MARKET_ARRIVAL_ORDER = ("pull_id", "position")


def stage_shop_lines(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Return the latest valid version of each web shop line and write a report counting invalid and superseded rows."""
    parsed = parse_essentials(read_feed(spark, data_dir, "shop_order_lines"))
    return _stage_and_report(
        parsed, SHOP_ARRIVAL_ORDER, Lake(spark, lake_dir), "stage_shop_lines"
    )


def stage_market_lines(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Return the latest valid version of each marketplace line and write the same report as for the web shop."""
    parsed = parse_market_lines(read_feed(spark, data_dir, "market_order_pulls"))
    return _stage_and_report(
        parsed, MARKET_ARRIVAL_ORDER, Lake(spark, lake_dir), "stage_market_lines"
    )


def build_shop_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``stage_shop_lines`` DataFrame for downstream jobs without writing any output."""
    return get_latest_shop_lines(read_feed(spark, data_dir, "shop_order_lines"))


def build_market_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``stage_market_lines`` DataFrame for downstream jobs without writing any output."""
    return get_latest_market_lines(read_feed(spark, data_dir, "market_order_pulls"))


def get_latest_shop_lines(
    raw_lines: DataFrame, pick: LastPerKey = last_per_key
) -> DataFrame:
    """Return the latest valid version of each line in the web shop exports."""
    return get_latest_valid_lines(
        parse_essentials(raw_lines), SHOP_ARRIVAL_ORDER, pick=pick
    )


def get_latest_market_lines(
    pulls: DataFrame, pick: LastPerKey = last_per_key
) -> DataFrame:
    """Return the latest valid version of each line in the marketplace responses."""
    return get_latest_valid_lines(
        parse_market_lines(pulls), MARKET_ARRIVAL_ORDER, pick=pick
    )


def parse_essentials(lines: DataFrame) -> DataFrame:
    """Parse the columns required for a line to be valid. Unparseable values become null."""
    return compute_once(
        lines, **{name: LINE_PARSERS[name](name) for name in REQUIRED_COLUMNS}
    )


def parse_detail_columns(parsed: DataFrame) -> DataFrame:
    """Parse the optional columns. This runs last so that column pruning skips any that a job does not read."""
    detail_columns = {
        name: parse(name)
        for name, parse in LINE_PARSERS.items()
        if name not in REQUIRED_COLUMNS
    }
    return parsed.withColumns(detail_columns)


def get_latest_valid_lines(
    parsed: DataFrame,
    order_by: Sequence[str],
    keep: Sequence[str] = (),
    pick: LastPerKey = last_per_key,
) -> DataFrame:
    """Return the latest valid row per line, plus the ``keep`` columns. Invalid rows never supersede valid ones."""
    input_columns = dict.fromkeys([*LINE_PARSERS, "interval_start", *order_by, *keep])
    latest = pick(
        parsed.dropna(subset=REQUIRED_COLUMNS).select(*input_columns),
        ["order_item_id"],
        order_by,
    )
    return parse_detail_columns(latest).select(
        *LINE_PARSERS, col("interval_start").alias("ingested_at"), *keep
    )


def count_staging_outcomes(parsed: DataFrame) -> DataFrame:
    """Return a single row with the counts of input, invalid, superseded and staged rows."""
    valid_count = expr(f"count({', '.join(REQUIRED_COLUMNS)})")
    staged_count = count_if(col("usable") > 0)
    counts_per_line = parsed.groupBy("order_item_id").agg(
        count("*").alias("arrived"), valid_count.alias("usable")
    )
    return counts_per_line.agg(
        F.sum("arrived").alias("arrived_rows"),
        (F.sum("arrived") - F.sum("usable")).alias("unusable_rows"),
        (F.sum("usable") - staged_count).alias("replaced_rows"),
        staged_count.alias("staged_rows"),
    ).fillna(0)


def parse_market_lines(pulls: DataFrame) -> DataFrame:
    """Extract order lines from all valid marketplace responses and parse their required columns."""
    return parse_essentials(
        extract_order_records(validate_pulls(pulls), list(LINE_PARSERS))
    )


def _stage_and_report(
    parsed: DataFrame, order_by: Sequence[str], lake: Lake, report_name: str
) -> DataFrame:
    parsed = checkpoint(parsed.select(*order_by, "interval_start", *LINE_PARSERS))
    lake.table(Layer.REPORTS, report_name).replace_all(count_staging_outcomes(parsed))
    return get_latest_valid_lines(parsed, order_by)
