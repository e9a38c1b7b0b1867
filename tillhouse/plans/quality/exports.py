"""Data quality checks on source system exports. Failures should be reported to the owners of those systems."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
)

from tillhouse.functions.dates import utc_day
from tillhouse.functions.keys import short_hash
from tillhouse.functions.parsing import (
    Parser,
    is_malformed,
    parse_amount,
    parse_flag,
    parse_quantity,
    parse_time,
)
from tillhouse.functions.text import cleaned
from tillhouse.operators.frames import labelled_union
from tillhouse.sources.feeds import read_feed

# Landed feed columns that are exported as strings and need type conversion.
COLUMN_PARSERS = {
    "shop_order_lines": {
        "created_at": parse_time,
        "processed_at": parse_time,
        "quantity": parse_quantity,
        "price": parse_amount,
        "total_price": parse_amount,
        "is_b2b": parse_flag,
    },
    "shop_customer_rows": {"ingested_at": parse_time, "source_ts": parse_time},
    "market_catalog_rows": {"quantity": parse_quantity, "price": parse_amount},
}


def type_conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count converted, missing and malformed values in each exported timestamp, numeric and boolean column.

    Downstream jobs read a malformed value as null or reject its run, so this shows the data loss per column.
    """
    reports = {
        feed: count_conversions(read_feed(spark, data_dir, feed), parsers)
        for feed, parsers in COLUMN_PARSERS.items()
    }
    return labelled_union(reports, "table_name")


def export_lineage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exported customer rows with missing or inconsistent lineage columns, per load date.

    The exporter hashes the file name to get the load id, and hashes the load id to get the session id. A hash mismatch
    means the row was modified in transit, and a row without a session id cannot be traced at all.
    """
    load_id = cleaned("load_id")
    session_id = cleaned("session_id")

    def count_hash_mismatches(actual_hash: Column, hash_input: Column) -> Column:
        return count_if(actual_hash != short_hash(hash_input))

    return (
        read_feed(spark, data_dir, "shop_customer_rows")
        .groupBy(utc_day("interval_start").alias("load_date"))
        .agg(
            count("*").alias("row_count"),
            count_if(isnull(concat(cleaned("source_file"), load_id, session_id))).alias(
                "untraceable_rows"
            ),
            count_hash_mismatches(load_id, cleaned("source_file")).alias(
                "wrong_load_ids"
            ),
            count_hash_mismatches(session_id, load_id).alias("wrong_session_ids"),
        )
        .withColumn(
            "passed", expr("untraceable_rows + wrong_load_ids + wrong_session_ids = 0")
        )
    )


def count_conversions(df: DataFrame, parsers: Mapping[str, Parser]) -> DataFrame:
    """Return one row of conversion counts per column, computed in a single pass."""
    counts = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("missing_count"),
            count_if(is_malformed(name, parser)).alias("malformed_count"),
        )
        for name, parser in parsers.items()
    ]
    report = df.agg(array(*counts).alias("counts")).select(inline("counts"))
    return report.withColumn(
        "converted_count", expr("row_count - missing_count - malformed_count")
    )
