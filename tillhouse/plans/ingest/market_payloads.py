"""Validation of the marketplace's order API responses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    exists,
    from_json,
    lit,
    schema_of_variant,
    transform,
    when,
)

from tillhouse.functions.documents import parse_json_strict, string_struct_schema
from tillhouse.functions.parsing import is_malformed, parse_amount, parse_time
from tillhouse.operators.frames import compute_once
from tillhouse.session import checkpoint
from tillhouse.sources.feeds import read_feed
from tillhouse.sources.lake import Lake, Layer
from tillhouse.sources.payloads import (
    ACCEPTED,
    explode_accepted_records,
    parse_envelopes,
)

# Fields required in every valid response.
ORDER_FIELDS = (
    "order_id",
    "customer_id",
    "created_at",
    "processed_at",
    "currency",
    "total_price",
    "is_b2b",
)

_NON_BOOLEAN_FLAG_PATTERN = r'"is_b2b"\s*+:\s*+(?!true|false|null)'
_ESCAPED_ASCII_PATTERN = r"\\u00[0-7]"


def payload_validation(
    spark: SparkSession, data_dir: str, *, lake_dir: str | None = None
) -> DataFrame:
    """Validate each marketplace response and reconcile its record and order counts against its metadata.

    Rejected responses are quarantined with their full payload, so they can be inspected or replayed.
    """
    validated = validate_pulls(read_feed(spark, data_dir, "market_order_pulls"))
    order_ids = transform("records", lambda record: record["order_id"])
    pull_stats = checkpoint(
        validated.select(
            "pull_id",
            "interval_start",
            "refused_payload",
            "verdict",
            array_size("records").cast("bigint").alias("record_count"),
            array_size(array_distinct(array_compact(order_ids)))
            .cast("bigint")
            .alias("unique_orders"),
            parse_json_strict(
                "metadata", string_struct_schema(["record_count", "unique_orders"])
            ).alias("stated"),
        )
    )
    Lake(spark, lake_dir).table(Layer.QUARANTINE, "market_order_pulls").replace_all(
        get_rejected_pulls(pull_stats)
    )

    def matches_metadata(name: str) -> Column:
        return coalesce(col(name) == parse_amount(f"stated.{name}"), lit(False))

    matches = matches_metadata("record_count") & matches_metadata("unique_orders")
    return pull_stats.select(
        "pull_id",
        "verdict",
        "record_count",
        "unique_orders",
        matches.alias("matches_metadata"),
    )


def validate_pulls(pulls: DataFrame) -> DataFrame:
    """Parse each response, rejecting a well-formed one as ``bad_value`` if it contains an invalid record.

    The raw payload is retained, as ``refused_payload``, only for rejected responses.
    """
    # Boolean true and the string "true" are identical when read as strings, so re-parse suspect flags as variants.
    flags = from_json("payload", "data array<struct<is_b2b: variant>>")["data"][
        "is_b2b"
    ]
    is_mistyped = exists(
        flags, lambda flag: ~schema_of_variant(flag).isin("BOOLEAN", "VOID")
    )
    has_bad_flag = when(
        col("payload").rlike(_NON_BOOLEAN_FLAG_PATTERN)
        | col("payload").rlike(_ESCAPED_ASCII_PATTERN),
        is_mistyped,
    )
    has_bad_value = (col("verdict") == ACCEPTED) & (
        exists("records", _is_invalid_record) | has_bad_flag
    )
    verdict = when(has_bad_value, "bad_value").otherwise(col("verdict"))
    validated = compute_once(parse_envelopes(pulls, ORDER_FIELDS), verdict=verdict)
    rejected_payload = when(col("verdict") != ACCEPTED, col("payload"))
    return validated.withColumn("refused_payload", rejected_payload).drop("payload")


def get_rejected_pulls(validated: DataFrame) -> DataFrame:
    """Return the rejected responses with their rejection reasons."""
    rejected = validated.filter(col("verdict") != ACCEPTED)
    return rejected.select(
        "pull_id", "interval_start", "verdict", col("refused_payload").alias("payload")
    )


def extract_order_records(validated: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Explode accepted responses into order lines, with ``fields`` as string columns."""
    return explode_accepted_records(
        validated, fields, keep=["pull_id", "interval_start"]
    )


def _is_invalid_record(record: Column) -> Column:
    return (
        record["order_id"].isNull()
        | is_malformed(record["created_at"], parse_time)
        | is_malformed(record["processed_at"], parse_time)
        | is_malformed(record["total_price"], parse_amount)
    )
