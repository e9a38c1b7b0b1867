"""Parse marketplace API responses, which wrap their records in a ``{"metadata": {...}, "data": [...]}`` envelope."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, posexplode_outer, xxhash64

from tillhouse.functions.documents import parse_json_strict, string_struct_schema
from tillhouse.operators.frames import compute_once

ACCEPTED = "ok"

# Parse records as maps because a struct cannot distinguish a missing field from an explicit null.
_ENVELOPE_SCHEMA = "struct<metadata: string, data: array<map<string, string>>>"


def read_payload_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one response per file as a ``payload`` string, with a hash of the file path as ``pull_id``."""
    raw_df = spark.read.text(path, wholetext=True)
    return raw_df.select(
        xxhash64("_metadata.file_path").alias("pull_id"), col("value").alias("payload")
    )


def parse_envelopes(
    payloads_df: DataFrame, required_fields: Sequence[str]
) -> DataFrame:
    """Parse each ``payload`` into a ``metadata`` string and ``records``, and add the first matching ``verdict``.

    * ``invalid_json``: the payload is not a single complete JSON object.
    * ``not_list``: ``data`` is not an array of objects.
    * ``empty``: the payload has no records.
    * ``missing_field``: one of ``required_fields`` is missing from every record.
    * ``ok``: all checks passed.

    ``records`` is null for the first three. A malformed payload never affects the others.
    """
    parsed_df = compute_once(
        payloads_df, envelope=parse_json_strict("payload", _ENVELOPE_SCHEMA)
    )
    # Reparse only the payloads that do not match the envelope schema, to check whether they are valid JSON.
    is_invalid_json = isnull("envelope") & isnull(
        parse_json_strict("payload", string_struct_schema(["data"]))
    )
    missing_field_sql = " OR ".join(
        f"NOT exists(envelope.data, r -> map_contains_key(r, '{name}'))"
        for name in required_fields
    )
    return parsed_df.withColumn("is_broken", is_invalid_json).selectExpr(
        *payloads_df.columns,
        "envelope.metadata",
        "if(size(envelope.data) > 0 AND forall(envelope.data, r -> r IS NOT NULL), envelope.data, NULL) AS records",
        f"""CASE
            WHEN is_broken THEN 'invalid_json'
            WHEN envelope IS NULL OR exists(envelope.data, r -> r IS NULL) THEN 'not_list'
            WHEN envelope.data IS NULL OR size(envelope.data) = 0 THEN 'empty'
            WHEN {missing_field_sql} THEN 'missing_field'
            ELSE '{ACCEPTED}'
        END AS verdict""",
    )


def explode_accepted_records(
    parsed_df: DataFrame, fields: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Explode accepted payloads to one row per record: the ``keep`` columns, ``position`` and ``fields`` as strings."""
    accepted_df = parsed_df.filter(col("verdict") == ACCEPTED)
    # Accepted arrays are never empty; the outer variant only stops Spark from reparsing them to check for emptiness.
    records_df = accepted_df.select(
        *keep, posexplode_outer("records").alias("position", "record")
    )
    return records_df.selectExpr(
        *keep, "position", *(f"record['{name}'] AS {name}" for name in fields)
    )
