"""Deterministic keys derived from the data, so they are stable across rebuilds and task retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    isnull,
    length,
    lit,
    regexp_replace,
    sha2,
    substring,
    xxhash64,
)

from tillhouse.functions import ColumnOrName, as_column


def surrogate_key(*parts: ColumnOrName) -> Column:
    """Build a non-null SHA-256 key from strings, numbers or dates. Keys match if and only if all parts match.

    Each part is length-prefixed, so nulls and separators inside values cannot cause key collisions.
    """
    strings = [as_column(part).cast("string") for part in parts]
    length_prefixed = [
        coalesce(concat(length(text), lit(":"), text), lit("-")) for text in strings
    ]
    return sha2(concat_ws("|", *length_prefixed), 256)


def stable_uuid(*parts: ColumnOrName) -> Column:
    """Format the first 128 bits of a surrogate key as a UUID."""
    return regexp_replace(
        surrogate_key(*parts), "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )


def short_hash(text: ColumnOrName) -> Column:
    """Return the first 32 hex digits of a SHA-256 hash, as used by the web shop exporter for load and session IDs."""
    return substring(sha2(text, 256), 1, 32)


def key_text(*parts: ColumnOrName) -> Column:
    """Build a human-readable, pipe-delimited composite key. Returns null if any part is null."""
    first, *rest = [as_column(part).cast("string") for part in parts]
    return concat(first, *(concat(lit("|"), text) for text in rest))


def rows_checksum(*columns: ColumnOrName) -> Column:
    """Aggregate rows into an order-independent checksum that detects inserts, updates and deletes."""
    # Spark's hash functions skip nulls, so include null flags to detect a value moving into a previously null column.
    return F.sum(xxhash64(*columns, *map(isnull, columns)).cast("decimal(20,0)"))
