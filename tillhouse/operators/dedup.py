"""Deduplication and top-N selection by key.

Spark applies a ``row_number`` limit within each task before the shuffle (``WindowGroupLimit`` in the plan), so even a
heavily skewed key shuffles only its top few rows per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number

from tillhouse.functions import ColumnOrName

# Sort order for the versions of a raw record. Rows that match on both columns are duplicates.
VERSION_ORDER = ("ingested_at", "ingestion_uuid")

# Signature of ``last_per_key`` and equivalent implementations.
LastPerKey = Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame]


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, with a 1-based row number in ``rank_col``."""
    ranked_df = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(f"{rank_col} <= {limit}")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key when sorted by ``order``."""
    return top_n_per_key(rows, keys, order, 1, "_position").drop("_position")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key when sorted by ``order``."""
    return first_per_key(rows, keys, [desc(name) for name in order])


def latest_versions(
    rows: DataFrame, key: str, pick: LastPerKey = last_per_key
) -> DataFrame:
    """Return the latest version of each record in a raw table, handling late-arriving and duplicate rows."""
    return pick(rows, [key], VERSION_ORDER)
