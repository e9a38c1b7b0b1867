"""Shared DataFrame helpers for the corpus operators."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from tillhouse.functions import ColumnOrName
from tillhouse.session import scoped_settings, new_scratch_path

# Shuffle files are not needed once the result is written, and small Arrow batches limit Python worker memory.
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so it is computed once and later plans use its actual size."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    with scoped_settings(spark, _MATERIALIZE_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{base_name}_{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add or replace one column per field of an expensive struct expression, evaluating it only once.

    Predicate pushdown would copy the expression into each later filter on its fields. Wrapping it in a generator
    prevents that.
    """
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, explode(array(struct_col)))
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it repeatedly or inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def row_hash() -> Column:
    """Hash ``doc_id`` and ``text`` to distinguish documents with duplicate or null ids."""
    return xxhash64("doc_id", coalesce("text", lit("")))


def deterministic_uniform(seed: int, *key_cols: ColumnOrName) -> Column:
    """Return a uniform value in (0, 1) that depends only on ``seed`` and ``key_cols``, so it is stable across task retries."""
    return (shiftrightunsigned(xxhash64(lit(seed), *key_cols), 12) + 0.5) / float(2**52)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the smallest ``doc_id`` hashes, marked for broadcast. Pass narrow rows only."""
    return broadcast(df.orderBy(xxhash64("doc_id"), *df.columns).limit(max_rows))
