"""Helpers for building and combining DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, lit, posexplode, struct
from pyspark.sql.types import ArrayType, StringType, StructType

from tillhouse.errors import MissingInputError
from tillhouse.functions.text import null_if_empty


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def labelled_union(dfs_by_label: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Apply ``union_all``, prepending a ``label_col`` column that identifies each row's source."""
    return union_all(
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def literal_rows(
    spark: SparkSession, columns: str, rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a small DataFrame from literal rows. They are embedded in the plan, so no Python worker is started."""
    schema = StructType.fromDDL(columns)
    data = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(data), ArrayType(schema), {"mode": "FAILFAST"}))
    )


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that downstream filters do not recompute them.

    Predicate pushdown copies projected expressions into the filter, so work such as parsing would run once for the
    filter and again for the result. Wrapping the columns in a generator blocks the pushdown.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, inline(array(struct(*columns.values())))).toDF(
        *other_cols, *columns
    )


def explode_with_line_numbers(df: DataFrame, array_col: str) -> DataFrame:
    """Explode an array of structs into rows, with the struct fields as columns and a 1-based ``line_no``."""
    other_cols = [name for name in df.columns if name != array_col]
    exploded_df = df.select(
        *other_cols, posexplode(array_col).alias("_index", "_element")
    )
    return exploded_df.select(
        *other_cols, (col("_index") + 1).alias("line_no"), "_element.*"
    )


def empty_as_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column, as the CSV reader does."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: null_if_empty(name) for name in string_cols})


def require_min_rows(df: DataFrame, source: str, min_rows: int = 1) -> DataFrame:
    """Return ``df``, or raise if it has fewer than ``min_rows`` rows. The scan stops once enough rows are found."""
    row_count = len(df.select(lit(1)).take(min_rows))
    if row_count < min_rows:
        raise MissingInputError(
            f"{source} has {row_count} rows, but must have at least {min_rows}"
        )
    return df
