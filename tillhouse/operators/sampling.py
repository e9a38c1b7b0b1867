"""Deterministic sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tillhouse.errors import MissingInputError
from tillhouse.operators.running import with_running_aggregates, running_count


def sample_with_replacement(
    df: DataFrame, id_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample exactly ``sample_size`` rows uniformly with replacement, numbering the draws in ``draw_no``.

    Each draw is hashed to a row number ordered by the unique ``id_col``, so the sample is independent of input order
    and partitioning. Only the IDs are sorted; the other columns are joined back for the sampled rows.
    """
    row_count = df.count()
    if row_count == 0:
        raise MissingInputError("There are no rows to draw from")
    positions_df = with_running_aggregates(
        df.select(id_col), [], [id_col], {"_position": running_count()}
    )
    draw_no = col("id").cast("int")
    draws_df = df.sparkSession.range(1, sample_size + 1).select(
        draw_no.alias("draw_no"),
        (pmod(xxhash64(lit(seed), draw_no), lit(row_count)) + 1).alias("_position"),
    )
    return (
        draws_df.join(positions_df, "_position")
        .join(df, id_col)
        .select("draw_no", *df.columns)
    )
