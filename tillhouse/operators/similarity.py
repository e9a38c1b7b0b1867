"""An exact edit-distance self-join that avoids comparing all pairs of strings within a block.

The shorter string of a pair is split into segments. Two edits affect at most two segments, so the others also appear
in the longer string: those before the first edited segment at the same offset, those after the second shifted by the
length difference, and those in between shifted by at most one. Each combination of two segments and a shift produces a
signature, and only strings that share a signature are compared.
"""

from collections.abc import Iterator
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    length,
    levenshtein,
    substring,
    when,
    xxhash64,
)

from tillhouse.operators.frames import literal_rows
from tillhouse.operators.joins import lookup_join

MAX_EDITS = 2

# More segments produce more signatures per string, but each is more selective and yields fewer false positives.
PIECES_BY_BLOCK_SIZE = ((100_000, 12), (2_000, 8), (50, 5), (2, 3))


def find_similar_text_pairs(df: DataFrame, block_col: str, text: str) -> DataFrame:
    """Find each unique pair of different strings in the same block that are at most two edits apart.

    ``df`` must have one row per block and string. Returns ``block_col``, ``text_a``, ``text_b`` and their ``distance``.
    """
    segment_counts_df = (
        df.groupBy(block_col).agg(_segment_count(count("*")).alias("pieces")).dropna()
    )
    alignments_df = literal_rows(
        df.sparkSession,
        "pieces int, first int, second int, growth int, shift int",
        [
            (segments, *alignment)
            for _, segments in PIECES_BY_BLOCK_SIZE
            for alignment in _alignments(segments)
        ],
    )
    # Repartition explicitly: Spark sizes tasks by their input, but each string expands into dozens of signatures.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned_df = lookup_join(
        df, segment_counts_df, [block_col], "inner"
    ).repartition(num_partitions, text)
    aligned_df = repartitioned_df.join(broadcast(alignments_df), "pieces")
    hashed_df = aligned_df.filter(length(text) >= col("growth")).withColumn(
        "signature", _signature(col(text))
    )
    shorter_df = hashed_df.filter("growth = 0 AND shift = 0").select(
        block_col, "signature", col(text).alias("text_a")
    )
    longer_df = hashed_df.select(block_col, "signature", col(text).alias("text_b"))
    candidates_df = shorter_df.join(longer_df, [block_col, "signature"]).filter(
        (length("text_a") < length("text_b")) | (col("text_a") < col("text_b"))
    )
    distances_df = candidates_df.select(
        block_col,
        "text_a",
        "text_b",
        levenshtein("text_a", "text_b", MAX_EDITS).alias("distance"),
    )
    return distances_df.filter(col("distance") > 0).distinct()


def _segment_count(block_size: Column) -> Column:
    return coalesce(
        *(
            when(block_size >= min_size, segments)
            for min_size, segments in PIECES_BY_BLOCK_SIZE
        )
    )


def _alignments(num_segments: int) -> Iterator[tuple[int, int, int, int]]:
    """Yield the two edited segment indices, the length difference and the shift of the segments between them."""
    for first, second in combinations(range(num_segments), 2):
        for length_diff in range(MAX_EDITS + 1):
            shifts = (
                [0]
                if second == first + 1
                else [shift for shift in (-1, 0, 1) if abs(length_diff - shift) <= 1]
            )
            for shift in shifts:
                yield first, second, length_diff, shift


def _signature(text: Column) -> Column:
    first = col("first")
    second = col("second")
    length_diff = col("growth")
    base_length = length(text) - length_diff

    def get_offset(segment: Column) -> Column:
        return floor(segment * base_length / col("pieces")).cast("int")

    prefix = substring(text, 1, get_offset(first))
    middle = substring(
        text,
        get_offset(first + 1) + col("shift") + 1,
        get_offset(second) - get_offset(first + 1),
    )
    suffix = substring(text, get_offset(second + 1) + length_diff + 1, base_length)
    return xxhash64(base_length, first, second, prefix, middle, suffix)
