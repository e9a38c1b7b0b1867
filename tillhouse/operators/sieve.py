"""Bloom filter prefiltering for joins and deduplication that affect only a few keys of a large table.

A bounded-size Bloom filter identifies rows that cannot match any key, and those rows skip the shuffle. The rest go
through the exact join or window, so false positives increase the shuffle size but never change the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    get,
    lit,
    map_from_entries,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from tillhouse.operators.dedup import last_per_key
from tillhouse.operators.joins import lookup_join
from tillhouse.session import checkpoint
from tillhouse.sources.folders import stash

# An 8 MiB filter, with a false positive rate of about 1 in 90 at five million keys.
_BLOCKS = 1 << 14
_WORDS_PER_BLOCK = 64


class KeySet:
    """A key set backed by a Bloom filter. Probed key columns must have the same names and types, and no collation."""

    def __init__(self, keys: DataFrame) -> None:
        self._keys = keys
        self._hash = xxhash64(*keys.columns)
        self._filter = _build_bloom_filter(keys, self._hash)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches without a shuffle."""
        return _split_by_bloom_filter(rows, self._hash, self._filter)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join). Null keys never match."""
        candidates_df, _ = self.split(rows)
        return lookup_join(candidates_df, self._keys, self._keys.columns, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows that ``matching`` excludes (anti join). Scans ``rows`` twice."""
        candidates_df, unmatched_df = self.split(rows)
        return unmatched_df.unionByName(
            lookup_join(candidates_df, self._keys, self._keys.columns, "left_anti")
        )


def sifted_last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Compute ``last_per_key`` for stored input that is cheap to rescan and has mostly unique, uncollated keys.

    For rows with a unique key, only the key hash is shuffled. Those rows stay in their input partitions, which
    preserves data locality and also makes downstream aggregations and output files smaller.
    """
    key_hash = xxhash64(*keys)
    dupes_df = rows.groupBy(key_hash.alias("key_hash")).count().filter("count > 1")
    candidates_df, unique_df = _split_by_bloom_filter(
        rows, key_hash, _build_bloom_filter(dupes_df, col("key_hash"))
    )
    return unique_df.unionByName(stash(last_per_key(candidates_df, keys, order)))


def stashed_last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Materialise input that is expensive to recompute, then apply ``sifted_last_per_key``."""
    return sifted_last_per_key(stash(rows), keys, order)


def _bloom_position(key_hash: Column) -> tuple[Column, Column, Column]:
    """Map a hash to its block index, its word index within the block and a three-bit mask within the word."""

    def hash_index(shift: int, size: int) -> Column:
        return pmod(shiftright(key_hash, shift), lit(size)).cast("int")

    bit_a, bit_b, bit_c = (
        call_function("shiftleft", lit(1).cast("long"), hash_index(i, 64))
        for i in (0, 6, 12)
    )
    return (
        hash_index(32, _BLOCKS),
        hash_index(18, _WORDS_PER_BLOCK),
        bit_a.bitwiseOR(bit_b).bitwiseOR(bit_c),
    )


def _build_bloom_filter(keys: DataFrame, key_hash: Column) -> DataFrame:
    """Build a blocked Bloom filter with one row per non-empty block, holding its array of words."""
    block, word, mask = _bloom_position(key_hash)
    word_df = keys.groupBy(block.alias("_block"), word.alias("word")).agg(
        bit_or(mask).alias("bits")
    )
    block_df = word_df.groupBy("_block").agg(
        map_from_entries(collect_list(struct("word", "bits"))).alias("words")
    )
    word_array = transform(
        sequence(lit(0), lit(_WORDS_PER_BLOCK - 1)),
        lambda i: try_element_at("words", i),
    )
    return checkpoint(block_df.select("_block", word_array.alias("_words")))


def _split_by_bloom_filter(
    rows: DataFrame, key_hash: Column, bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose hash may be in the filter and those whose hash definitely is not."""
    block, word, mask = _bloom_position(key_hash)
    joined_df = rows.join(broadcast(bloom_filter), block == col("_block"), "left")
    may_match = get("_words", word).bitwiseAND(mask).eqNullSafe(mask)
    return joined_df.filter(may_match).drop("_block", "_words"), joined_df.filter(
        ~may_match
    ).drop("_block", "_words")
