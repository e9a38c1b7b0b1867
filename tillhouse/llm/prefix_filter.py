"""Join keys that similar shingle bags must share, but that pages with only a template in common do not.

Implements the prefix and positional filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008). Shingles are ordered by ascending document frequency. Two bags overlap only from their first shared shingle on,
so that shingle must come early in both. Template shingles are the most frequent and sort last.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, desc, explode, xxhash64

from tillhouse.llm.bag_minhash import Bags
from tillhouse.llm.texts import (
    GOLDEN_RATIO_64,
    Texts,
    boundaries,
    to_list_array,
    mix64,
    concat_ranges,
)
from tillhouse.llm.workers import apply_text_kernel
from tillhouse.operators.joins import lookup_join

_ROUNDING_TOLERANCE = 1e-3


def reach[Number: (Column, np.ndarray)](
    size: Number, overlap: Number, threshold: float
) -> Number:
    """Return the maximum size of a bag that can match one of ``size`` if they share at most ``overlap`` shingles."""
    return overlap * (1 + threshold) / threshold - size + _ROUNDING_TOLERANCE


def rare_shingle_keys(
    texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Generate prefix filter keys from rows with a unique ``node``, its ``text`` and its ``shingles`` count.

    Two texts whose weighted Jaccard similarity meets the threshold share a ``key`` for which each is within the other's
    size bound, ``reach``. Shingles found in the same set of texts form one key, so a shared passage costs one row per text.
    """

    def hash_shingle_occurrences(chunk: Texts) -> pa.Array:
        bags = Bags.of(chunk, shingle_words)
        occurrence_indices = concat_ranges(
            np.zeros_like(bags.counts), bags.counts
        ).view(np.uint64)
        elements = mix64(
            np.repeat(bags.shingles, bags.counts) + occurrence_indices * GOLDEN_RATIO_64
        )
        return to_list_array(elements.view(np.int64), boundaries(bags.sizes()))

    elements = apply_text_kernel(
        texts.sparkSession, hash_shingle_occurrences, "array<long>"
    )
    node_elements = texts.select("node", "shingles", explode(elements).alias("element"))
    element_stats = node_elements.groupBy("element").agg(
        count("*").alias("holders"), bit_xor(xxhash64("node")).alias("key")
    )
    shared_elements = lookup_join(
        node_elements, element_stats.filter("holders > 1"), ["element"], "inner"
    )
    keys = shared_elements.groupBy("node", "shingles", "holders", "key").count()
    max_overlap = F.sum("count").over(
        Window.partitionBy("node").orderBy(desc("holders"), "key")
    )
    keys_with_bounds = keys.select(
        "node",
        "shingles",
        "key",
        reach(col("shingles"), max_overlap, threshold).alias("reach"),
    )
    return keys_with_bounds.filter(col("reach") >= threshold * col("shingles"))
