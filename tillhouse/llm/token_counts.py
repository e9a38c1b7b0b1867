"""Exact token counting with a two-tier lookup inside each task.

The first tier is a broadcast hash table of the encoded lengths of the corpus's frequent pre-tokens. Misses fall back to
the second tier, a per-worker caching encoder. Neither texts nor pre-tokens are ever shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from tillhouse.llm.texts import Texts, iter_chunks
from tillhouse.llm.tokenizing import (
    CachingEncoder,
    Vocabulary,
    slot_indices,
    worker_encoder,
)
from tillhouse.llm.workers import apply_text_kernel, ship_library, valid_utf8_text

# Layout of a hash table slot. Key 0 marks an empty slot.
_SLOT_DTYPE = np.dtype([("key", "<u8"), ("votes", "<f4"), ("length", "<i4")])
_MAX_PRETOKEN_BYTES = 64
_TABLES_PER_MERGE = 16


def build_frequent_length_table(
    docs: DataFrame, vocabulary: Vocabulary, slot_bits: int = 17
) -> np.ndarray:
    """Build a direct-mapped table of frequent pre-token lengths, using 16 bytes per slot regardless of corpus size.

    Each slot holds the winner of a streaming majority vote among the pre-tokens that hash to it. Each task runs the
    vote over its partition, and the resulting tables are merged by tree reduction.
    """
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    empty_table = np.zeros(1 << slot_bits, _SLOT_DTYPE)

    def vote_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (texts for batch in batches for texts in iter_chunks(batch["text"]))
        yield _to_record_batch(
            _majority_vote(chunks, worker_encoder(vocabulary_bc.value), 1 << slot_bits)
        )

    def merge_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        merged = np.zeros(1 << slot_bits, _SLOT_DTYPE)
        for batch in batches:
            for table in batch["slots"]:
                merged = _merge_vote_tables(
                    merged, np.frombuffer(table.as_buffer(), _SLOT_DTYPE)
                )
        yield _to_record_batch(merged)

    ship_library(docs.sparkSession)
    tables = docs.select(valid_utf8_text()).mapInArrow(
        vote_in_partition, "slots binary"
    )
    n_partitions = tables.rdd.getNumPartitions()
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / _TABLES_PER_MERGE)
        tables = tables.repartition(n_partitions).mapInArrow(
            merge_in_partition, "slots binary"
        )
    return next(
        (np.frombuffer(row.slots, _SLOT_DTYPE) for row in tables.collect()), empty_table
    )


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, length_table: np.ndarray | None = None
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, the tokenizer's count without added special tokens.

    Both are 0 for null or empty text. ``length_table`` only affects performance, so a table from an earlier run with
    the same vocabulary can be reused to skip the pass that builds it.
    """
    table = (
        build_frequent_length_table(docs, vocabulary)
        if length_table is None
        else length_table
    )
    lookup_bc = docs.sparkSession.sparkContext.broadcast(
        (vocabulary, table["key"].copy(), table["length"].copy())
    )

    def count(texts: Texts) -> pa.Array:
        worker_vocabulary, frequent_keys, frequent_lengths = lookup_bc.value
        encoder = worker_encoder(worker_vocabulary)
        spans, keys = encoder.pre_tokens(texts)
        slots = slot_indices(keys, len(frequent_keys))
        lengths = frequent_lengths[slots]
        misses = np.flatnonzero(frequent_keys[slots] != keys)
        lengths[misses] = encoder.lengths(spans[misses], keys[misses])
        return pa.array(spans.total(lengths))

    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return docs.withColumns(
        {
            "n_bytes": n_bytes,
            "n_tokens": apply_text_kernel(docs.sparkSession, count, "long"),
        }
    )


def _majority_vote(
    chunks: Iterator[Texts], encoder: CachingEncoder, n_slots: int
) -> np.ndarray:
    """Run the per-slot majority vote for one task. Only candidates that finish with more than one vote are encoded."""
    candidates = np.zeros(n_slots, np.uint64)
    votes = np.zeros(n_slots)
    strings = np.empty(n_slots, object)
    for texts in chunks:
        spans, keys = encoder.pre_tokens(texts)
        is_eligible = spans.ends - spans.starts <= _MAX_PRETOKEN_BYTES
        is_eligible &= spans.starts != texts.offsets[spans.owners]
        spans = spans[is_eligible]
        keys = keys[is_eligible]
        slots = slot_indices(keys, n_slots)
        is_match = candidates[slots] == keys
        votes += np.bincount(slots, 2.0 * is_match - 1, n_slots)
        replacements = np.flatnonzero(~is_match & (votes[slots] < 0))
        evicted, first_idx = np.unique(slots[replacements], return_index=True)
        candidates[evicted], votes[evicted], strings[evicted] = (
            keys[replacements[first_idx]],
            1,
            spans[replacements[first_idx]].strings(),
        )
    table = np.zeros(n_slots, _SLOT_DTYPE)
    frequent = np.flatnonzero(votes > 1)
    table["key"][frequent], table["votes"][frequent] = (
        candidates[frequent],
        votes[frequent],
    )
    table["length"][frequent] = encoder.encode_spelled(
        strings[frequent].tolist(), np.zeros(len(frequent), bool)
    )[1]
    return table


def _merge_vote_tables(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    merged = np.where(left["votes"] >= right["votes"], left, right)
    merged["votes"] = np.abs(
        left["votes"]
        + np.where(left["key"] == right["key"], right["votes"], -right["votes"])
    )
    return merged


def _to_record_batch(table: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"slots": pa.array([table.tobytes()], pa.binary())})
