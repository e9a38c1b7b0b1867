"""Pack documents into training sequences by concatenating all token ids and splitting at fixed intervals.

Token data is never shuffled. The first pass encodes each partition and records each document's offset within it. Prefix
sums over the partition totals then give each document a global offset, which the second pass uses to split it into segments.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    least,
    lit,
    rpad,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from tillhouse.llm.frames import materialize
from tillhouse.llm.texts import boundaries, iter_chunks
from tillhouse.llm.tokenizing import Vocabulary, worker_encoder
from tillhouse.llm.workers import ship_library, valid_utf8_text

_ID_BYTES = 4


def pack(
    docs: DataFrame,
    vocabulary: Vocabulary,
    separator_id: int,
    sequence_length: int = 2048,
) -> DataFrame:
    """Pack documents, each followed by ``separator_id``, into fixed-length sequences. The last one may be shorter.

    Returns one row per segment, the part of a document within one sequence: ``doc_id``, ``start`` (token offset within
    the document), ``length``, ``ids`` (little-endian, 32 bits each), ``doc_tokens``, ``sequence_id`` and ``offset``
    (within the sequence). A null or empty text yields only the separator, and duplicate rows are each packed
    separately. Documents stay in partition order.
    """
    if sequence_length < 1:
        raise ValueError(f"sequence_length must be positive, not {sequence_length}")
    encoded = materialize(
        _encode_partitions(docs, vocabulary, separator_id), "token-ids"
    )
    # There is one row per first-pass partition, which bounds both the unpartitioned window and the broadcast.
    partition_totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    partition_offsets = partition_totals.select(
        "part",
        (F.sum("tokens").over(Window.orderBy("part")) - col("tokens")).alias("base"),
    )
    with_offsets = encoded.join(broadcast(partition_offsets), "part")

    doc_start = col("base") + col("local_offset")
    doc_end = doc_start + col("doc_tokens")

    def get_sequence_id(position: Column) -> Column:
        return call_function("div", position, lit(sequence_length))

    def build_segment(sequence_id: Column) -> Column:
        segment_start = greatest(doc_start, sequence_id * sequence_length)
        length = least(doc_end, (sequence_id + 1) * sequence_length) - segment_start
        ids = substring(
            "ids",
            ((segment_start - doc_start) * _ID_BYTES + 1).cast("int"),
            (length * _ID_BYTES).cast("int"),
        )
        return struct(
            (segment_start - doc_start).alias("start"),
            length.alias("length"),
            ids.alias("ids"),
            col("doc_tokens"),
            sequence_id.alias("sequence_id"),
            (segment_start - sequence_id * sequence_length).alias("offset"),
        )

    sequence_ids = sequence(get_sequence_id(doc_start), get_sequence_id(doc_end - 1))
    return with_offsets.select("doc_id", inline(transform(sequence_ids, build_segment)))


def assemble_sequences(
    segments: DataFrame, sequence_length: int = 2048, padding_id: int = 0
) -> DataFrame:
    """Aggregate the segments from ``pack`` into ``sequence_id``, ``ids``, ``n_tokens`` and document ``boundaries``.

    A short sequence is padded to ``sequence_length`` unless its own length is a power of two. Group size is bounded by
    the sequence length.
    """
    sorted_segments = array_sort(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    n_tokens = F.sum("length")
    ids = aggregate(
        sorted_segments.getField("ids"),
        lit(b""),
        lambda acc, segment_ids: concat(acc, segment_ids),
    )
    padded = rpad(
        ids, sequence_length * _ID_BYTES, lit(padding_id.to_bytes(_ID_BYTES, "little"))
    )
    return segments.groupBy("sequence_id").agg(
        when(bit_count(n_tokens) == 1, ids).otherwise(padded).alias("ids"),
        n_tokens.alias("n_tokens"),
        transform(sorted_segments, lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _encode_partitions(
    docs: DataFrame, vocabulary: Vocabulary, separator_id: int
) -> DataFrame:
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(broadcast_vocabulary.value)
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in iter_chunks(batch["text"]):
                ids, token_counts = encoder.ids(texts)
                ids = np.insert(ids, np.cumsum(token_counts), separator_id)
                offsets = boundaries(token_counts + 1)
                buffers = [
                    None,
                    pa.array(offsets * _ID_BYTES, pa.int32()).buffers()[1],
                    pa.py_buffer(ids),
                ]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[: len(texts)],
                        "part": np.full(len(texts), partition_id),
                        "local_offset": token_offset + offsets[:-1],
                        "doc_tokens": token_counts + 1,
                        "ids": pa.Array.from_buffers(pa.binary(), len(texts), buffers),
                    }
                )
                doc_ids = doc_ids[len(texts) :]
                token_offset = token_offset + offsets[-1]

    ship_library(docs.sparkSession)
    schema = "doc_id long, part long, local_offset long, doc_tokens long, ids binary"
    return docs.select(col("doc_id").cast("long"), valid_utf8_text()).mapInArrow(
        encode, schema
    )
