"""Select documents that resemble a target corpus using importance resampling.

The method is from Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Target and raw
text are each modelled as a bag of hashed n-grams, and a document's weight is its likelihood ratio under the two models.
Taking the top k log weights after adding Gumbel noise gives a weighted sample without replacement.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log

from tillhouse.llm.frames import bounded_sample, materialize, deterministic_uniform
from tillhouse.llm.ngrams import word_ngrams
from tillhouse.llm.texts import Texts, iter_chunks
from tillhouse.llm.workers import apply_text_kernel, ship_library, valid_utf8_text
from tillhouse.operators.running import with_running_aggregates, running_count

BUCKET_BITS = 14


def select_positive_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = 250_000
) -> DataFrame:
    """Build a target corpus from documents whose ``quality`` label is 1, hash-sampling at most ``max_examples``.

    The limit keeps the ids small enough to broadcast, so the join does not shuffle any text.
    """
    positive_ids = labels.filter("quality = 1").select("doc_id")
    return docs.select("doc_id", "text").join(
        bounded_sample(positive_ids, max_examples), "doc_id", "semi"
    )


def count_ngrams(docs: DataFrame) -> np.ndarray:
    """Count n-grams per hash bucket across all texts. Each task pre-aggregates, emitting at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for texts in iter_chunks(batch["text"]):
                counts += np.bincount(
                    word_ngrams(texts, BUCKET_BITS)[1], minlength=len(counts)
                )
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "occurrences": counts[nonempty_buckets]}
        )

    ship_library(docs.sparkSession)
    partial_counts = docs.select(valid_utf8_text()).mapInArrow(
        count_partition, "bucket long, occurrences long"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("occurrences").alias("occurrences"))
        .toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["occurrences"].to_numpy(), 1 << BUCKET_BITS
    )


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, smoothing: float = 20.0
) -> np.ndarray:
    """Compute ``log(p_target / p_raw)`` for each n-gram bucket.

    Raw counts are scaled to the target's size, then ``smoothing`` pseudocounts are added to each bucket of both models.
    Rare buckets therefore have log ratios near 0, and all log ratios are 0 if the target has no text.
    """
    target_counts = count_ngrams(target)
    raw_counts = count_ngrams(raw)
    expected_counts = raw_counts * target_counts.sum() / max(raw_counts.sum(), 1)
    return np.log(target_counts + smoothing) - np.log(expected_counts + smoothing)


def importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Add ``log_weight``, the log-likelihood ratio of each text. It is 0 for a text without words."""
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_log_weights(texts: Texts) -> pa.Array:
        doc_indices, buckets = word_ngrams(texts, BUCKET_BITS)
        return pa.array(
            np.bincount(doc_indices, broadcast_ratios.value[buckets], len(texts)),
            pa.float64(),
        )

    return docs.withColumn(
        "log_weight",
        apply_text_kernel(docs.sparkSession, compute_log_weights, "double"),
    )


def resample(
    docs: DataFrame, target: DataFrame, share: float, seed: int = 0
) -> DataFrame:
    """Sample a fraction ``share`` of the documents, rounded to the nearest row, favouring those similar to ``target``.

    Returns one row per input row: ``doc_id``, ``log_weight``, ``gumbel_key``, ``rank`` (1 for the largest key) and
    ``kept``. Ties are broken by ascending id, and duplicate rows get consecutive ranks. An empty target gives a uniform
    sample. Only these narrow rows are sorted, in evenly sized partitions.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must lie between 0 and 1, not {share}")
    weighted = importance_weights(
        docs.select("doc_id", "text"), fit_log_ratios(target, docs)
    )
    noise = -log(-log(deterministic_uniform(seed, "doc_id", "text")))
    keyed = materialize(
        weighted.select(
            "doc_id", "log_weight", (col("log_weight") + noise).alias("gumbel_key")
        ),
        "keys",
    )
    ranked = with_running_aggregates(
        keyed, [], [desc("gumbel_key"), "doc_id"], {"rank": running_count()}
    )
    return ranked.withColumn("kept", col("rank") <= round(share * keyed.count()))
