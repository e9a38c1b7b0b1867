"""Quality filtering with fixed length and repetition thresholds, followed by a calibrated n-gram classifier."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tillhouse.llm.frames import bounded_sample, materialize, with_struct_fields
from tillhouse.llm.ngrams import character_ngrams, word_ngrams
from tillhouse.llm.text_measures import MEASURES_SCHEMA, measure
from tillhouse.llm.texts import Texts, iter_chunks, to_list_array, records
from tillhouse.llm.workers import apply_text_kernel, ship_library, valid_utf8_text

_BUCKET_BITS = 15
_NGRAM_FAMILIES = (word_ngrams, character_ngrams)
_NUM_FEATURES = len(_NGRAM_FAMILIES) << _BUCKET_BITS
_NUM_FOLDS = 5
# Applied to unscaled relative frequencies. Standardising them would let rare n-grams overfit individual examples.
_LASSO_PENALTY = 1e-4
_ITERATIONS = 30


@dataclass(frozen=True)
class QualityModel:
    """A linear model of the log odds that a text is good, based on its relative n-gram frequencies."""

    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Predict the probability that each text is labelled good."""
        log_odds = np.full(len(texts), self.intercept)
        for extract_ngrams, weights in zip(
            _NGRAM_FAMILIES, np.split(self.weights, len(_NGRAM_FAMILIES))
        ):
            text_indices, buckets = extract_ngrams(texts, _BUCKET_BITS)
            ngram_counts = np.bincount(text_indices, minlength=len(texts))
            log_odds += np.bincount(
                text_indices, weights[buckets], len(texts)
            ) / np.maximum(ngram_counts, 1)
        return _sigmoid(log_odds)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> QualityModel:
    """Fit a logistic regression to ``labels`` (``doc_id`` and ``quality``, 1 for good and 0 for bad).

    At most ``max_examples`` labels are sampled by a hash of the id; values other than 0 and 1 are ignored. A fifth of
    the texts is held out to calibrate the probabilities with Platt scaling. If the training set lacks either class, the
    model predicts the smoothed fraction of good labels for every text, or 0.5 if there are no labels.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).select(
        "doc_id", col("quality").cast("double").alias("label")
    )
    labelled_docs = docs.select("doc_id", "text").join(
        bounded_sample(valid_labels, max_examples), "doc_id"
    )
    examples = materialize(_featurize(labelled_docs), "quality-examples")
    label_counts = examples.groupBy("held_out", "label").count().collect()
    if sum(not row.held_out for row in label_counts) < 2:
        num_good, num_bad = (
            sum(row["count"] for row in label_counts if row.label == label)
            for label in (1, 0)
        )
        return QualityModel(
            np.zeros(_NUM_FEATURES), float(np.log((num_good + 1) / (num_bad + 1)))
        )

    estimator = LogisticRegression(
        regParam=_LASSO_PENALTY,
        elasticNetParam=1.0,
        standardization=False,
        maxIter=_ITERATIONS,
    )
    model = estimator.fit(
        examples.filter("NOT held_out").coalesce(
            docs.sparkSession.sparkContext.defaultParallelism
        )
    )
    predictions = model.transform(examples.filter("held_out"))
    calibration_data = predictions.select(
        vector_to_array(col("rawPrediction"))[1].alias("margin"), "label"
    ).toArrow()
    slope, intercept = platt_scaling(
        calibration_data["margin"].to_numpy(), calibration_data["label"].to_numpy()
    )
    return QualityModel(
        slope * model.coefficients.toArray(), slope * model.intercept + intercept
    )


def apply_quality_rules(
    docs: DataFrame,
    model: QualityModel,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add the counts from ``text_measures.measure``, plus ``quality_probability``, ``base_failed`` and ``kept``.

    A text fails the base rules if it has fewer than ``min_words`` words (including null and empty texts) or if more
    than ``max_repeat_percent`` of its words are repeated. Otherwise it is kept if its probability is at least
    ``min_probability``. Rows are scored independently, without a shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: Texts) -> pa.Array:
        return records(
            **measure(texts),
            quality_probability=broadcast_model.value.probabilities(texts),
        )

    scored = with_struct_fields(
        docs,
        apply_text_kernel(
            docs.sparkSession,
            score_texts,
            f"{MEASURES_SCHEMA}, quality_probability double",
        ),
    )
    fails_base_rules = (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )
    passes_classifier = col("quality_probability") >= min_probability
    return scored.withColumns(
        {"base_failed": fails_base_rules, "kept": ~fails_base_rules & passes_classifier}
    )


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log odds.

    A weak prior centred on the identity transform stabilises the fit on small or separable samples. Each step
    minimises a quadratic upper bound on the loss, so it cannot overshoot.
    """
    design = np.column_stack([margins, np.ones(len(margins))])
    prior_mean = np.array([1.0, 0.0])
    preconditioner = np.linalg.inv(design.T @ design / 4 + np.eye(2))
    params = prior_mean
    for _ in range(2000):
        params = params - preconditioner @ (
            design.T @ (_sigmoid(design @ params) - labels) + params - prior_mean
        )
    return float(params[0]), float(params[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _featurize(labelled_docs: DataFrame) -> DataFrame:
    """Convert each text to a feature vector. Duplicate texts share a fold to prevent leakage into the held-out set."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = pa.concat_arrays(
                [_sparse_frequencies(texts) for texts in iter_chunks(batch["text"])]
            )
            yield pa.record_batch(
                {
                    "label": batch["label"],
                    "held_out": batch["held_out"],
                    "features": vectors,
                }
            )

    ship_library(labelled_docs.sparkSession)
    with_split = labelled_docs.select(
        valid_utf8_text(),
        "label",
        (pmod(xxhash64("text"), lit(_NUM_FOLDS)) == 0).alias("held_out"),
    )
    schema = StructType.fromDDL("label double, held_out boolean").add(
        "features", VectorUDT()
    )
    return with_split.mapInArrow(featurize, schema)


def _sparse_frequencies(texts: Texts) -> pa.Array:
    """Return each bucket's relative frequency within its n-gram family, in Spark's sparse vector layout."""
    flat_indices, frequencies = [], []
    for family_index, extract_ngrams in enumerate(_NGRAM_FAMILIES):
        text_indices, buckets = extract_ngrams(texts, _BUCKET_BITS)
        unique_indices, counts = np.unique(
            text_indices * _NUM_FEATURES + (family_index << _BUCKET_BITS) + buckets,
            return_counts=True,
        )
        flat_indices.append(unique_indices)
        frequencies.append(
            counts / np.bincount(text_indices)[unique_indices // _NUM_FEATURES]
        )
    order = np.argsort(np.concatenate(flat_indices))
    text_indices, feature_indices = np.divmod(
        np.concatenate(flat_indices)[order], _NUM_FEATURES
    )
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    return records(
        type=np.zeros(len(texts), np.int8),
        size=np.full(len(texts), _NUM_FEATURES, np.int32),
        indices=to_list_array(feature_indices.astype(np.int32), offsets),
        values=to_list_array(np.concatenate(frequencies)[order], offsets),
    )
