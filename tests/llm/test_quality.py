from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text, run_sql
from tests.support import executed_plan, collect_rows, collect_values
from tillhouse.llm.importance import select_positive_examples, resample
from tillhouse.llm.quality import (
    apply_quality_rules,
    platt_scaling,
    train_quality_model,
)
from tillhouse.llm.queries import importance_sample, quality_verdicts, read_table
from tillhouse.llm.sql import TEXT_MEASURES

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def generate_corrupted_text(seed: int) -> str:
    """Generate deliberately corrupted synthetic text."""
    return [
        generate_text(seed).replace(" ", " | "),
        generate_text(seed).upper().replace(" ", "!! "),
    ][seed % 8 // 4]


MIXED_ROWS = [
    (seed, generate_text(seed) if seed % 4 else generate_corrupted_text(seed))
    for seed in range(400)
]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_classifier_generalizes_to_unseen_documents(spark):
    docs = documents(spark, MIXED_ROWS, "label", "features")
    labels_df = labels(
        spark,
        [
            *((seed, int(seed % 4 > 0)) for seed in range(200)),
            (None, 1),
            (300, None),
            (301, 7),
        ],
    )
    result = apply_quality_rules(
        docs.filter("doc_id >= 200"),
        train_quality_model(docs, labels_df, max_examples=150),
    )
    assert collect_rows(result, "doc_id", "kept") == [
        (seed, seed % 4 > 0) for seed in range(200, 400)
    ]


def test_platt_scaling_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    margins = rng.normal(scale=6, size=5000)
    outcomes = rng.random(5000) < 1 / (1 + np.exp(-(0.3 * margins + 1)))
    assert platt_scaling(margins, outcomes) == pytest.approx((0.3, 1), rel=0.1)


def test_falls_back_to_base_rules_without_labels(spark):
    rows = [(1, "a b c\n \na b c\n \né#|"), (2, generate_text(2, 49))]
    rows += [
        (3, generate_text(3, 25) + " x" * 25),
        (4, generate_text(4, 25) + " x" * 26),
    ]
    docs = documents(spark, [*rows, *EDGE_CASE_ROWS], "kept", "N_WORDS")
    model = train_quality_model(docs, labels(spark, []))
    result = apply_quality_rules(docs, model)
    assert collect_rows(result.filter("doc_id IN (1, 901)"), *COUNT_COLUMNS) == [
        (0, 0, 0, 0, 0),
        (7, 9, 2, 1, 6),
    ]
    assert collect_values(result.filter("kept"), "doc_id") == [
        None,
        3,
        906,
        906,
        906,
        908,
    ]
    assert apply_quality_rules(documents(spark, []), model).count() == 0


def test_counts_match_reference_sql(spark, data_dir):
    actual = collect_rows(
        quality_verdicts(spark, data_dir), "doc_id", *COUNT_COLUMNS, "base_failed"
    )
    assert actual == run_sql(TEXT_MEASURES, data_dir, "documents")


def test_resampling_prefers_documents_similar_to_held_out_target(spark):
    target = documents(
        spark, [(seed, generate_text(seed)) for seed in range(1000, 1400)]
    )
    sample = resample(documents(spark, MIXED_ROWS), target, 0.5)
    sampled_ids = collect_values(sample.filter("kept"), "doc_id")
    assert len(sampled_ids) == 200 and all(doc_id % 4 for doc_id in sampled_ids)
    assert collect_rows(
        resample(documents(spark, MIXED_ROWS).repartition(5), target, 0.5)
    ) == collect_rows(sample)


def test_selects_positive_examples_up_to_max_examples(spark):
    labels_df = labels(spark, [(seed, seed % 2) for seed in range(100)])
    target = select_positive_examples(
        documents(spark, MIXED_ROWS), labels_df, max_examples=30
    )
    assert [doc_id % 2 for doc_id in collect_values(target, "doc_id")] == [1] * 30
    assert "BroadcastHashJoin" in executed_plan(target)


def test_resampling_handles_edge_case_rows_with_empty_target(spark):
    empty_df = documents(spark, [])
    sample = resample(
        documents(spark, EDGE_CASE_ROWS, "rank", "log_weight"), empty_df, 0.3
    )
    assert Counter(collect_values(sample, "doc_id")) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert collect_rows(sample, "rank", "log_weight", "kept") == [
        (rank, 0, rank <= 3) for rank in range(1, 11)
    ]
    assert resample(empty_df, empty_df, 0.5).count() == 0


def test_importance_sample_agrees_with_quality_labels(spark, data_dir):
    labelled_df = importance_sample(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(collect_rows(labelled_df, "quality", "kept"))
    assert (
        confusion_matrix[0, True] + confusion_matrix[1, False]
        <= 0.03 * confusion_matrix.total()
    )
