import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tests.llm.samples import EDGE_CASE_ROWS, documents
from tests.support import collect_rows, collect_values
from tillhouse.llm.mixing import (
    apply_mix,
    cycle_weights,
    plan_mix,
    repeat_and_shuffle,
    source_targets,
)
from tillhouse.llm.queries import source_mix
from tillhouse.llm.text_measures import with_size_and_quality


def make_sized_docs(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id long, source string, size long, quality double"
    )


def run_mix(docs, budget_share=1.0):
    return apply_mix(
        docs,
        plan_mix(
            docs, source_targets(docs, cycle_weights(docs, (5, 2, 1)), budget_share)
        ),
    )


def test_redistributes_excess_until_no_target_exceeds_cap(spark):
    docs = make_sized_docs(
        spark,
        [(1, "B", 10, 1.0), (2, "a", 70, 1.0), (3, "é", 420, 1.0), (4, None, 500, 1.0)],
    )
    targets = dict(
        collect_rows(
            source_targets(docs, cycle_weights(docs, (5, 2, 1))), "source", "target"
        )
    )
    assert targets == pytest.approx(
        {"B": 30, "a": 210, "é": 760 / 6, None: 760 * 5 / 6}
    )


def test_allocates_full_epochs_then_samples_remainder_by_quality(spark):
    docs = make_sized_docs(
        spark,
        [(i, "a" if i < 1000 else "b", 10, 9.0 if i % 2 else 1.0) for i in range(3500)],
    )
    result = run_mix(docs)
    copy_stats_df = result.groupBy("source").agg(
        F.min("copies"), F.max("copies"), F.sum("copies")
    )
    assert collect_rows(copy_stats_df) == [("a", 2, 3, 2500), ("b", 0, 1, 1000)]
    assert (
        820 < result.filter("source = 'b' AND quality = 9 AND copies = 1").count() < 890
    )
    assert collect_rows(run_mix(docs.repartition(7))) == collect_rows(result)


def test_handles_nulls_and_ties(spark):
    rows = [
        (1, None, None, 1.0),
        (2, None, 0, 1.0),
        (None, None, 10, None),
        (3, None, 5, 1.0),
        (3, None, 5, 1.0),
    ]
    docs = make_sized_docs(spark, [*rows, (4, "empty", 0, 1.0)]).withColumns(
        {"key": lit(0), "target": lit("other")}
    )
    assert collect_rows(run_mix(docs, 0.5), "doc_id", "copies") == [
        (None, 0),
        (1, 0),
        (2, 0),
        (3, 1),
        (3, 1),
        (4, 0),
    ]
    assert run_mix(make_sized_docs(spark, [])).count() == 0


def test_source_of_identical_rows_does_not_exceed_target(spark):
    rows = [(1, "a", 10, 1.0)] * 300 + [(None, None, 10, None)] * 400
    docs = make_sized_docs(spark, rows).withColumns(
        {name: lit("other") for name in ("row", "number", "odd.name")}
    )
    result = run_mix(docs)
    totals = result.groupBy("source", "target").agg(
        count("*"), F.sum(col("size") * col("copies"))
    )
    assert set(collect_rows(totals)) == {
        ("a", 5000, 300, 5000),
        (None, 2000, 400, 2000),
    }
    assert result.columns == [*docs.columns, "source_size", "target", "copies"]


def test_sizes_and_copy_counts_for_edge_case_rows(spark):
    docs = with_size_and_quality(documents(spark, EDGE_CASE_ROWS, "size"))
    assert collect_values(docs.filter("doc_id IN (901, 903, 904, 908)"), "size") == [
        0,
        0,
        1,
        120_000,
    ]
    repeated_df = repeat_and_shuffle(docs.withColumn("copies", 904 - col("doc_id")))
    assert collect_values(repeated_df, "doc_id") == [901] * 3 + [902] * 2 + [903]


def test_each_source_is_within_half_a_document_of_target(spark, data_dir):
    totals = (
        source_mix(spark, data_dir)
        .groupBy("source", "target")
        .agg(F.sum("taken"), F.max("size"), F.sum("size"))
    )
    rows = totals.collect()
    assert all(
        abs(sampled_size - target) <= max_doc_size / 2
        for _, target, sampled_size, max_doc_size, _ in rows
    )
    assert sum(row[1] for row in rows) == pytest.approx(sum(row[4] for row in rows))
