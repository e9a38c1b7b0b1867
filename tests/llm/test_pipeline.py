from pyspark.sql.functions import length, lit

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_rows, collect_values
from tillhouse.llm.frames import materialize


def make_corpus(spark, rows):
    docs = documents(spark, rows, "kept", "size", "n_removed", "copies")
    null_string = lit(None).cast("string")
    return docs.withColumns(
        {
            "lang": null_string,
            "source": null_string,
            "n_chars": length("text").cast("long"),
        }
    )


def write_corpus(spark, docs, corpus_dir):
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_retains_expected_documents(spark, tmp_path):
    story = generate_text(1, 200)
    rows = [
        (1, story),
        (2, story),
        (3, f"Breaking news {story}"),
        (4, f"{generate_text(4)}\n{story}"),
        (5, "Too short."),
    ]
    docs = make_corpus(spark, rows)
    corpus_dir = write_corpus(spark, docs, tmp_path)
    ids_per_stage = []
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir), name)
        assert tuple(docs.columns) == DOCUMENT_COLUMNS
        ids_per_stage.append(collect_values(docs, "doc_id"))
    assert ids_per_stage == [[1, 2, 3, 4], [1, 3, 4], [1, 4], [1, 4]]
    assert collect_rows(docs.filter("doc_id = 4"), "text", "n_chars") == [
        (generate_text(4), len(generate_text(4)))
    ]


def test_fully_removes_exact_duplicates_with_short_lines(spark, tmp_path):
    with_footer = f"{generate_text(1, 200)}\nThe end."
    with_divider = f"{generate_text(2, 200)}\n* * *\n{generate_text(3, 200)}"
    docs = make_corpus(
        spark,
        [(1, with_footer), (2, with_footer), (3, with_divider), (4, with_divider)],
    )
    assert set(
        collect_values(run(spark, write_corpus(spark, docs, tmp_path)), "doc_id")
    ) == {1, 3}


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    docs = make_corpus(spark, EDGE_CASE_ROWS)
    corpus_dir = write_corpus(spark, docs, tmp_path)
    *filtered_dfs, packed_df = (stage(spark, docs, corpus_dir) for _, stage in STAGES)
    assert [df.count() for df in filtered_dfs] == [5, 10, 7, 7]
    assert packed_df.filter("start = 0").count() == len(EDGE_CASE_ROWS)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        run(spark, write_corpus(spark, make_corpus(spark, []), tmp_path)).count() == 0
    )
