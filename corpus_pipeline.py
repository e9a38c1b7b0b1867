"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the last return
only ``DOCUMENT_COLUMNS``. Empty input produces empty output, and ids, languages and sources may be null.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from tillhouse.llm.frames import materialize
from tillhouse.llm.line_dedup import dedup_lines, has_content
from tillhouse.llm.mixing import (
    apply_mix,
    cycle_weights,
    plan_mix,
    repeat_and_shuffle,
    source_targets,
)
from tillhouse.llm.near_dedup import drop_near_duplicates
from tillhouse.llm.packing import assemble_sequences, pack
from tillhouse.llm.quality import apply_quality_rules, train_quality_model
from tillhouse.llm.queries import (
    PACKING_TOKENIZER,
    SEPARATOR_ID,
    SOURCE_WEIGHTS,
    read_table,
)
from tillhouse.llm.text_measures import with_size_and_quality
from tillhouse.llm.tokenizing import Vocabulary
from tillhouse.session import build_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicate rows get the same result.

    The classifier is trained on the documents in ``sf_dir`` rather than ``docs``, because the labels refer to those.
    """
    model = train_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return (
        apply_quality_rules(docs.select(*DOCUMENT_COLUMNS), model)
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents reduced to whitespace and punctuation.

    Documents with no lines removed, including null or empty ones, are unchanged; ``n_chars`` is updated for the rest.
    """
    deduped_df = dedup_lines(docs.select(*DOCUMENT_COLUMNS))
    is_unchanged = col("n_removed") == 0
    filtered_df = deduped_df.filter(is_unchanged | has_content(col("text")))
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row in each cluster of exact and near duplicates. Texts without words form one cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight and shuffle them. Each appears up to three times, with its original id.

    Documents without words are excluded.
    """
    scored_df = with_size_and_quality(docs.select(*DOCUMENT_COLUMNS))
    sizes_df = materialize(
        scored_df.select("doc_id", "source", "size", "quality"), "sizes"
    )
    plan = plan_mix(
        sizes_df, source_targets(sizes_df, cycle_weights(sizes_df, SOURCE_WEIGHTS))
    )
    return repeat_and_shuffle(apply_mix(scored_df, plan)).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning the training sequence segments with their token ids and checksums.

    Each copy of a document is packed independently. A null or empty text yields only the separator token.
    """
    return pack(docs, Vocabulary.load(PACKING_TOKENIZER), SEPARATOR_ID).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline on the corpus given on the command line and write the training sequences."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument(
        "--master", help="such as local[*]; leave it out under spark-submit"
    )
    args = parser.parse_args()
    assemble_sequences(run(build_session(args.master), args.data_dir)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
