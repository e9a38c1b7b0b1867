"""Queries that apply each corpus operator to a full table in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tillhouse.llm.embedding_dedup import link_embeddings
from tillhouse.llm.frames import materialize
from tillhouse.llm.importance import select_positive_examples, resample
from tillhouse.llm.line_dedup import dedup_lines
from tillhouse.llm.main_text import extract_main_text
from tillhouse.llm.mixing import apply_mix, cycle_weights, plan_mix, source_targets
from tillhouse.llm.near_dedup import near_duplicate_classes
from tillhouse.llm.packing import pack
from tillhouse.llm.quality import apply_quality_rules, train_quality_model
from tillhouse.llm.secret_scan import (
    generate_labelled_samples,
    scan_secrets,
    train_randomness_model,
)
from tillhouse.llm.text_measures import with_size_and_quality
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.tokenizing import Vocabulary
from tillhouse.sources.feeds import get_feed_path

COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_LIMIT = 4096
PACKING_TOKENIZER = "word_bpe_49k.json"
SEPARATOR_ID = 1
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(get_feed_path(data_dir, name))


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample documents towards the positive examples, using the positive label rate as the sampling fraction."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    (fraction,) = (
        labels.filter(col("quality").isin(0, 1))
        .agg(coalesce(avg("quality"), lit(1.0)))
        .first()
    )
    return resample(docs, select_positive_examples(docs, labels), fraction)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context limit."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), Vocabulary.load(COUNTING_TOKENIZER)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_LIMIT).alias("over_limit"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts by kind, a digest of the pattern-matched spans, and all spans."""
    docs = read_table(spark, data_dir, "documents")

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(
        docs, train_randomness_model(generate_labelled_samples(docs))
    ).select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != "random")), 256
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets("random"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line in the corpus, exactly or within an edit distance of two."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = pack(
        read_table(spark, data_dir, "documents"),
        Vocabulary.load(PACKING_TOKENIZER),
        SEPARATOR_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and connected component, linking at a cosine similarity of at least 0.95."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate class, using five-word shingles and a similarity of at least 0.8."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base rule metrics, and whether it passes the rules and the quality classifier."""
    docs = read_table(spark, data_dir, "documents")
    scored = apply_quality_rules(
        docs, train_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_probability"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, cycling source weights through 5, 2 and 1."""
    sizes = with_size_and_quality(read_table(spark, data_dir, "documents"))
    sizes = materialize(sizes.select("doc_id", "source", "size", "quality"), "sizes")
    mixed = apply_mix(
        sizes,
        plan_mix(sizes, source_targets(sizes, cycle_weights(sizes, SOURCE_WEIGHTS))),
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )
