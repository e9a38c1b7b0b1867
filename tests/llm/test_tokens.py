import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.support import executed_plan, collect_rows
from tillhouse.llm.packing import assemble_sequences, pack
from tillhouse.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    packed_pieces,
    read_table,
    token_counts,
)
from tillhouse.llm.texts import Texts
from tillhouse.llm.token_counts import count_tokens, build_frequent_length_table
from tillhouse.llm.tokenizing import CachingEncoder, Vocabulary

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.'sA1é日\x00\x1c\x85\xa0▁́　Σİ",
    "  ",
    " ",
    "the",
    "<s>",
    "<|endoftext|>",
    "\U0001f600",
]


def reference_token_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    content, texts = Vocabulary.load(name).content, [text or "" for text in texts]
    if name.endswith(".model"):
        return SentencePieceProcessor(model_proto=content).encode(texts)
    return [
        encoding.ids
        for encoding in Tokenizer.from_buffer(content).encode_batch(
            texts, add_special_tokens=False
        )
    ]


@pytest.mark.parametrize(
    "name", [COUNTING_TOKENIZER, PACKING_TOKENIZER, "byte_bpe_50k.json"]
)
def test_encoder_with_small_cache_matches_reference_tokenizer(name):
    rng = random.Random(0)
    encoder = CachingEncoder(Vocabulary.load(name), slots=64, capacity=20_000)
    assert len(encoder.pre_tokens(Texts.of(pa.array(["one two.\nThree"])))[0]) == 3
    for _ in range(30):
        texts = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 12)))
            for _ in range(300)
        ]
        ids, sizes = encoder.ids(Texts.of(pa.array(texts)))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(sizes)[:-1])
        ] == reference_token_ids(name, texts)


def test_count_tokens_handles_edge_cases_without_shuffle(spark):
    counts_df = count_tokens(
        documents(spark, EDGE_CASE_ROWS, "n_tokens", "slots"),
        Vocabulary.load(COUNTING_TOKENIZER),
    )
    reference_ids = reference_token_ids(
        COUNTING_TOKENIZER, [text for _, text in EDGE_CASE_ROWS]
    )
    expected = [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(EDGE_CASE_ROWS, reference_ids)
    ]
    assert Counter(collect_rows(counts_df, "doc_id", "n_bytes", "n_tokens")) == Counter(
        expected
    )
    assert "Exchange" not in executed_plan(counts_df)


def test_broadcast_table_contains_frequent_pre_tokens(spark):
    vocabulary = Vocabulary.load(COUNTING_TOKENIZER)
    docs_df = documents(
        spark,
        [(seed, generate_text(seed, 20) + " unbelievably" * 5) for seed in range(4000)],
    ).coalesce(2)
    table = build_frequent_length_table(docs_df, vocabulary, slot_bits=6)
    encoder = CachingEncoder(vocabulary)
    spans, keys = encoder.pre_tokens(Texts.of(pa.array(["so unbelievably"])))
    assert table["length"][table["key"] == keys[1]].tolist() == [
        encoder.lengths(spans, keys)[1]
    ]


def test_packed_sequences_concatenate_documents_in_order(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS, "ids", "part", "offset")
    pieces_df = pack(docs_df, Vocabulary.load(PACKING_TOKENIZER), 1, 500)
    sequences = (
        assemble_sequences(pieces_df, 500, padding_id=7)
        .orderBy("sequence_id")
        .collect()
    )
    expected = [
        token
        for ids in reference_token_ids(
            PACKING_TOKENIZER, [text for _, text in EDGE_CASE_ROWS]
        )
        for token in [*ids, 1]
    ]
    padding = [7] * (-len(expected) % 500)
    assert (
        np.frombuffer(b"".join(row.ids for row in sequences), "<u4").tolist()
        == expected + padding
    )
    assert {row.n_tokens for row in sequences[:-1]} == {500}
    assert [tuple(boundary) for boundary in sequences[0].boundaries[:2]] == [
        (0, 1, 901, 0),
        (1, 1, 902, 0),
    ]


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    pieces_df = pack(
        documents(spark, [(1, ""), (2, None)]), Vocabulary.load(PACKING_TOKENIZER), 1
    )
    assert collect_rows(assemble_sequences(pieces_df), "ids") == [
        (np.array([1, 1], "<u4").tobytes(),)
    ]


def test_queries_match_reference_tokenizers(spark, tiny_dir):
    doc_ids, texts = zip(
        *collect_rows(read_table(spark, tiny_dir, "documents"), "doc_id", "text")
    )
    expected_counts = [
        (doc_id, len(ids), len(ids) > 4096)
        for doc_id, ids in zip(doc_ids, reference_token_ids(COUNTING_TOKENIZER, texts))
    ]
    assert (
        collect_rows(token_counts(spark, tiny_dir), "doc_id", "n_tokens", "over_limit")
        == expected_counts
    )

    token_ids_by_doc = dict(zip(doc_ids, reference_token_ids(PACKING_TOKENIZER, texts)))
    position = 0
    for piece in (
        packed_pieces(spark, tiny_dir).orderBy("sequence_id", "offset").collect()
    ):
        token_ids = np.array([*token_ids_by_doc[piece.doc_id], 1], "<u4")
        assert (piece.sequence_id, piece.offset, piece.doc_tokens) == (
            *divmod(position, 2048),
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        position += piece.length
    assert position == sum(
        len(token_ids) + 1 for token_ids in token_ids_by_doc.values()
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The input is intentionally invalid UTF-8.
    counts_df = count_tokens(
        spark.sql("SELECT CAST(X'6120FF' AS string) AS text"),
        Vocabulary.load(COUNTING_TOKENIZER),
    )
    assert collect_rows(counts_df, "n_tokens") == [
        (len(reference_token_ids(COUNTING_TOKENIZER, ["a \ufffd"])[0]),)
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(documents(spark, []), Vocabulary.load(COUNTING_TOKENIZER)).count()
        == 0
    )
    assert (
        pack(documents(spark, []), Vocabulary.load(PACKING_TOKENIZER), 1).count() == 0
    )
