"""Hashed n-gram features. Each extractor returns the text index and hash bucket of every n-gram occurrence."""

import string

import numpy as np

from tillhouse.llm.texts import (
    CONTINUATION_BYTES,
    GOLDEN_RATIO_64,
    WHITE_SPACE,
    Texts,
    byte_set,
)

Occurrences = tuple[np.ndarray, np.ndarray]

_TOKEN_KINDS = np.select(
    [WHITE_SPACE, byte_set(string.punctuation.encode())], [0, 1], 2
).astype(np.uint8)


def word_ngrams(texts: Texts, bits: int) -> Occurrences:
    """Hash token unigrams and bigrams, treating each run of punctuation as a separate token.

    A bigram's hash is the difference of its token hashes. All bigrams of a repeated token therefore share one bucket,
    so a model learns about word repetition in general rather than about each word it has seen repeated.
    """
    tokens = texts.runs(_TOKEN_KINDS)
    hashes = tokens.hashes()
    text_indices = tokens.owners
    bigram_starts = np.flatnonzero(text_indices[1:] == text_indices[:-1])
    hashes = np.concatenate([hashes, hashes[bigram_starts] - hashes[bigram_starts + 1]])
    return np.concatenate([text_indices, text_indices[bigram_starts]]), _buckets(
        hashes, bits
    )


def character_ngrams(texts: Texts, bits: int) -> Occurrences:
    """Hash character trigrams, including whitespace."""
    code_points = np.frombuffer(
        texts.data.tobytes().decode().encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    char_counts = np.diff(texts.offsets) - texts.count(CONTINUATION_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), char_counts)
    trigram_starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    trigrams = (
        code_points[:-2] << np.uint64(42)
        | code_points[1:-1] << np.uint64(21)
        | code_points[2:]
    )
    return text_indices[trigram_starts], _buckets(
        trigrams[trigram_starts] * GOLDEN_RATIO_64, bits
    )


def _buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).view(np.int64)
