"""Quality metrics for detecting text that is too short, repetitive or symbol-heavy."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.frames import with_struct_fields
from tillhouse.llm.texts import (
    CONTINUATION_BYTES,
    GOLDEN_RATIO_64,
    Spans,
    Texts,
    byte_set,
    records,
)
from tillhouse.llm.workers import apply_text_kernel

MEASURES_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

_SYMBOLS = byte_set(b"#*$%&|<>")
_NON_NEWLINE_BYTES = ~byte_set(b"\n")
_WINDOW_WORDS = 3
_MIN_QUALITY = 0.01


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """Compute the quality metrics for each text.

    ``word_chars`` counts the code points in words and ``n_symbols`` the characters ``#*$%&|<>``. ``n_dup_lines``
    counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words covered by a
    three-word window that occurs more than once in the text.
    """
    words = texts.words()
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": words.total(words.ends - words.starts)
        - texts.count(CONTINUATION_BYTES),
        "n_symbols": texts.count(_SYMBOLS),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": _count_repeated_words(words),
    }


def with_size_and_quality(docs: DataFrame) -> DataFrame:
    """Add ``size`` in words, and a ``quality`` weight: near 1 for prose, down to 0.01 for symbols and repetition."""

    def score_texts(texts: Texts) -> pa.Array:
        words = texts.words()
        sizes = np.diff(words.bounds)
        repeat_ratio, symbol_ratio = (
            counts / np.maximum(sizes, 1)
            for counts in (_count_repeated_words(words), texts.count(_SYMBOLS))
        )
        return records(
            size=sizes,
            quality=np.maximum((1 - repeat_ratio) * (1 - symbol_ratio), _MIN_QUALITY),
        )

    return with_struct_fields(
        docs,
        apply_text_kernel(docs.sparkSession, score_texts, "size long, quality double"),
    )


def _count_duplicate_lines(words: Spans) -> np.ndarray:
    lines = words.texts.runs(_NON_NEWLINE_BYTES)
    lines = lines[
        np.searchsorted(words.starts, lines.starts)
        < np.searchsorted(words.starts, lines.ends)
    ]
    _, duplicates = _duplicate_pairs(lines.hashes(), lines.owners)
    return np.bincount(lines.owners[duplicates], minlength=len(words.texts))


def _count_repeated_words(words: Spans) -> np.ndarray:
    window_starts, hashes = words.windows(_WINDOW_WORDS)
    repeated_starts = window_starts[
        np.concatenate(_duplicate_pairs(hashes, words.owners[window_starts]))
    ]
    is_repeated = np.zeros(len(words), bool)
    is_repeated[repeated_starts[:, None] + np.arange(_WINDOW_WORDS)] = True
    return words.total(is_repeated)


def _duplicate_pairs(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of duplicates within each text. ``n`` equal items form a chain of ``n - 1`` pairs."""
    keys = hashes + text_indices.view(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(keys)
    matches = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[matches], order[matches + 1]
