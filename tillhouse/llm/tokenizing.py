"""Caching tokenizers that encode each distinct pre-token once.

A pre-token is a word with its leading whitespace. Common tokenizers never merge across that boundary, so a text's token
ids are the concatenated ids of its pre-tokens, and nearly all of them can be read from a cache instead of computed.
"""

import os
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillhouse.llm.texts import Spans, Texts, boundaries, byte_set, concat_ranges

Encode = Callable[[list[str]], list[list[int]]]

# Non-ASCII characters that some tokenizers treat as whitespace. Text is never split directly after one.
_MULTIBYTE_SPACES = (
    "\x85\xa0\u1680\u180e\u2028\u2029\u202f\u205f\u2581\u3000"
    + "".join(map(chr, range(0x2000, 0x200B)))
)
_ENDS_MULTIBYTE_SPACE = np.isin(
    np.arange(1 << 16),
    [int.from_bytes(space.encode()[-2:]) for space in _MULTIBYTE_SPACES],
)

_PROBE_TEXT = " It's one of the   days, isn't it?\nYes.\n\n  In the year 2024:\r\n\t(a) über 日本語 <s> !\n"
_CACHE_SLOTS = 1 << 21
_CACHE_IDS = 1 << 23


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized with the job so that executors do not need the file."""

    is_sentencepiece: bool
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Load a SentencePiece ``.model`` or Hugging Face ``.json`` tokenizer file, by default from TOKENIZER_DIR."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in (".model", ".json"):
            raise ValueError(f"{name} is neither a .model nor a .json tokenizer")
        return cls(path.suffix == ".model", path.read_bytes())


class CachingEncoder:
    """A tokenizer with a fixed-size, direct-mapped cache of token ids, keyed by pre-token.

    Uses the finest split that matches the tokenizer's output on a probe text. If none does, whole texts are encoded.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        slots: int = _CACHE_SLOTS,
        capacity: int = _CACHE_IDS,
    ) -> None:
        loader = (
            _load_sentencepiece if vocabulary.is_sentencepiece else _load_hf_tokenizer
        )
        self._encode, separator_sets = loader(vocabulary.content)
        probe, (expected,) = Texts.of(pa.array([_PROBE_TEXT])), self._encode(
            [_PROBE_TEXT]
        )
        for seps, self._context in product((*separator_sets, b""), ("", "a")):
            self._separators = byte_set(seps)
            if self.encode(self.pre_tokens(probe)[0])[0].tolist() == expected:
                break
        self._keys = np.zeros(slots, np.uint64)
        self._places = np.zeros((slots, 2), np.int32)
        self._ids = np.empty(capacity, "<u4")
        self._capacity, self._used = capacity, 0

    def pre_tokens(self, texts: Texts) -> tuple[Spans, np.ndarray]:
        """Return the pre-tokens and their nonzero cache keys. A pre-token gets a distinct key when it starts a text."""
        data = texts.data
        split_mask = self._separators.take(data[1:]) & (data[:-1] > 0x20)
        multibyte = np.flatnonzero(split_mask & (data[:-1] > 0x7F))
        split_mask[multibyte] = ~_ENDS_MULTIBYTE_SPACE[
            data[multibyte - 1].astype(np.int64) << 8 | data[multibyte]
        ]
        spans = texts.cut(split_mask)
        keys = spans.hashes()
        first_spans = spans.bounds[:-1][np.diff(spans.bounds) > 0]
        keys[first_spans] = ~keys[first_spans]
        return spans, np.maximum(keys, np.uint64(1))

    def encode(self, spans: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per pre-token, bypassing the cache."""
        return self.encode_spelled(
            spans.strings(), np.isin(spans.starts, spans.texts.offsets)
        )

    def encode_spelled(
        self, strings: list[str], is_text_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode``, for strings. Non-initial pre-tokens get a dummy prefix if the tokenizer marks text start."""
        inputs = [
            text if is_start else self._context + text
            for text, is_start in zip(strings, is_text_start.tolist())
        ]
        *encoded, prefix_ids = self._encode([*inputs, self._context])
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        prefix_sizes = np.where(is_text_start, 0, len(prefix_ids))
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32, sizes.sum())
        return (
            ids[
                concat_ranges(
                    boundaries(sizes)[:-1] + prefix_sizes, sizes - prefix_sizes
                )
            ],
            sizes - prefix_sizes,
        )

    def lengths(self, spans: Spans, keys: np.ndarray) -> np.ndarray:
        """Return the token count of each pre-token."""
        return self._locate(spans, keys)[:, 1]

    def ids(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        spans, keys = self.pre_tokens(texts)
        starts, lengths = self._locate(spans, keys).T
        return self._ids[concat_ranges(starts, lengths)], spans.total(lengths)

    def _locate(self, spans: Spans, keys: np.ndarray) -> np.ndarray:
        """Encode any cache misses, then return the (start, length) of each pre-token's ids in the cache."""
        if self._used >= self._capacity:
            self._keys[:], self._used = 0, 0
        slots = slot_indices(keys, len(self._keys))
        locations = self._places.take(slots, axis=0)
        misses = np.flatnonzero(self._keys[slots] != keys)
        _, first_idx, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        to_insert = misses[first_idx]
        ids, lengths = self.encode(spans[to_insert])
        bounds = self._used + boundaries(lengths)
        if bounds[-1] > len(self._ids):
            self._ids = np.pad(self._ids, (0, bounds[-1] - len(self._ids)))
        self._ids[self._used : bounds[-1]] = ids
        locations[misses] = np.column_stack([bounds[:-1], lengths])[inverse]
        _, first_per_slot = np.unique(slots[to_insert], return_index=True)
        to_insert, self._used = to_insert[first_per_slot], bounds[-1]
        self._keys[slots[to_insert]], self._places[slots[to_insert]] = (
            keys[to_insert],
            locations[to_insert],
        )
        return locations


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: Vocabulary) -> CachingEncoder:
    """Return this Python worker's encoder, whose cache is reused across tasks."""
    return CachingEncoder(vocabulary)


def slot_indices(keys: np.ndarray, slots: int) -> np.ndarray:
    """Return the hash table slot of each key. ``slots`` must be a power of two."""
    return (keys & np.uint64(slots - 1)).view(np.int64)


def _load_sentencepiece(content: bytes) -> tuple[Encode, list[bytes]]:
    """Return an encode function and the separator sets that never follow a word within any of the model's pieces."""
    model = SentencePieceProcessor(model_proto=content)
    pieces = model.id_to_piece(list(range(model.vocab_size())))
    boundary_patterns = {b" \n": re.compile("[^▁]▁|\n"), b" ": re.compile("[^▁]▁")}
    separator_sets = [
        seps
        for seps, pattern in boundary_patterns.items()
        if not any(map(pattern.search, pieces))
    ]
    return lambda texts: model.encode(texts, num_threads=1), separator_sets


def _load_hf_tokenizer(content: bytes) -> tuple[Encode, list[bytes]]:
    """Return an encode function and the separator sets the pre-tokenizer splits on after words and punctuation."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def splits_at(seps: bytes) -> bool:
        probes = (
            f"{last_char}{separator}b"
            for last_char in "a1."
            for separator in seps.decode()
        )
        return all(
            tokenizer.pre_tokenizer.pre_tokenize_str(probe)[0][1] == (0, 1)
            for probe in probes
        )

    return encode, [
        seps for seps in (b" \n", b" ") if tokenizer.pre_tokenizer and splits_at(seps)
    ]
