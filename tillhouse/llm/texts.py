"""Vectorized splitting and hashing of texts stored in a single UTF-8 buffer."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_CHUNK_BYTES = 1 << 19
_CHUNK_TEXTS = 1024
_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def byte_set(members: bytes) -> np.ndarray:
    """Return a boolean lookup table, indexed by byte value, that is true for ``members``."""
    return np.isin(np.arange(256), list(members))


WHITE_SPACE = byte_set(b" \t\n\v\f\r")
CONTINUATION_BYTES = byte_set(bytes(range(0x80, 0xC0)))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def boundaries(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    bounds = boundaries(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


@dataclass(frozen=True)
class Texts:
    """A batch of texts. Text ``i`` is ``padded[offsets[i]:offsets[i + 1]]``; eight padding bytes end the buffer."""

    padded: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """Build a batch from an Arrow array, treating nulls as empty strings."""
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, content = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            content[offsets[0] : offsets[-1]].to_pybytes() + bytes(8),
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def data(self) -> np.ndarray:
        """The bytes of all texts, excluding padding."""
        return np.frombuffer(self.padded, np.uint8)[:-8]

    def cut(self, split_mask: np.ndarray) -> "Spans":
        """Split at text boundaries, and before byte ``i + 1`` wherever ``split_mask[i]`` is true."""
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[1:-1] = split_mask
        is_boundary[self.offsets] = True
        split_points = np.flatnonzero(is_boundary)
        return Spans(self, split_points[:-1], split_points[1:])

    def runs(self, class_by_byte: np.ndarray) -> "Spans":
        """Return the maximal runs of bytes of the same class, excluding class 0."""
        classes = class_by_byte.take(self.data)
        spans = self.cut(classes[1:] != classes[:-1])
        return spans[np.flatnonzero(classes[spans.starts])]

    def words(self) -> "Spans":
        """Split the texts into words on ASCII whitespace."""
        return self.runs(~WHITE_SPACE)

    def count(self, members: np.ndarray) -> np.ndarray:
        """Count the bytes of each text that belong to a byte set."""
        return np.diff(
            np.searchsorted(np.flatnonzero(members.take(self.data)), self.offsets)
        )


@dataclass(frozen=True)
class Spans:
    """Ordered, non-empty byte ranges within a batch of texts."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, index: np.ndarray) -> "Spans":
        return Spans(self.texts, self.starts[index], self.ends[index])

    @cached_property
    def bounds(self) -> np.ndarray:
        """Span offsets per text: text ``i`` contains spans ``bounds[i]:bounds[i + 1]``."""
        return np.searchsorted(self.starts, self.texts.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return np.repeat(np.arange(len(self.texts)), np.diff(self.bounds))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-span integer values by text."""
        return np.diff(boundaries(values)[self.bounds])

    def strings(self) -> list[str]:
        """Decode each span to a string."""
        content = self.texts.padded
        return [
            content[start:end].decode()
            for start, end in zip(self.starts.tolist(), self.ends.tolist())
        ]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span, reading eight bytes at a time."""
        u64_view = np.ndarray(
            len(self.texts.padded) - 7, "<u8", self.texts.padded, strides=1
        )
        sizes = self.ends - self.starts
        hashes = mix64(
            (u64_view[self.starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip"))
            + sizes.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_spans = np.flatnonzero(sizes > 8)
        n_extra_blocks = (sizes[long_spans] - 1) >> 3
        offsets = 8 * concat_ranges(np.ones_like(n_extra_blocks), n_extra_blocks)
        remaining = np.repeat(sizes[long_spans], n_extra_blocks) - offsets
        blocks = u64_view[
            np.repeat(self.starts[long_spans], n_extra_blocks) + offsets
        ] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
        hashes[long_spans] += np.add.reduceat(
            mix64(blocks - offsets.view(np.uint64) * GOLDEN_RATIO_64),
            boundaries(n_extra_blocks)[:-1],
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each sliding window of ``width`` spans within a single text."""
        hashes = self.hashes()
        n_windows = max(len(self) - width + 1, 0)
        window_hashes = hashes[:n_windows]
        for offset in range(1, width):
            window_hashes = (
                window_hashes * GOLDEN_RATIO_64 + hashes[offset : offset + n_windows]
            )
        window_starts = np.flatnonzero(
            self.owners[:n_windows] == self.owners[width - 1 :]
        )
        return window_starts, mix64(window_hashes[window_starts])


def iter_chunks(texts: pa.Array) -> Iterator[Texts]:
    """Yield chunks of whole texts, about half a megabyte each, to bound kernel memory usage."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    start = 0
    while start < len(texts):
        end = min(
            int(np.searchsorted(offsets, offsets[start] + _CHUNK_BYTES)),
            start + _CHUNK_TEXTS,
            len(texts),
        )
        yield Texts.of(texts[start:end])
        start = end


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Split the values at the given offsets into an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))
