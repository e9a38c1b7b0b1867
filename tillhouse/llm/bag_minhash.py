"""MinHash signatures for shingle multisets, based on Ertl, "BagMinHash" (2018).

Each shingle has one Poisson process per weight level, and a document uses the levels up to the shingle's count. Each
point is assigned to one signature slot, which keeps the point with the earliest arrival time. Two documents match in a
slot if and only if the earliest point of their union belongs to both, which happens with probability equal to their
weighted Jaccard similarity.

Levels are grouped into the ranges 1, 2, 3-4, 5-8 and so on. One process covers a whole range and assigns each point to
one of its levels, so a count of one million needs only 21 processes. A process stops once its arrival time exceeds the
current minimum in every slot.
"""

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.texts import GOLDEN_RATIO_64, Texts, boundaries, mix64, concat_ranges

_SLOT_BITS = np.uint64(24)
_SLOT_MASK = np.uint64((1 << 24) - 1)
_TIME_STEPS = float(1 << 40)
_MAX_POINTS_PER_BATCH = 128


@dataclass(frozen=True)
class Bags:
    """Distinct shingles and their counts per document. Entries for document ``i`` start at offset ``bounds[i]``."""

    shingles: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, shingle_size: int) -> "Bags":
        """Build bags of ``shingle_size``-word shingles. A shorter, non-empty document becomes a single shingle."""
        words = texts.words()
        window_starts, shingles = words.windows(shingle_size)
        lengths = np.diff(words.bounds)
        short_docs = np.flatnonzero((lengths > 0) & (lengths < shingle_size))
        positions = concat_ranges(np.zeros_like(short_docs), lengths[short_docs]).view(
            np.uint64
        )
        hashes = mix64(
            words[concat_ranges(words.bounds[short_docs], lengths[short_docs])].hashes()
            + positions * GOLDEN_RATIO_64
        )
        shingles = np.concatenate(
            [shingles, np.add.reduceat(hashes, boundaries(lengths[short_docs])[:-1])]
        )
        doc_idx = np.concatenate([words.owners[window_starts], short_docs])

        order = np.argsort(shingles)
        order = order[
            np.argsort(
                doc_idx[order].astype(np.min_scalar_type(len(texts))), kind="stable"
            )
        ]
        shingles = shingles[order]
        doc_idx = doc_idx[order]
        run_starts = np.flatnonzero(
            (np.diff(shingles, prepend=np.uint64(0)) != 0)
            | (np.diff(doc_idx, prepend=-1) != 0)
        )
        bounds = np.searchsorted(doc_idx[run_starts], np.arange(len(texts) + 1))
        return cls(shingles[run_starts], np.diff(run_starts, append=len(order)), bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def sizes(self) -> np.ndarray:
        """Return the number of shingles in each document, including duplicates."""
        return np.diff(boundaries(self.counts)[self.bounds])

    def fingerprints(self, seed: int) -> np.ndarray:
        """Return a 64-bit hash of each bag's shingles and counts."""
        prefix_sums = np.cumsum(
            mix64(mix64(self.shingles + np.uint64(seed)) + self.counts.view(np.uint64))
        )
        return np.diff(
            np.concatenate([np.zeros(1, np.uint64), prefix_sums])[self.bounds]
        ).view(np.int64)


def signatures(bags: Bags, num_slots: int) -> np.ndarray:
    """Compute each bag's signature: the hash of the earliest point in each slot. Empty bags get all zeros."""
    num_ranges = np.frexp(bags.counts - 1)[1].astype(np.int64) + 1
    shingle_idx = np.repeat(np.arange(len(num_ranges)), num_ranges)
    range_idx = concat_ranges(np.zeros_like(num_ranges), num_ranges)
    lower_bounds = (1 << range_idx) >> 1
    rates = np.maximum(lower_bounds, 1)
    weights = bags.counts[shingle_idx] - lower_bounds
    doc_idx = np.repeat(np.arange(len(bags)), np.diff(bags.bounds))[shingle_idx]
    seeds = mix64(bags.shingles[shingle_idx] + range_idx.view(np.uint64))

    min_times = np.full(len(bags) * num_slots, np.inf)
    slot_hashes = np.zeros(len(bags) * num_slots, np.uint64)
    last_times, num_drawn = np.zeros(len(seeds)), 0
    while len(seeds):
        batch_size = min(max(num_drawn // 2, 1), _MAX_POINTS_PER_BATCH)
        points = mix64(
            seeds
            + np.arange(num_drawn + 1, num_drawn + batch_size + 1, dtype=np.uint64)[
                :, None
            ]
            * GOLDEN_RATIO_64
        )
        times = (
            np.log(_TIME_STEPS / ((points >> _SLOT_BITS).view(np.int64) + 0.5)) / rates
        )
        for step_times in times:
            step_times += last_times
            last_times = step_times
        last_times, num_drawn = last_times.copy(), num_drawn + batch_size

        partial_idx = np.flatnonzero(weights < rates)
        exceeds_weight = (
            mix64(points[:, partial_idx]).view(np.int64) & (rates[partial_idx] - 1)
            >= weights[partial_idx]
        )
        times[:, partial_idx] = np.where(exceeds_weight, np.inf, times[:, partial_idx])
        slot_idx = doc_idx * num_slots + (
            (points & _SLOT_MASK) * np.uint64(num_slots) >> _SLOT_BITS
        ).view(np.int64)
        slot_idx, times = slot_idx.ravel(), times.ravel()
        np.minimum.at(min_times, slot_idx, times)
        min_idx = np.flatnonzero(min_times[slot_idx] == times)
        slot_hashes[slot_idx[min_idx]] = points.ravel()[min_idx]

        active_idx = np.flatnonzero(
            last_times < min_times.reshape(-1, num_slots).max(axis=1)[doc_idx]
        )
        seeds, last_times, doc_idx, rates, weights = (
            values[active_idx]
            for values in (seeds, last_times, doc_idx, rates, weights)
        )
    return slot_hashes.reshape(-1, num_slots)


def band_keys(bags: Bags, num_bands: int, rows_per_band: int) -> np.ndarray:
    """Hash each bag's signature into LSH band keys. Slot order can be ignored, as a point's hash determines its slot."""
    return (
        mix64(signatures(bags, num_bands * rows_per_band))
        .reshape(-1, num_bands, rows_per_band)
        .sum(axis=2)
        .view(np.int64)
    )
