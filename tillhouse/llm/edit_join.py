"""Expressions for edit-distance similarity joins. An edit inserts, deletes or substitutes one code point.

Candidate generation follows Li et al., "Pass-Join" (2011): if a string is split into ``max_edits + 1`` segments, at
least one segment is unchanged after ``max_edits`` edits.
"""

import operator
import string
from functools import reduce
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_count,
    call_function,
    coalesce,
    flatten,
    floor,
    get,
    greatest,
    lit,
    log2,
    regexp_replace,
    shiftleft,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.frames import let

# The automaton state in ``within_edit_distance`` must fit into 64 bits.
MAX_SUPPORTED_EDITS = 4

_SYMBOLS = string.digits + string.ascii_letters
_GROUPS_PER_PROJECTION = 3


def segment_keys(text: Column, length: Column, max_edits: int) -> Column:
    """Return substring hashes to join on: ``max_edits + 1`` index keys, followed by the probe-only keys.

    If two strings are within ``max_edits``, each has an index key among the keys of the other. Similar lengths share a
    segment width, so a string usually probes one index rather than one per length. The last segment is anchored to the
    end of the string and never shifts. If it is edited, some segment ``i`` is unchanged and preceded by at most ``i``
    edits, so only those shifts are probed.
    """
    probe_shifts = [
        (segment, shift)
        for segment in range(max_edits)
        for shift in range(-segment, segment + 1)
        if shift
    ]

    def keys_for_width(width: Column) -> Column:
        starts = [(segment, segment * width + 1) for segment in range(max_edits)] + [
            (max_edits, length - width + 1)
        ]
        starts += [
            (segment, segment * width + 1 + shift) for segment, shift in probe_shifts
        ]
        return array(
            *(
                xxhash64(lit(segment), width, text.substr(start, width))
                for segment, start in starts
            )
        )

    length_deltas = sorted(range(-max_edits, max_edits + 1), key=abs)
    widths = array_distinct(
        array(*(_segment_width(length + delta, max_edits) for delta in length_deltas))
    )
    return flatten(transform(widths, keys_for_width))


def sketch(text: Column) -> Column:
    """Build a compact signature of a string that changes by a bounded amount per edit.

    ``singles`` and ``pairs`` are bitmasks holding the count parity of its hashed character unigrams and bigrams.
    """

    def parity_mask(values: Column) -> Column:
        return aggregate(
            values, _long(0), lambda bits, value: bits.bitwiseXOR(_bit(value))
        )

    def build_sketch(code_points: Column) -> Column:
        bigram_hashes = transform(
            code_points, lambda code, index: F.hash(code, get(code_points, index + 1))
        )
        return struct(
            size(code_points).alias("size"),
            parity_mask(code_points).alias("singles"),
            parity_mask(bigram_hashes).alias("pairs"),
        )

    return let(_code_points(text), build_sketch)


def passes_sketch_filter(left: Column, right: Column, max_edits: int) -> Column:
    """Cheaply prefilter a pair by its sketches. Pairs within ``max_edits`` always pass."""
    length_diff = F.abs(left["size"] - right["size"])
    return (
        (length_diff <= max_edits)
        & (
            bit_count(left.singles.bitwiseXOR(right.singles)) + length_diff
            <= 2 * max_edits
        )
        & (bit_count(left.pairs.bitwiseXOR(right.pairs)) + length_diff <= 4 * max_edits)
    )


def projections(text: Column, max_edits: int) -> Column:
    """Hash a string's projections onto subsets of the alphabet. Strings within ``max_edits`` share at least one hash.

    The alphabet is partitioned into groups, and each edit affects at most two. At least three groups are unaffected, so
    both strings have the same projection onto them. For unrelated strings, the collision probability falls exponentially
    with the number of differing characters, regardless of their positions or how much other text the strings share.
    """
    num_groups = 2 * max_edits + _GROUPS_PER_PROJECTION
    subsets = [
        "".join(groups)
        for groups in combinations(
            (_SYMBOLS[i::num_groups] for i in range(num_groups)), _GROUPS_PER_PROJECTION
        )
    ]

    def hash_projections(encoded: Column) -> Column:
        return array(
            *(
                xxhash64(lit(subset), regexp_replace(encoded, f"[^{subset}]+", ""))
                for subset in subsets
            )
        )

    symbols = transform(
        _code_points(text), lambda code: split(lit(_SYMBOLS), "")[code % len(_SYMBOLS)]
    )
    return let(array_join(symbols, ""), hash_projections)


def within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether the edit distance is at most ``max_edits``, using a banded bit-parallel automaton.

    The state is a single integer with one row of bits per edit count and one bit per diagonal in each row. A bit is set
    if the consumed prefix of ``right`` can be edited into a prefix of ``left`` that is longer by the diagonal's offset.
    Each character updates all bits at once, so the cost is linear in the string length.
    """
    band = range(-max_edits, max_edits + 1)
    row_width = len(band) + 1
    diagonal_masks = {
        shift: sum(
            1 << edits * row_width + max_edits + shift
            for edits in range(abs(shift), max_edits + 1)
        )
        for shift in band
    }
    state_mask = _long(sum(diagonal_masks.values()))

    def bitwise_or(masks) -> Column:
        return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)

    def apply_deletions(state: Column) -> Column:
        return bitwise_or(
            shiftleft(state, count * (row_width + 1)) for count in range(max_edits + 1)
        )

    def run_automaton(strings: Column) -> Column:
        pattern, text = strings[0], strings[1]

        def advance(state: Column, index: Column) -> Column:
            match_masks = (
                when(get(pattern, index + shift) == text[index], _long(mask)).otherwise(
                    0
                )
                for shift, mask in diagonal_masks.items()
            )
            matched = apply_deletions(state).bitwiseAND(
                reduce(operator.add, match_masks)
            )
            substituted = shiftleft(state, row_width)
            inserted = shiftleft(state, row_width - 1)
            return when(state == 0, state).otherwise(
                bitwise_or([matched, substituted, inserted]).bitwiseAND(state_mask)
            )

        final_state = aggregate(
            transform(text, lambda _, index: index),
            _long(1 << max_edits),
            advance,
            apply_deletions,
        )
        accept_mask = get(
            array(*map(_long, diagonal_masks.values())),
            size(pattern) - size(text) + max_edits,
        )
        return coalesce(final_state.bitwiseAND(accept_mask) != 0, lit(False))

    return let(array(_code_points(left), _code_points(right)), run_automaton)


def _segment_width(length: Column, max_edits: int) -> Column:
    """Return ``length / (max_edits + 1)``, rounded down to its three most significant bits."""
    width = greatest(floor(length / (max_edits + 1)), lit(0)).cast("int")
    dropped_bits = greatest(floor(log2(width + 0.5)).cast("int") - 2, lit(0))
    return call_function(
        "shiftleft", call_function("shiftright", width, dropped_bits), dropped_bits
    )


def _code_points(text: Column) -> Column:
    return when(text == "", array()).otherwise(
        transform(split(text, ""), lambda character: F.ascii(character))
    )


def _long(value: int) -> Column:
    return lit(value).cast("long")


def _bit(position: Column) -> Column:
    """Return a mask with only the bit at ``position`` (modulo 64) set."""
    return call_function("shiftleft", _long(1), position)
