"""Exact near-duplicate detection for embeddings, using tiled int8 matrix multiplication.

Each unit vector ``x`` is quantised to ``x' = scale * codes`` with a known error ``e = |x - x'|``. By Cauchy-Schwarz the
cosine similarity of two vectors differs from ``x' . y'`` by at most ``e_x + e_y + e_x * e_y``. Only pairs whose upper
bound reaches the threshold are recomputed in double precision, so there are no false negatives or false positives.

Identical vectors are deduplicated first. The rest are hash-partitioned into blocks, so clusters cannot cause skew, and
each task multiplies a pair of blocks (a tile). It emits one row per linked vector rather than one per pair. As with any
exact all-pairs comparison, the compute cost is quadratic in the number of distinct vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from tillhouse.llm.forest import UnionFind
from tillhouse.llm.frames import materialize
from tillhouse.llm.workers import ship_library
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join

_FINGERPRINT_COLUMNS = ("high", "low")
_STRIP_ROWS = 128
_VALUES_PER_RECOMPUTE = 1 << 20
# Allows for floating-point rounding between the exact integer product and the threshold comparison.
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Quantised:
    """Double-precision vectors with their norms and their int8-quantised unit vectors."""

    exact: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        """Quantise finite, non-zero vectors. Scaling by a power of two is exact and keeps squares in range."""
        exact = vectors.astype(np.float64)
        exact = np.ldexp(exact, -np.frexp(np.abs(exact).max(axis=1))[1][:, None])
        norms = np.linalg.norm(exact, axis=1)
        unit_vectors = exact / norms[:, None]
        scales = np.abs(unit_vectors).max(axis=1) / 127
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        return cls(
            exact,
            norms,
            codes,
            scales,
            np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1),
        )

    def cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the double-precision cosine similarity for each pair of row indices."""
        return np.einsum("ij,ij->i", self.exact[left], self.exact[right]) / (
            self.norms[left] * self.norms[right]
        )


def link_embeddings(
    vectors: DataFrame, threshold: float = 0.95, block_rows: int = 8192
) -> DataFrame:
    """Link the rows (``vec_id``, ``embedding``) whose cosine similarity is at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (number of other rows linked directly), ``component_id`` (the
    minimum id in its connected component) and ``kept`` (whether the row has that id). Vectors that are null, empty or
    zero, or contain a null or non-finite element, are never linked, nor are vectors of different dimensions. Duplicate
    rows link to each other. A null id is the minimum only if its component has no other id. Each task holds two blocks
    of about ``block_rows`` vectors, at roughly 30 bytes per element.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    max_abs = greatest(F.abs(array_max("embedding")), F.abs(array_min("embedding")))
    is_valid = (max_abs > 0) & (max_abs < math.inf) & ~exists("embedding", isnull)
    hashed = vectors.select(
        "vec_id",
        "embedding",
        *(
            when(is_valid, xxhash64(lit(name), "embedding")).alias(name)
            for name in _FINGERPRINT_COLUMNS
        ),
    )
    distinct = (
        hashed.filter("high IS NOT NULL")
        .groupBy(*_FINGERPRINT_COLUMNS)
        .agg(
            first("embedding").alias("embedding"),
            count("*").alias("copies"),
            F.min("vec_id").alias("least_id"),
        )
    )
    distinct = materialize(
        distinct.withColumn("node", monotonically_increasing_id()), "distinct-vectors"
    )
    tile_links = materialize(
        _compare_tiles(
            distinct, threshold, max(math.ceil(distinct.count() / block_rows), 1)
        ),
        "tile-links",
    )

    nodes = lookup_join(
        distinct.drop("embedding"),
        tile_links.groupBy("node").agg(F.sum("links").alias("links")),
        ["node"],
    )
    nodes = lookup_join(
        nodes, connected_components(tile_links.select("node", "parent")), ["node"]
    )
    nodes = nodes.withColumn("root", coalesce("parent", "node"))
    nodes = lookup_join(
        nodes,
        nodes.groupBy("root").agg(F.min("least_id").alias("component_id")),
        ["root"],
    )
    component_id = coalesce("component_id", "vec_id")
    return lookup_join(hashed.drop("embedding"), nodes, _FINGERPRINT_COLUMNS).select(
        "vec_id",
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component_id.cast("long").alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _compare_tiles(distinct: DataFrame, threshold: float, num_blocks: int) -> DataFrame:
    """Return, per tile, each linked vector's link count and the minimum node of its component within that tile."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("block")
        vectors = Quantised.of(
            tile["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(tile), -1)
        )
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        lower_block = tile["lower"][0].as_py()
        upper_block = tile["upper"][0].as_py()
        split = (
            None
            if lower_block == upper_block
            else int(np.searchsorted(tile["block"].to_numpy(), upper_block))
        )
        link_counts = np.zeros(len(tile), np.int64)
        union_find = UnionFind(len(tile))
        for left, right in _candidate_pairs(vectors, split, threshold):
            is_match = vectors.cosines(left, right) >= threshold
            left, right = left[is_match], right[is_match]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            union_find.link(left, right)
        return pa.table(
            {"node": nodes, "links": link_counts, "parent": nodes[union_find.roots]}
        ).filter(link_counts > 0)

    ship_library(distinct.sparkSession)
    bucketed = distinct.select(
        "node", "copies", "embedding", pmod("high", lit(num_blocks)).alias("block")
    )
    replicated = bucketed.withColumn(
        "other", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    tile_key = {
        "lower": least("block", "other"),
        "upper": greatest("block", "other"),
        "size": size("embedding"),
    }
    tiles = replicated.withColumns(tile_key).drop("other").groupBy(*tile_key)
    return tiles.applyInArrow(compare_tile, "node long, links long, parent long")


def _candidate_pairs(
    vectors: Quantised, split: int | None, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs that may reach the threshold. If ``split`` is set, only pair rows across it.

    NumPy has no fast integer matrix multiplication, so the codes are multiplied as floats wide enough to stay exact.
    """
    num_rows, num_dims = vectors.codes.shape
    codes = vectors.codes.astype(
        np.float32 if num_dims * 127**2 < 2**24 else np.float64
    )
    scales = vectors.scales.astype(codes.dtype)
    errors = vectors.errors
    row_thresholds = (
        threshold - _ROUNDING_TOLERANCE - errors - errors.max() * (1 + errors)
    ) / vectors.scales
    batch_size = max(_VALUES_PER_RECOMPUTE // num_dims, 1)
    left_end = num_rows if split is None else split
    for start in range(0, left_end, _STRIP_ROWS):
        end = min(start + _STRIP_ROWS, left_end)
        right_start = start if split is None else split
        products = codes[start:end] @ codes[right_start:].T
        products *= scales[right_start:]
        if split is None:
            products[np.tril_indices(end - start)] = -np.inf
        candidates = np.flatnonzero(
            products.max(axis=1, initial=-np.inf) >= row_thresholds[start:end]
        )
        row_idx = start + candidates[:, None]
        upper_bounds = (
            products[candidates] * vectors.scales[row_idx]
            + errors[row_idx]
            + errors[right_start:] * (1 + errors[row_idx])
        )
        left, right = np.nonzero(upper_bounds >= threshold - _ROUNDING_TOLERANCE)
        for i in range(0, len(left), batch_size):
            yield start + candidates[left[i : i + batch_size]], right_start + right[
                i : i + batch_size
            ]
