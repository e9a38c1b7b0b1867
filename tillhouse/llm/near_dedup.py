"""Near-duplicate document clustering using BagMinHash LSH bands and exact multiset overlap.

Documents with identical shingle bags are merged first. The rest are candidates if they share a band. Candidate pairs
are never materialized as rows. Instead, documents are partitioned into blocks of bounded size, co-locating those with
common bands, and each task verifies the candidates within a tile of one or two blocks:

1. Each block is compared with itself and a small sample from adjacent blocks in its neighbourhood. This connects a
   cluster of close duplicates of any size in linear work.
2. Two blocks are compared only if they share a band whose documents are not yet connected. No matches are lost.
3. Pages generated from one template share bands without matching, which would require comparing all their blocks. A
   band that spans many blocks is therefore split by its documents' rarest shingles, which also loses no matches.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.bag_minhash import Bags, band_keys
from tillhouse.llm.forest import UnionFind
from tillhouse.llm.frames import (
    row_hash,
    unique_column_name,
    materialize,
    with_struct_fields,
)
from tillhouse.llm.prefix_filter import rare_shingle_keys, reach
from tillhouse.llm.texts import Texts, boundaries, to_list_array, concat_ranges, records
from tillhouse.llm.workers import apply_text_kernel
from tillhouse.operators.components import connected_components
from tillhouse.operators.dedup import first_per_key
from tillhouse.operators.joins import lookup_join

_DOCUMENT_KEY = ("doc_id", "row_hash")
_FINGERPRINT_COLUMNS = ("high", "low")
_CROSS_BLOCK_SAMPLE_INTERVAL = 16
# Fixed cost added to each document's shingle count when sizing blocks, to bound the number of short documents per block.
_DOCUMENT_OVERHEAD = 200


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    A pair with similarity ``s`` shares a band with probability ``1 - (1 - s ** rows) ** bands``. With the defaults, one
    pair in 16,000 is missed at 0.8, and one in four million at 0.85. ``block_shingles`` and ``crowd_blocks`` (the
    number of blocks above which a band is split) affect only performance, not results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 6
    block_shingles: int = 400_000
    crowd_blocks: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, not {self.threshold}"
            )


def near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster's smallest id), ``class_size`` and ``kept`` for each input row.

    Documents match if the weighted Jaccard similarity of their word shingles is at least the threshold, and clusters
    are the connected components of the matches. A text shorter than one shingle only matches texts with the same words,
    and all texts without words form one cluster. The smallest id in each cluster is kept (nulls last), with ties broken
    by a hash of the text. Rows with the same id and text get the same result.
    """
    return _cluster_documents(docs, config).drop("row_hash")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_classes`` cluster, even if that row has exact duplicates."""
    hash_col = unique_column_name(docs, "row_hash")
    canonical_keys = materialize(
        _cluster_documents(docs, config)
        .filter("kept")
        .select(*_DOCUMENT_KEY)
        .distinct(),
        "kept-documents",
    )
    deduplicated = first_per_key(
        docs.withColumn(hash_col, row_hash()), [hash_col, "doc_id"], [hash_col]
    )
    return lookup_join(
        deduplicated,
        canonical_keys,
        {hash_col: "row_hash", "doc_id": "doc_id"},
        "semi",
        nulls_match=True,
    ).drop(hash_col)


def _cluster_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    texts = docs.select("doc_id", row_hash().alias("row_hash"), "text")
    signatures = materialize(_with_signatures(texts, config), "signatures")
    distinct_bags = first_per_key(
        signatures, _FINGERPRINT_COLUMNS, _DOCUMENT_KEY
    ).withColumn("node", monotonically_increasing_id())
    distinct_bags = materialize(distinct_bags, "distinct-bags")
    memberships = materialize(_shared_bands(distinct_bags), "shared-bands")
    blocks = materialize(_assign_blocks(memberships, config.block_shingles), "blocks")
    candidates = lookup_join(
        blocks, distinct_bags.select("node", "bands", *_DOCUMENT_KEY), ["node"], "inner"
    )
    candidates = lookup_join(
        texts, candidates, _DOCUMENT_KEY, "inner", nulls_match=True
    ).drop(*_DOCUMENT_KEY)
    candidates = materialize(
        first_per_key(candidates, ["node"], ["node"]), "candidate-texts"
    )

    within_block_components = connected_components(
        _verify_candidates(_within_block_tiles(candidates), config)
    )
    assignments = materialize(
        _relabel_components(
            blocks.select("node", "block", col("node").alias("component")),
            within_block_components,
        ),
        "standing",
    )
    keys = materialize(
        _unresolved_keys(memberships, assignments, candidates, config), "open-keys"
    )
    cross_block_components = connected_components(
        _verify_candidates(_cross_block_tiles(keys, candidates), config)
    )

    nodes = distinct_bags.select(*_FINGERPRINT_COLUMNS, col("node").alias("component"))
    members = lookup_join(
        signatures.select(*_DOCUMENT_KEY, *_FINGERPRINT_COLUMNS),
        _relabel_components(
            _relabel_components(nodes, within_block_components), cross_block_components
        ),
        _FINGERPRINT_COLUMNS,
    )
    return _assign_class_ids(
        materialize(members.drop(*_FINGERPRINT_COLUMNS), "members")
    )


def _with_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_signatures(chunk: Texts) -> pa.Array:
        bags = Bags.of(chunk, config.shingle_words)
        keys = band_keys(bags, config.bands, config.rows)
        bands = to_list_array(keys.ravel(), np.arange(len(bags) + 1) * config.bands)
        return records(
            high=bags.fingerprints(1),
            low=bags.fingerprints(2),
            shingles=bags.sizes(),
            bands=bands,
        )

    signature = apply_text_kernel(
        texts.sparkSession,
        compute_signatures,
        "high long, low long, shingles long, bands array<long>",
    )
    return with_struct_fields(texts, signature).drop("text")


def _shared_bands(distinct_bags: DataFrame) -> DataFrame:
    """Return one row per node and band it shares with another node, with the band's smallest node as ``leader``."""
    node_bands = distinct_bags.select(
        "node", "shingles", explode("bands").alias("band")
    )
    band_stats = node_bands.groupBy("band").agg(
        F.min("node").alias("leader"), count("*").alias("nodes")
    )
    return lookup_join(
        node_bands, band_stats.filter("nodes > 1").drop("nodes"), ["band"], "inner"
    )


def _assign_blocks(memberships: DataFrame, block_shingles: int) -> DataFrame:
    """Assign each node a ``block``, and sampled nodes a second block, ``visit``, to link a neighbourhood as a tree.

    A node's neighbourhood is identified by the smallest node within two hops. The assignment affects only performance.
    """
    leaders = memberships.groupBy("node", "shingles").agg(
        F.min("leader").alias("leader")
    )
    with_anchors = lookup_join(
        leaders,
        leaders.select("node", col("leader").alias("anchor")),
        {"leader": "node"},
    )
    num_blocks = ceil(F.sum(col("shingles") + _DOCUMENT_OVERHEAD) / block_shingles)
    with_block_counts = lookup_join(
        with_anchors,
        with_anchors.groupBy("anchor").agg(num_blocks.alias("blocks")),
        ["anchor"],
    )
    block_number = pmod(xxhash64("node"), "blocks") + 1
    is_sampled = (block_number > 1) & (
        pmod(F.hash("node"), lit(_CROSS_BLOCK_SAMPLE_INTERVAL)) == 0
    )
    return with_block_counts.select(
        "node",
        xxhash64("anchor", block_number).alias("block"),
        when(is_sampled, xxhash64("anchor", shiftright(block_number, 1))).alias(
            "visit"
        ),
    )


def _within_block_tiles(candidates: DataFrame) -> DataFrame:
    tile = explode(array_compact(array("block", "visit"))).alias("tile")
    return candidates.select(
        tile, col("node").alias("component"), col("node").alias("side"), "bands", "text"
    )


def _unresolved_keys(
    memberships: DataFrame,
    assignments: DataFrame,
    candidates: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return the join keys that may still yield matches: unresolved bands, or rare shingles for skewed bands."""
    node_bands = lookup_join(
        memberships.select("node", "shingles", col("band").alias("key")),
        assignments,
        ["node"],
        "inner",
    )
    spans_components = F.min("component") < F.max("component")
    band_stats = node_bands.groupBy("key").agg(
        count_distinct("block").alias("blocks"), spans_components.alias("is_mixed")
    )
    unresolved = materialize(
        lookup_join(
            node_bands, band_stats.filter("blocks > 1 AND is_mixed"), ["key"], "inner"
        ),
        "open-bands",
    )
    is_skewed = col("blocks") > config.crowd_blocks
    skewed_candidates = lookup_join(
        candidates,
        unresolved.filter(is_skewed).select("node", "shingles").distinct(),
        ["node"],
        "inner",
    )
    rare_keys = lookup_join(
        rare_shingle_keys(skewed_candidates, config.threshold, config.shingle_words),
        assignments,
        ["node"],
        "inner",
    )
    size = col("shingles")
    bands = unresolved.filter(~is_skewed).withColumn(
        "reach", reach(size, size, config.threshold)
    )
    return rare_keys.union(bands.select(*rare_keys.columns))


def _cross_block_tiles(keys: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pair each node with every other block where it shares a key with a size-compatible node of another component.

    The node with the fewest shingles for a key passes the most size bounds. Its component is aggregated separately from
    the rest of a block, so that a few large outliers do not cause that whole component to be replicated to their block.
    """
    key_bounds = keys.groupBy("key").agg(
        F.min(struct("shingles", "component")).alias("smallest"),
        F.max("reach").alias("farthest"),
    )
    eligible = lookup_join(keys, key_bounds, ["key"], "inner").filter(
        "smallest.shingles <= reach AND shingles <= farthest"
    )
    eligible = eligible.withColumn(
        "with_smallest", expr("component = smallest.component")
    )
    block_stats = eligible.groupBy(
        "key", col("block").alias("other"), "with_smallest"
    ).agg(
        F.min("component").alias("least"),
        F.max("component").alias("greatest"),
        F.min("shingles").alias("fewest"),
        F.max("reach").alias("farthest"),
    )
    is_unresolved = (F.min("other") < F.max("other")) & (
        F.min("least") < F.max("greatest")
    )
    block_stats = lookup_join(
        block_stats,
        block_stats.groupBy("key").agg(is_unresolved.alias("open")).filter("open"),
        ["key"],
        "semi",
    )
    needs_comparison = expr(
        "block != other AND NOT (component = least AND component = greatest)"
    )
    is_size_compatible = expr("fewest <= reach AND shingles <= farthest")
    tile = xxhash64(least("block", "other"), greatest("block", "other"))
    node_tiles = lookup_join(
        eligible.select(*keys.columns),
        block_stats,
        ["key"],
        "inner",
        where=needs_comparison & is_size_compatible,
    )
    node_tiles = node_tiles.select("node", "component", tile.alias("tile")).distinct()
    return lookup_join(
        node_tiles,
        candidates.select("node", col("block").alias("side"), "bands", "text"),
        ["node"],
        "inner",
    )


def _verify_candidates(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return edges between matching components, skipping pairs already compared (same ``side``) or connected."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        bags = Bags.of(Texts.of(tile["text"].combine_chunks()), config.shingle_words)
        bands = (
            tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        components, component_indices = np.unique(
            tile["component"].to_numpy(), return_inverse=True
        )
        sides = tile["side"].to_numpy()
        sizes = bags.sizes()
        distinct_counts = np.diff(bags.bounds)
        _, shingle_ids, doc_frequencies = np.unique(
            bags.shingles, return_inverse=True, return_counts=True
        )
        max_overlaps = np.diff(
            boundaries(bags.counts * (doc_frequencies[shingle_ids] > 1))[bags.bounds]
        )
        max_match_sizes = reach(sizes, max_overlaps, config.threshold)
        probe_counts = np.zeros(len(doc_frequencies), np.int64)
        union_find = UnionFind(len(components))
        for row in range(1, len(tile)):
            roots = union_find.roots[component_indices]
            is_size_compatible = (sizes[:row] <= max_match_sizes[row]) & (
                sizes[row] <= max_match_sizes[:row]
            )
            candidates = np.flatnonzero(
                is_size_compatible
                & (roots[:row] != roots[row])
                & (sides[:row] != sides[row])
            )
            candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
            probe_slice = slice(bags.bounds[row], bags.bounds[row + 1])
            probe_counts[shingle_ids[probe_slice]] = bags.counts[probe_slice]
            batch_size = 4
            while len(candidates):
                batch = candidates[:batch_size]
                candidates = candidates[batch_size:]
                entries = concat_ranges(bags.bounds[batch], distinct_counts[batch])
                shared_counts = np.minimum(
                    probe_counts[shingle_ids[entries]], bags.counts[entries]
                )
                overlap = np.add.reduceat(
                    shared_counts, boundaries(distinct_counts[batch])[:-1]
                )
                matches = batch[
                    overlap / (sizes[row] + sizes[batch] - overlap) >= config.threshold
                ]
                union_find.link(
                    component_indices[matches],
                    np.full(len(matches), component_indices[row]),
                )
                candidates = candidates[
                    union_find.roots[component_indices[candidates]]
                    != union_find.roots[component_indices[row]]
                ]
                batch_size *= 8
            probe_counts[shingle_ids[probe_slice]] = 0
        return pa.table({"node": components, "parent": components[union_find.roots]})

    tile_rows = tiles.select("tile", "component", "side", "bands", "text")
    return tile_rows.groupBy("tile").applyInArrow(verify_tile, "node long, parent long")


def _relabel_components(df: DataFrame, parents: DataFrame) -> DataFrame:
    joined = lookup_join(df, parents, {"component": "node"})
    return joined.withColumn("component", coalesce("parent", "component")).drop(
        "parent"
    )


def _assign_class_ids(members: DataFrame) -> DataFrame:
    sort_key = struct(col("doc_id").isNull().alias("nameless"), *_DOCUMENT_KEY)
    clusters = members.groupBy("component").agg(
        F.min(sort_key).alias("first"), count("*").alias("class_size")
    )
    return lookup_join(members, clusters, ["component"]).select(
        *_DOCUMENT_KEY,
        col("first.doc_id").alias("class_id"),
        "class_size",
        (sort_key == col("first")).alias("kept"),
    )
