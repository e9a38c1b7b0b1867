import math

import numpy as np
import pytest

from tests.llm.samples import run_sql
from tests.support import collect_rows
from tillhouse.llm.embedding_dedup import Quantised, link_embeddings
from tillhouse.llm.queries import embedding_components
from tillhouse.llm.sql import EMBEDDING_COMPONENTS

COLUMNS = "vec_id long, embedding array<double>"


def test_quantisation_error_bound_holds_for_all_pairs():
    vectors = Quantised.of(np.random.default_rng(0).standard_cauchy((300, 16)))
    dequantised = vectors.codes * vectors.scales[:, None]
    unit_vectors = vectors.exact / vectors.norms[:, None]
    bounds = np.add.outer(vectors.errors, vectors.errors) + np.outer(
        vectors.errors, vectors.errors
    )
    assert (
        np.abs(unit_vectors @ unit_vectors.T - dequantised @ dequantised.T) <= bounds
    ).all()


@pytest.mark.parametrize("block_rows", [70, 8192])
def test_links_near_threshold_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(8, 24))[rng.integers(0, 8, 300)] + rng.normal(
        scale=0.3, size=(300, 24)
    )
    vectors = np.concatenate([vectors, vectors[:20], 7 * vectors[:5]])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    components = np.arange(len(vectors))
    for _ in vectors:
        components = np.where(adjacency, components, len(vectors)).min(axis=1)
    result = link_embeddings(
        spark.createDataFrame(list(enumerate(vectors.tolist())), COLUMNS),
        block_rows=block_rows,
    )
    expected = [
        (i, adjacency[i].sum() - 1, component, i == component)
        for i, component in enumerate(components)
    ]
    assert collect_rows(result) == expected


def test_handles_edge_case_vectors_and_ids(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]] * 2
    rows = [
        *enumerate(invalid),
        (20, [1e300, 0.0]),
        (20, [1e300, 0.0]),
        (None, [1e-300, 0.0]),
        (21, [1.0, 0.0, 0.0]),
    ]
    vectors_df = spark.createDataFrame(rows, COLUMNS).selectExpr(
        "*", "1 AS node", "2 AS n_links"
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(len(invalid))]
    expected = [
        (None, 2, 20, False),
        *singletons,
        (20, 2, 20, True),
        (20, 2, 20, True),
        (21, 0, 21, True),
    ]
    assert collect_rows(link_embeddings(vectors_df)) == expected
    assert link_embeddings(vectors_df.limit(0)).count() == 0


def test_embedding_components_match_reference_sql(spark, data_dir):
    assert collect_rows(embedding_components(spark, data_dir)) == run_sql(
        EMBEDDING_COMPONENTS, data_dir, "embeddings"
    )
