"""Tests that large near-duplicate clusters yield exact edges at a cost linear in their size."""

import numpy as np
import pytest

from carryover.llm.cliques import NO_CLIQUE, assign_clique
from carryover.llm.embedding_dedup import assign_tiles, find_near_duplicate_vectors
from carryover.llm.pivots import PivotOptions
from carryover.llm.vectors import get_valid_vectors
from tests.comparison import rows
from tests.llm.corpus import reference_connected_components, create_vector_df


@pytest.fixture(scope="module")
def crowds():
    """Return two overlapping noisy clusters, duplicates and outliers, and their adjacency matrix."""
    rng = np.random.default_rng(21)
    centre_a = rng.standard_normal(32)
    centre_b = centre_a + 0.3 * rng.standard_normal(32)
    noise_scales = np.linspace(0.02, 0.25, 150)[:, None]
    clusters = [
        centre + noise_scales * rng.standard_normal((150, 32))
        for centre in (centre_a, centre_b)
    ]
    parts = [*clusters, clusters[0][:20], rng.standard_normal((100, 32))]
    vectors = rng.permutation(np.concatenate(parts)).astype(np.float32).astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors, unit_vectors @ unit_vectors.T >= 0.95


def test_cliques_are_fully_connected(spark, crowds):
    vectors, adjacency = crowds
    valid_vectors = get_valid_vectors(
        create_vector_df(spark, vectors), "vec_id", "embedding"
    )[32]
    assignments = valid_vectors.rows.select(
        "id", assign_clique(valid_vectors, 0.95, 200, 0).alias("clique")
    )
    cliques = np.array(rows(assignments))[:, 1]
    assert 100 < (cliques != NO_CLIQUE).sum() < 320
    assert adjacency[(cliques[:, None] == cliques) & (cliques != NO_CLIQUE)].all()


@pytest.mark.parametrize(
    "options", [{}, {"slice_rows": 40}, {"slice_rows": 40, "crowd_sample": 0}]
)
def test_edges_match_brute_force_with_or_without_cliques(spark, crowds, options):
    vectors, adjacency = crowds
    actual = find_near_duplicate_vectors(
        create_vector_df(spark, vectors), options=PivotOptions(**options)
    )
    expected = zip(
        range(len(vectors)),
        adjacency.sum(1) - 1,
        reference_connected_components(adjacency),
    )
    assert rows(actual, "vec_id", "n_links", "component_id") == list(expected)


@pytest.mark.parametrize("outsiders, tile_rows", [(0, 0), (5, 10_000 + 5 * 101)])
def test_clique_is_compared_only_with_non_members_sharing_its_pivot(
    spark, outsiders, tile_rows
):
    nodes = spark.range(-outsiders, 10_000).selectExpr(
        "id AS node", "array(7) AS pivots", f"if(id < 0, {NO_CLIQUE}, 0) AS clique"
    )
    assert assign_tiles(nodes, indexed=1, slice_rows=100).count() == tile_rows
