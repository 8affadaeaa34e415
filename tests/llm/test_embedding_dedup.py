"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from carryover.llm.embedding_dedup import find_near_duplicate_vectors
from carryover.llm.pivots import PivotOptions, Pivots, fit_centre, count_shared_pivots
from carryover.llm.queries import embedding_duplicates
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_VECTORS,
    VECTORS_SCHEMA,
    create_df,
    reference_connected_components,
    create_vector_df,
)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Return unit vectors with exactly the given cosine similarity to the input unit vectors."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_counts_shared_pivots():
    left = np.array([[1, 5, 9], [2, 3, 4]])
    right = np.array([[9, 1, 2], [7, 8, 10]])
    assert count_shared_pivots(left, right).tolist() == [[2, 0], [1, 0]]
    assert count_shared_pivots(left, right, below=2).tolist() == [[1, 0], [0, 0]]


@pytest.mark.parametrize("options", [PivotOptions(), PivotOptions(slice_rows=32)])
def test_duplicate_counts_and_components_match_brute_force(spark, options):
    rng = np.random.default_rng(3)
    unrelated = normalize_vectors(rng.standard_normal((200, 48)))
    chain = [unrelated[2:3]]
    for _ in range(6):
        chain.append(rotate_to_cosine(chain[-1], 0.97, rng))
    cluster = rotate_to_cosine(np.repeat(unrelated[:1], 150, 0), 0.995, rng)
    vectors = np.concatenate(
        [unrelated, cluster, cluster[:20], 3 * unrelated[1:2], *chain[1:]]
    )
    vectors = rng.permutation(vectors).astype(np.float32).astype(float)
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    components = reference_connected_components(adjacency)
    assert rows(
        find_near_duplicate_vectors(create_vector_df(spark, vectors), options=options)
    ) == [
        (n, adjacency[n].sum() - 1, component, n == component)
        for n, component in enumerate(components)
    ]


@pytest.mark.parametrize("dimension", [3, 64])
def test_high_recall_above_threshold_and_no_matches_below(spark, dimension):
    rng = np.random.default_rng(4)
    originals = normalize_vectors(rng.standard_normal((600, dimension)))
    above = rotate_to_cosine(originals[:400], 0.951, rng)
    below = rotate_to_cosine(originals[400:], 0.949, rng)
    vectors = np.concatenate([originals, above, below]).astype(np.float32).astype(float)
    expected = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95).sum(
        1
    ) - 1
    actual = np.array(
        rows(find_near_duplicate_vectors(create_vector_df(spark, vectors)))
    )[:, 1]
    assert (actual <= expected).all()
    assert actual.sum() >= 0.98 * expected.sum()


def generate_anisotropic_pairs(count, mean_cosine, rng):
    """Generate vector pairs with cosine similarity 0.951 and an equal component along one shared axis."""
    residuals = normalize_vectors(rng.standard_normal((count, 63)))
    paired_residuals = rotate_to_cosine(
        residuals, (0.951 - mean_cosine) / (1 - mean_cosine), rng
    )
    common = np.full((count, 1), np.sqrt(mean_cosine))
    return [
        np.hstack([common, np.sqrt(1 - mean_cosine) * side])
        for side in (residuals, paired_residuals)
    ]


@pytest.mark.parametrize(
    "mean_cosine, most_candidates", [(0, 0.002), (0.7, 0.05), (0.9, 1)]
)
def test_centring_limits_candidates_while_preserving_recall(
    mean_cosine, most_candidates
):
    vectors, paired_vectors = generate_anisotropic_pairs(
        1500, mean_cosine, np.random.default_rng(5)
    )
    options = PivotOptions()
    pivots = Pivots(options.pivots_for(50_000, 64), 64, options)
    centre = fit_centre(vectors[:500], pivots, 0.95, options).point
    left, right = (
        pivots.describe(side[500:], centre) for side in (vectors, paired_vectors)
    )
    is_candidate = count_shared_pivots(left, right) >= options.min_shared
    is_candidate &= (
        count_shared_pivots(left[:, : options.indexed], right[:, : options.indexed]) > 0
    )
    assert is_candidate.diagonal().mean() > 0.92
    assert is_candidate.mean() < most_candidates


def test_finds_duplicates_among_anisotropic_vectors(spark):
    vectors = np.concatenate(
        generate_anisotropic_pairs(600, 0.7, np.random.default_rng(6))
    )
    duplicate_counts = np.array(
        rows(find_near_duplicate_vectors(create_vector_df(spark, vectors)))
    )[:, 1]
    assert duplicate_counts.max() == 1 and duplicate_counts.mean() > 0.92


def test_deduplicates_vectors_of_mixed_dimensions(spark):
    vectors = [
        [1.0, 0.0],
        [2.0, 0.0],
        [0.0, 1.0],
        [1.0, 1.0, 1.0],
        [2.0, 2.0, 2.1],
        [7.0],
        [1.0],
    ]
    result_df = find_near_duplicate_vectors(
        create_df(spark, enumerate(vectors), VECTORS_SCHEMA)
    )
    assert [row[2] for row in rows(result_df)] == [0, 0, 2, 3, 3, 5, 5]


def test_handles_edge_cases_and_column_name_collisions(spark):
    valid_rows = [
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (11, [3e38, -0.0]),
        (12, [1e-44, 0.0]),
    ]
    vectors = [
        *enumerate(EDGE_CASE_VECTORS),
        *valid_rows,
        (13, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    df = create_df(spark, vectors, VECTORS_SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS vector", "3 AS kept"
    )
    assert rows(find_near_duplicate_vectors(df)) == [
        *[(n, 0, n, True) for n in range(len(EDGE_CASE_VECTORS))],
        (10, 2, 10, True),
        (11, 2, 10, False),
        (12, 2, 10, False),
        (13, 0, 13, True),
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(create_df(spark, [], VECTORS_SCHEMA)).isEmpty()


def test_job_keeps_unrelated_vectors(spark, data_root):
    actual = rows(embedding_duplicates(spark, data_root / "sf0.001"))
    assert actual == [(n, 0, n, True) for n in range(500)]
