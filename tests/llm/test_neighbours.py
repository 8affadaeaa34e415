"""Tests for multi-probe LSH nearest neighbour search against brute-force search."""

from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from carryover.llm.neighbours import (
    IndexOptions,
    shortlist_candidates,
    find_nearest_neighbours,
)
from carryover.llm.queries import embedding_neighbours
from carryover.llm.stable_hashing import (
    HashTables,
    fit_tables,
    generate_perturbation_sets,
)
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_VECTORS,
    VECTORS_SCHEMA,
    create_df,
    create_vector_df,
)


def brute_force_neighbours(vectors, query_id, k=10):
    distances = np.sqrt(np.square(vectors - vectors[query_id]).sum(1))
    return [n for n in np.argsort(distances, kind="stable") if n != query_id][:k]


def validate_and_compute_recall(result_rows, vectors, query_ids):
    hits = 0
    for query_id in query_ids:
        _, ranks, neighbour_ids, distances = zip(
            *[row for row in result_rows if row[0] == query_id]
        )
        assert ranks == tuple(range(1, 11))
        assert list(zip(distances, neighbour_ids)) == sorted(
            set(zip(distances, neighbour_ids))
        )
        exact_distances = np.linalg.norm(
            vectors[list(neighbour_ids)] - vectors[query_id], axis=1
        )
        assert np.allclose(distances, exact_distances, rtol=1e-12)
        hits += len(set(neighbour_ids) & set(brute_force_neighbours(vectors, query_id)))
    return hits / (10 * len(query_ids))


def generate_clustered_vectors(count):
    rng = np.random.default_rng(6)
    centres = 5 * rng.standard_normal((count // 40, 24))
    vectors = centres[rng.integers(len(centres), size=count)] + rng.normal(
        size=(count, 24)
    )
    return vectors.astype(np.float32).astype(float)


def test_generates_all_valid_perturbations_ordered_by_boundary_distance():
    perturbations = generate_perturbation_sets(hashes=3, probes=100)
    expected = {
        row
        for row in product((0, 1), repeat=6)
        if not any(np.logical_and(row, row[::-1]))
    }
    assert len(perturbations) == 27 and set(map(tuple, perturbations)) == expected
    assert [np.flatnonzero(row).tolist() for row in perturbations[:5]] == [
        [],
        [0],
        [1],
        [0, 1],
        [2],
    ]


def test_earlier_probes_have_higher_hit_rates():
    rng = np.random.default_rng(7)
    queries = 10 * rng.standard_normal((4000, 16))
    tables = HashTables(16, tables=1, hashes=8, width=4.0, probes=64, seed=0)
    neighbours = queries + rng.standard_normal(queries.shape) / 4
    hit_rates = (tables.probes(queries) == tables.buckets(neighbours)).mean(0)
    assert (
        hit_rates[0]
        > hit_rates[1:8].mean()
        > hit_rates[8:32].mean()
        > hit_rates[32:].mean()
        > 0
    )


def test_fitted_tables_scan_small_fraction_of_clustered_data():
    vectors = generate_clustered_vectors(4000)
    neighbours = [
        vectors[brute_force_neighbours(vectors, query_id)] for query_id in range(40)
    ]
    tables, recall, candidate_ratio = fit_tables(
        vectors[:40], neighbours, vectors[:500], 0.97, 8, 64, 0
    )
    buckets = tables.buckets(vectors)
    scan_ratios = [
        np.isin(buckets, probes).any(1).mean()
        for probes in tables.probes(vectors[40:80])
    ]
    assert np.mean(scan_ratios) < 0.05
    assert recall >= 0.97 and candidate_ratio == pytest.approx(
        np.mean(scan_ratios), abs=0.01
    )


def test_doubles_table_count_and_raises_when_recall_is_unreachable(monkeypatch):
    vectors = generate_clustered_vectors(800)
    sample = (
        vectors[:20],
        [vectors[brute_force_neighbours(vectors, n)] for n in range(20)],
        vectors[:200],
    )
    fit = fit_tables(*sample, recall=0.99, tables=1, probes=1, seed=0)
    assert fit.tables.tables > 1 and fit.recall >= 0.99 and fit.candidate_share < 1
    monkeypatch.setattr("carryover.llm.stable_hashing.MAX_TABLES", 1)
    with pytest.raises(ValueError, match="do not reach"):
        fit_tables(*sample, recall=0.99, tables=1, probes=1, seed=0)


@pytest.mark.parametrize(
    ("scale", "offset"), [(1, 0), (1e-3, 1e6), (1, 1e9), (1e-160, 0), (1e140, 1e154)]
)
def test_shortlist_keeps_top_k_and_ties_despite_rounding_error(scale, offset):
    vectors = offset + scale * np.random.default_rng(8).integers(-2, 3, (2000, 6))
    for query in vectors[:20]:
        distances = np.sqrt(np.square(vectors - query).sum(1))
        nearest = np.flatnonzero(distances <= np.sort(distances)[9])
        assert set(nearest) <= set(
            shortlist_candidates(vectors.astype(float), query.astype(float), 10)
        )


def test_shortlist_contains_only_top_k_for_typical_vectors():
    vectors = generate_clustered_vectors(2000)
    assert set(shortlist_candidates(vectors, vectors[0], 11)) == {
        0,
        *brute_force_neighbours(vectors, 0),
    }


def test_job_meets_target_recall_on_unclustered_vectors(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    actual = rows(embedding_neighbours(spark, data_root / "sf0.1"))
    assert (
        validate_and_compute_recall(actual, vectors, range(0, len(vectors), 100))
        >= 0.95
    )


def test_out_of_sample_recall_with_skewed_bucket(spark):
    vectors = generate_clustered_vectors(3000)
    vectors[::3] = vectors[0]
    df = create_vector_df(spark, vectors)
    options = IndexOptions(sample_queries=64, cell_numbers=24 * 60)
    actual = rows(
        find_nearest_neighbours(df, df.where("vec_id % 10 = 0"), options=options)
    )
    assert validate_and_compute_recall(actual, vectors, range(0, 3000, 10)) >= 0.93
    assert [row[2] for row in actual if row[0] == 30] == list(range(0, 30, 3))


def test_searches_small_edge_case_input_exhaustively(spark):
    valid_rows = [
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (12, [1.0, 2.0]),
        (11, [1.0, -2.0]),
    ]
    vectors = [
        *enumerate(EDGE_CASE_VECTORS),
        *valid_rows,
        (13, [1e6 + 1, 0.0]),
        (None, [1.0, 0.0]),
    ]
    df = create_df(spark, vectors, VECTORS_SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS rank", "3 AS cell"
    )
    assert rows(find_nearest_neighbours(df, df.where("vec_id <= 10"))) == [
        (10, 1, 11, 2.0),
        (10, 2, 12, 2.0),
        (10, 3, 13, 1e6),
    ]


def test_searches_vectors_of_mixed_dimensions(spark):
    vectors = [
        [1.0, 0.0],
        [2.0, 0.0],
        [5.0, 0.0],
        [1.0, 1.0, 1.0],
        [1.0, 1.0, 3.0],
        [7.0],
    ]
    df = create_df(spark, enumerate(vectors), VECTORS_SCHEMA)
    result_df = find_nearest_neighbours(df, df.where("vec_id > 1"), k=1)
    assert rows(result_df) == [(2, 1, 1, 3.0), (3, 1, 4, 2.0), (4, 1, 3, 2.0)]


def test_excludes_self_matches_by_default(spark):
    df = create_df(spark, [(1, [1.0])], VECTORS_SCHEMA)
    assert find_nearest_neighbours(df, df).isEmpty()
    assert rows(find_nearest_neighbours(df, df, k=1, skip_own=False)) == [
        (1, 1, 1, 0.0)
    ]


def test_handles_empty_corpus_or_queries(spark):
    df = create_df(spark, [(1, [1.0])], VECTORS_SCHEMA)
    empty_df = create_df(spark, [], VECTORS_SCHEMA)
    assert (
        find_nearest_neighbours(df, empty_df).isEmpty()
        and find_nearest_neighbours(empty_df, df).isEmpty()
    )
