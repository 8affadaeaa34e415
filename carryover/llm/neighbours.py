"""Approximate nearest neighbour search using multi-probe p-stable LSH.

Each vector is hashed to one bucket per table, and buckets are grouped into cells sized for roughly
one task. Each query is routed to the cells containing the buckets it probes. Each task deduplicates
candidates across tables, ranks them by exact distance, and emits only its local top k.
"""

from __future__ import annotations

import logging
import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, col, explode, expr, lit, pmod, row_number
from pyspark.sql.types import StructType

from carryover.llm.arrays import (
    list_array_to_matrix,
    matrix_to_list_array,
    build_list_array,
    owners,
    concat_ranges,
    flatten_list_array,
)
from carryover.llm.frames import column
from carryover.llm.slicing import (
    find_heavy_keys,
    explode_slices,
    assign_slice,
    with_slice_counts,
)
from carryover.llm.stable_hashing import (
    HashTables,
    fit_tables,
    build_single_bucket_table,
)
from carryover.llm.vectors import Vectors, sample_vectors, get_valid_vectors
from carryover.operators.conform import union_all
from carryover.scratch import materialize

log = logging.getLogger(__name__)

_QUERY_BATCH_SIZE = 256
_BACKGROUND_PER_QUERY = 8
_TILE_KEY = ("cell", "vector_slice", "query_slice")


@dataclass(frozen=True)
class IndexOptions:
    """Options for sizing and fitting the hash tables.

    Attributes:
        tables: Number of hash tables. Each adds one shuffled copy of the vectors. More are used
            only if this number cannot reach the target recall.
        probes: Number of buckets probed per query and table.
        recall: Target recall of the fitted tables on the query sample.
        sample_queries: Maximum number of queries used to fit the bucket width and hash count.
            Their exact neighbours are computed in one scan. Eight times as many vectors are
            sampled to estimate the search cost.
        cell_numbers: Average number of vector components per cell. A cell with twice as many,
            on either the corpus or the query side, is split into slices.
        seed: Random seed for the projections and sampling.
    """

    tables: int = 8
    probes: int = 128
    recall: float = 0.97
    sample_queries: int = 128
    cell_numbers: int = 1 << 20
    seed: int = 0


DEFAULT_INDEX = IndexOptions()


def shortlist_candidates(
    candidates: np.ndarray, query: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of candidates that may be among the ``k`` nearest, including ties.

    Computing squared distances from inner products is much faster than from differences, but less
    precise. A candidate is pruned only if it is too far even under worst-case rounding error.
    """
    if len(candidates) <= k:
        return np.arange(len(candidates))
    with np.errstate(over="ignore", invalid="ignore"):
        squared_norms = np.einsum("nd,nd->n", candidates, candidates) + query @ query
        estimates = squared_norms - 2 * np.einsum("nd,d->n", candidates, query)
        margin = (
            8 * (len(query) + 4) * sys.float_info.epsilon * squared_norms
            + sys.float_info.min
        )
        is_too_far = estimates - margin > np.partition(estimates + margin, k - 1)[k - 1]
    return np.flatnonzero(~is_too_far)


@dataclass(frozen=True)
class _Ranking:
    """Top-k ranking by distance, optionally excluding the row with the query's own id."""

    k: int
    skip_own: bool
    schema: StructType

    def within_task(
        self, queries: pa.Table, corpus: pa.Table, candidates: Iterable[np.ndarray]
    ) -> pa.Table:
        """Return the local top ``k`` candidates for each query.

        ``corpus`` must be sorted by id, and ``candidates`` must hold ascending indices into it.
        """
        vectors = list_array_to_matrix(corpus["vector"])
        self_indices = np.full(len(queries), -1)
        if self.skip_own:
            self_indices = (
                pc.index_in(queries["id"], corpus["id"]).fill_null(-1).to_numpy()
            )
        top_indices, top_distances = [], []
        for query, self_index, indices in zip(
            list_array_to_matrix(queries["vector"]), self_indices, candidates
        ):
            indices = indices[indices != self_index]
            indices = indices[
                shortlist_candidates(vectors.take(indices, 0), query, self.k)
            ]
            distances = np.sqrt(np.square(vectors[indices] - query).sum(1))
            nearest = np.argsort(distances, kind="stable")[: self.k]
            top_indices.append(indices[nearest])
            top_distances.append(distances[nearest])
        query_ids = queries["id"].take(
            owners(np.array([len(indices) for indices in top_indices]))
        )
        columns = [
            query_ids,
            corpus["id"].take(np.concatenate(top_indices)),
            np.concatenate(top_distances),
        ]
        return pa.table(columns, names=self.schema.names)

    def across_tasks(self, matches: DataFrame) -> DataFrame:
        """Deduplicate the per-task matches and return the global top ``k`` for each query."""
        deduped = matches.groupBy("query_id", "neighbour_id").agg(
            expr("min(distance) distance")
        )
        distance_window = Window.partitionBy("query_id").orderBy(
            "distance", "neighbour_id"
        )
        rank = row_number().over(distance_window).alias("rank")
        ranked = deduped.select("query_id", rank, "neighbour_id", "distance")
        return ranked.where(col("rank") <= self.k)


def _route_queries(
    batches: Iterator[pa.RecordBatch], tables: HashTables, cells: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and cell, listing the ``buckets`` to probe in that cell."""
    for batch in batches:
        for start in range(0, len(batch), _QUERY_BATCH_SIZE):
            queries = batch.slice(start, _QUERY_BATCH_SIZE)
            probes = tables.probes(list_array_to_matrix(queries["vector"]))
            probes = np.take_along_axis(
                probes, np.argsort(probes % cells, kind="stable"), 1
            )
            cell_starts = np.flatnonzero(np.diff(probes % cells, prepend=-1))
            routed = queries.take(cell_starts // probes.shape[1])
            routed = routed.append_column(
                "cell", pa.array(probes.ravel()[cell_starts] % cells)
            )
            buckets = build_list_array(
                probes.ravel(), np.append(cell_starts, probes.size)
            )
            yield routed.append_column("buckets", buckets)


def _search_tile(ranking: _Ranking, entries: pa.Table, queries: pa.Table) -> pa.Table:
    if not len(entries) or not len(queries):
        empty_columns = [
            queries["id"][:0],
            entries["id"][:0],
            pa.array([], pa.float64()),
        ]
        return pa.table(empty_columns, names=ranking.schema.names)
    entries = entries.sort_by("bucket")
    buckets = entries["bucket"].to_numpy()
    _, unique_indices, inverse = np.unique(
        entries["id"].to_numpy(), return_index=True, return_inverse=True
    )
    probes, offsets = flatten_list_array(queries["buckets"])
    starts = np.searchsorted(buckets, probes)
    sizes = np.searchsorted(buckets, probes, "right") - starts

    def get_candidates(start: int, stop: int) -> np.ndarray:
        is_candidate = np.zeros(len(unique_indices), bool)
        is_candidate[inverse[concat_ranges(starts[start:stop], sizes[start:stop])]] = (
            True
        )
        return np.flatnonzero(is_candidate)

    return ranking.within_task(
        queries, entries.take(unique_indices), map(get_candidates, offsets, offsets[1:])
    )


def _search(
    corpus: Vectors,
    queries: DataFrame,
    tables: HashTables,
    ranking: _Ranking,
    cell_elements: int,
) -> DataFrame:
    rows_per_cell = max(1, cell_elements // corpus.dimension)
    cells = math.ceil(corpus.count * tables.tables / rows_per_cell)

    @arrow_udf("array<bigint>")
    def hash_to_buckets(vectors: pa.Array) -> pa.Array:
        return matrix_to_list_array(tables.buckets(list_array_to_matrix(vectors)))

    entries = corpus.rows.select(
        "*", explode(hash_to_buckets("vector")).alias("bucket")
    )
    entries = entries.withColumn("cell", pmod("bucket", lit(cells)))
    probe_schema = StructType(
        [*queries.schema, *StructType.fromDDL("cell bigint, buckets array<bigint>")]
    )
    probes = queries.mapInArrow(
        partial(_route_queries, tables=tables, cells=cells), probe_schema
    )
    for skewed_cells in (
        find_heavy_keys(entries, "cell", 2 * rows_per_cell, "vector_slices"),
        find_heavy_keys(probes, "cell", 2 * rows_per_cell, "query_slices"),
    ):
        entries = with_slice_counts(entries, skewed_cells)
        probes = with_slice_counts(probes, skewed_cells)
    entries = entries.withColumn("vector_slice", assign_slice("id", "vector_slices"))
    entries = entries.withColumn("query_slice", explode_slices("query_slices"))
    probes = probes.withColumn("query_slice", assign_slice("id", "query_slices"))
    probes = probes.withColumn("vector_slice", explode_slices("vector_slices"))
    entries = entries.select(*_TILE_KEY, "id", "vector", "bucket").groupBy(*_TILE_KEY)
    probes = probes.select(*_TILE_KEY, "id", "vector", "buckets").groupBy(*_TILE_KEY)
    matches = entries.cogroup(probes).applyInArrow(
        lambda left, right: _search_tile(ranking, left, right), ranking.schema
    )
    return ranking.across_tasks(matches)


def _fit_hash_tables(
    corpus: Vectors, queries: DataFrame, ranking: _Ranking, options: IndexOptions
) -> HashTables:
    """Fit hash tables using the exact neighbours of a bounded query sample as ground truth."""
    sample = sample_vectors(queries, options.sample_queries, options.seed)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.table(batch).sort_by("id")
            all_candidates = [np.arange(len(rows))] * len(sample)
            yield from ranking.within_task(sample, rows, all_candidates).to_batches()

    ground_truth = materialize(
        ranking.across_tasks(
            corpus.rows.mapInArrow(search_brute_force, ranking.schema)
        ),
        "truth",
    )
    ground_truth = ground_truth.join(
        corpus.rows, col("neighbour_id") == col("id")
    ).toArrow()
    if not len(ground_truth):
        return build_single_bucket_table(corpus.dimension)
    vectors = list_array_to_matrix(ground_truth["vector"])
    query_indices = pc.index_in(ground_truth["query_id"], sample["id"])
    background_size = _BACKGROUND_PER_QUERY * options.sample_queries
    background = sample_vectors(corpus.rows, background_size, ~options.seed)
    fit = fit_tables(
        queries=list_array_to_matrix(sample["vector"]),
        neighbours=[vectors[query_indices.to_numpy() == i] for i in range(len(sample))],
        background=list_array_to_matrix(background["vector"]),
        recall=options.recall,
        tables=options.tables,
        probes=options.probes,
        seed=options.seed,
    )
    log.info(
        "%d tables find %.3f of the sample's neighbours, among %.3f of all vectors per query",
        fit.tables.tables,
        fit.recall,
        fit.candidate_share,
    )
    return fit.tables


def _search_neighbours(
    corpus: Vectors, queries: DataFrame, ranking: _Ranking, options: IndexOptions
) -> DataFrame:
    """Search same-dimension vectors, using brute force for queries with fewer than k matches."""
    tables = _fit_hash_tables(corpus, queries, ranking, options)
    matches = materialize(
        _search(corpus, queries, tables, ranking, options.cell_numbers), "found"
    )
    complete_ids = matches.where(col("rank") == ranking.k).select("query_id")
    incomplete_queries = queries.join(complete_ids.toDF("id"), "id", "left_anti")
    if not (count := incomplete_queries.count()):
        return matches
    log.warning(
        "%d queries met too few candidates, and are compared with all vectors", count
    )
    fallback_matches = _search(
        corpus,
        incomplete_queries,
        build_single_bucket_table(corpus.dimension),
        ranking,
        options.cell_numbers,
    )
    return matches.join(complete_ids, "query_id", "left_semi").unionByName(
        fallback_matches
    )


def find_nearest_neighbours(
    df: DataFrame,
    queries: DataFrame,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
    skip_own: bool = True,
    options: IndexOptions = DEFAULT_INDEX,
) -> DataFrame:
    """Find each query's approximate ``k`` nearest rows by double-precision Euclidean distance.

    Returns ``query_id``, ``rank`` (1-based), ``neighbour_id`` and the exact ``distance``. Ties are
    broken by the smaller id. ``skip_own`` excludes the row with the same key as the query. Queries
    whose probes find fewer than ``k`` rows fall back to a blockwise brute-force search, so they
    return fewer than ``k`` neighbours only if no more exist. The number of fallback queries and
    the recall of the fitted tables are logged.

    Both inputs are filtered by :func:`get_valid_vectors`, which drops rows with a null key or a
    null, zero or non-finite vector, and deduplicates by key. A separate index is built for each
    dimension, so queries are compared only with vectors of the same length. The result is empty
    if either input is empty. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    corpus_by_dim = get_valid_vectors(df, key, vector)
    queries_by_dim = get_valid_vectors(queries, key, vector)
    neighbours = df.select(
        column(key).alias("neighbour_id"), expr("double(NULL) AS distance")
    )
    schema = StructType(
        [*queries.select(column(key).alias("query_id")).schema, *neighbours.schema]
    )
    ranking = _Ranking(k, skip_own, schema)
    results = [
        _search_neighbours(
            corpus_by_dim[dim], queries_by_dim[dim].rows, ranking, options
        )
        for dim in queries_by_dim.keys() & corpus_by_dim.keys()
    ]
    return union_all(
        results or [ranking.across_tasks(df.sparkSession.createDataFrame([], schema))]
    )
