"""Near-duplicate detection for embeddings using a pivot-permutation index.

A vector's signature is its nearest pivots in order, and the vector is added to the posting lists
of the first few. Vectors that share a posting list and enough pivots form candidate pairs, which
are verified by exact cosine similarity. See Tellez, Chavez and Navarro, "Succinct Nearest Neighbor
Search" (2011).

The dense core of a large cluster of near-duplicates is a clique. Its members are indexed as usual
and compared with non-members in their posting lists, but intra-clique links are only counted.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, expr, when

from carryover.llm.arrays import list_array_to_matrix, matrix_to_list_array
from carryover.llm.cliques import NO_CLIQUE, summarise_clique_links, assign_clique
from carryover.llm.components import connected_components, merge_roots
from carryover.llm.frames import column
from carryover.llm.pivots import PivotOptions, Pivots, fit_centre, count_shared_pivots
from carryover.llm.slicing import explode_slices, assign_slice
from carryover.llm.vectors import (
    Vectors,
    sample_vectors,
    rescale_vectors,
    get_valid_vectors,
)
from carryover.operators.conform import union_all
from carryover.runtime import apply_default_conf
from carryover.scratch import materialize

log = logging.getLogger(__name__)

DEFAULT_PIVOTS = PivotOptions()

_LEFT_AT_ONCE, _RIGHT_AT_ONCE = 256, 2048


def _find_nearest_pivots(
    vectors: Vectors, threshold: float, options: PivotOptions
) -> Column:
    """Return the ids of the pivots closest to each row's ``vector``, nearest first."""
    shape = options.pivots_for(vectors.count, vectors.dimension), vectors.dimension
    sample = rescale_vectors(
        sample_vectors(vectors.rows, options.centre_sample, options.seed)["vector"]
    )
    centre, recall, candidate_rate = fit_centre(
        sample, Pivots(*shape, options), threshold, options
    )
    log.info(
        "the lists find %.3f of the sampled links, among %.4f of all pairs",
        recall,
        candidate_rate,
    )

    @arrow_udf("array<int>")
    def compute_signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pivots = Pivots(*shape, options)
        for batch in batches:
            yield matrix_to_list_array(pivots.describe(rescale_vectors(batch), centre))

    return compute_signatures("vector")


def _split_into_blocks(mask: np.ndarray, block_size: int) -> list[np.ndarray]:
    indices = np.flatnonzero(mask)
    return [
        indices[start : start + block_size]
        for start in range(0, len(indices), block_size)
    ]


def _iter_verified_pairs(
    tile: pa.Table, threshold: float, options: PivotOptions
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of matching row index pairs in a tile (one or two slices of a posting list).

    A pair that shares several posting lists is emitted only for the lowest pivot id. Pairs within
    the same clique are skipped.
    """
    pivot, low, high = (tile[name][0].as_py() for name in ("pivot", "low", "high"))
    slices = tile["slice"].to_numpy()
    cliques = tile["clique"].to_numpy()
    left_blocks = _split_into_blocks(slices == low, _LEFT_AT_ONCE)
    right_blocks = _split_into_blocks(slices == high, _RIGHT_AT_ONCE)
    signatures = list_array_to_matrix(tile["pivots"], np.int32)
    vectors = rescale_vectors(tile["vector"])
    prefixes = signatures[:, : options.indexed]
    squared_norms = np.square(vectors).sum(1)
    for left, right in product(left_blocks, right_blocks):
        if low == high and left[0] >= right[-1]:
            continue
        is_candidate = (
            count_shared_pivots(signatures[left], signatures[right])
            >= options.min_shared
        )
        is_candidate &= (cliques[left, None] != cliques[right]) | (
            cliques[right] == NO_CLIQUE
        )
        if low == high:
            is_candidate &= left[:, None] < right
        if not is_candidate.any():
            continue
        is_candidate &= (
            count_shared_pivots(prefixes[left], prefixes[right], below=pivot) == 0
        )
        left_mask = is_candidate.any(1)
        right_mask = is_candidate.any(0)
        left_rows = left[left_mask]
        right_rows = right[right_mask]
        norm_products = np.sqrt(
            np.outer(squared_norms[left_rows], squared_norms[right_rows])
        )
        is_similar = (
            vectors[left_rows] @ vectors[right_rows].T / norm_products >= threshold
        )
        left_idx, right_idx = np.nonzero(
            is_similar & is_candidate[np.ix_(left_mask, right_mask)]
        )
        yield left_rows[left_idx], right_rows[right_idx]


def _summarise_tile(
    tile: pa.Table, threshold: float, options: PivotOptions
) -> pa.Table:
    """Return each linked node's ``links`` count and component root (``other``) within a tile."""
    tile = tile.sort_by("node")
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right in _iter_verified_pairs(tile, threshold, options):
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = merge_roots(roots, left, right)
    linked = np.flatnonzero(link_counts)
    columns = [
        tile["node"].take(linked),
        tile["node"].take(roots[linked]),
        link_counts[linked],
    ]
    return pa.table(columns, names=["node", "other", "links"])


def _plan_skewed_lists(postings_df: DataFrame, slice_rows: int) -> DataFrame:
    """Plan how to split posting lists with more than ``slice_rows`` rows.

    Returns each list's largest clique (``core``) and the slice counts for core and non-core rows.
    """
    clique_size_sql = f"if(clique = {NO_CLIQUE}, NULL, count)"
    list_stats_df = (
        postings_df.groupBy("pivot", "clique")
        .count()
        .groupBy("pivot")
        .agg(
            expr("sum(count) AS all_rows"),
            expr(f"coalesce(max({clique_size_sql}), 0) AS core_rows"),
            expr(f"max_by(clique, {clique_size_sql}) AS core"),
        )
    )
    skewed_df = list_stats_df.where(col("all_rows") > slice_rows).selectExpr(
        "pivot",
        "core",
        f"int(ceil(core_rows / {slice_rows})) AS core_slices",
        f"int(ceil((all_rows - core_rows) / {slice_rows})) AS outer_slices",
    )
    return materialize(skewed_df, "crowded")


def assign_tiles(nodes_df: DataFrame, indexed: int, slice_rows: int) -> DataFrame:
    """Explode each vector to one row per tile, keyed by ``pivot`` and slices ``low`` and ``high``.

    Core slices are paired only with non-core slices, so the row count is linear in the core size.
    """
    postings_df = nodes_df.withColumn("pivot", explode(F.slice("pivots", 1, indexed)))
    in_core = col("clique") == col("core")
    outer_slices = col("outer_slices")
    core_slice = when(in_core, outer_slices + assign_slice("node", "core_slices"))
    return (
        postings_df.join(_plan_skewed_lists(postings_df, slice_rows), "pivot", "left")
        .fillna({"core_slices": 0, "outer_slices": 1})
        .withColumn("slice", core_slice.otherwise(assign_slice("node", "outer_slices")))
        .withColumn(
            "partners", outer_slices + when(in_core, 0).otherwise(col("core_slices"))
        )
        .where("partners > 0")
        .select(
            *postings_df.columns, "slice", explode_slices("partners").alias("partner")
        )
        .selectExpr(
            "*", "least(slice, partner) AS low", "greatest(slice, partner) AS high"
        )
        .drop("partner")
    )


def _summarise_links(
    nodes_df: DataFrame, slice_rows: int, threshold: float, options: PivotOptions
) -> DataFrame:
    tiles = assign_tiles(nodes_df, options.indexed, slice_rows).groupBy(
        "pivot", "low", "high"
    )
    schema = nodes_df.selectExpr("node", "node AS other", "copies AS links").schema
    verified_df = tiles.applyInArrow(
        lambda tile: _summarise_tile(tile, threshold, options), schema
    )
    return verified_df.unionByName(summarise_clique_links(nodes_df))


def _cluster_vectors(
    vectors: Vectors, threshold: float, options: PivotOptions
) -> DataFrame:
    """Cluster same-dimension vectors and return each ``id``, its ``links`` count and ``root``."""
    nodes_df = vectors.rows.groupBy("vector").agg(
        expr("min(id) node"), expr("count(*) copies")
    )
    signature = _find_nearest_pivots(vectors, threshold, options)
    clique = assign_clique(vectors, threshold, options.crowd_sample, options.seed)
    nodes_df = nodes_df.withColumns({"pivots": signature, "clique": clique})
    nodes_df = materialize(nodes_df, "permutations")
    slice_rows = options.slice_rows_for(vectors.count, vectors.dimension)
    links_df = materialize(
        _summarise_links(nodes_df, slice_rows, threshold, options), "links"
    )
    clusters_df = (
        nodes_df.join(
            links_df.groupBy("node").agg(expr("sum(links) links")), "node", "left"
        )
        .join(connected_components(links_df.select("node", "other")), "node", "left")
        .selectExpr(
            "vector",
            "coalesce(links, 0) + copies - 1 links",
            "coalesce(root, node) root",
        )
    )
    return vectors.rows.join(clusters_df, "vector").drop("vector")


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.95,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    options: PivotOptions = DEFAULT_PIVOTS,
) -> DataFrame:
    """Link candidate pairs with a double-precision cosine similarity of at least ``threshold``.

    Returns one row per key: ``key_col``, ``n_links`` (number of directly linked vectors),
    ``component_id`` (smallest reachable key) and ``kept`` (whether the key is its component id).
    Identical vectors are indexed once, and pairs are counted but never emitted. Pairs below the
    threshold are never linked.

    Vectors rejected by :func:`get_valid_vectors`, such as null, zero or non-finite ones, have no
    links and are kept. Rows are deduplicated by key, and rows with a null key are dropped. Each
    dimension is indexed separately, so only vectors of the same dimension are linked. Empty input
    produces an empty result. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    apply_default_conf(df.sparkSession)
    keys_df = df.select(column(key_col).alias("id")).dropna().distinct()
    cluster_dfs = [keys_df.selectExpr("id", "0L AS links", "id AS root").limit(0)]
    for vectors in get_valid_vectors(df, key_col, vector_col).values():
        if vectors.count > 1:
            cluster_dfs.append(_cluster_vectors(vectors, threshold, options))
    return keys_df.join(union_all(cluster_dfs), "id", "left").select(
        col("id").alias(key_col),
        expr("coalesce(links, 0) AS n_links"),
        expr("coalesce(root, id) AS component_id"),
        expr("coalesce(root, id) = id AS kept"),
    )
