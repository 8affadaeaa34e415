"""Detect cliques of mutually similar vectors without verifying each pair.

Two vectors within half the threshold angle of the same centroid are within the threshold angle of
each other. Centroids are estimated from a bounded sample, then every vector is compared with them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, lit

from carryover.llm.vectors import (
    Vectors,
    normalize_vectors,
    sample_vectors,
    rescale_vectors,
)

NO_CLIQUE = -1
_MIN_SAMPLED_MEMBERS = 4
# Well above floating-point error, so borderline pairs are left to the exact comparison.
_MARGIN = 1e-9


def _find_centroids(unit_vectors: np.ndarray, threshold: float) -> list[np.ndarray]:
    """Greedily select the largest disjoint neighbourhoods and return their centroids."""
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    centroids = []
    sizes = adjacency.sum(1)
    while sizes.max() >= _MIN_SAMPLED_MEMBERS:
        members = np.flatnonzero(adjacency[sizes.argmax()])
        centroids.append(unit_vectors[members].mean(0))
        sizes -= adjacency[:, members].sum(1)
        adjacency[:, members] = False
    return centroids


def assign_clique(
    vectors: Vectors, threshold: float, sample_size: int, seed: int
) -> Column:
    """Return the clique id for each row's ``vector``, or :data:`NO_CLIQUE` if it has none."""
    sample = sample_vectors(vectors.rows, sample_size, seed)["vector"]
    centroids = (
        _find_centroids(normalize_vectors(rescale_vectors(sample)), threshold)
        if len(sample)
        else []
    )
    if not centroids:
        return lit(NO_CLIQUE)
    unit_centroids = normalize_vectors(np.array(centroids))
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _MARGIN

    @arrow_udf("int")
    def find_nearest_centroid(batch: pa.Array) -> pa.Array:
        cosines = normalize_vectors(rescale_vectors(batch)) @ unit_centroids.T
        is_member = cosines.max(1) >= half_angle_cosine
        return pa.array(np.where(is_member, cosines.argmax(1), NO_CLIQUE), pa.int32())

    return find_nearest_centroid("vector")


def summarise_clique_links(nodes_df: DataFrame) -> DataFrame:
    """Summarise the intra-clique links of each ``node`` that belongs to a ``clique``.

    ``other`` is the clique's minimum node id and ``links`` is the sum of the other members' copies.
    """
    members_df = nodes_df.where(col("clique") != NO_CLIQUE)
    # Safe to broadcast: there are fewer cliques than sampled rows.
    totals_df = members_df.groupBy("clique").agg(
        expr("min(node) other"), expr("sum(copies) total")
    )
    joined_df = members_df.join(broadcast(totals_df), "clique")
    return joined_df.selectExpr("node", "other", "total - copies AS links")
