"""Connected components using union-find within a task and star contraction across the cluster.

The distributed algorithm alternates the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014). Each step is a min aggregation, which is
combined map-side, and a join, whose skewed partitions are split by adaptive query execution. No
task holds a node's adjacency list in memory.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from carryover.operators.joins import aggregate_per_key
from carryover.runtime import apply_default_conf
from carryover.scratch import materialize


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the components joined by new edges and return each node's smallest reachable node."""
    roots = roots.copy()
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    """Return the minimum neighbour (``least``) of each node that has a smaller neighbour.

    ``unsettled`` is true if the node has more than one neighbour.
    """
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, low, low, NULL) AS (node, smaller)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        expr("min(smaller) least"), expr("count(*) > 1 unsettled")
    )
    return nodes_df.where("least IS NOT NULL")


def _large_star(edges_df: DataFrame, min_neighbours_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined_df = edges_df.join(min_neighbours_df, expr("low = node"), "left")
    return joined_df.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = edges_df.join(
        aggregate_per_key(edges_df, ["high"], F.min("low").alias("least")), "high"
    )
    return joined_df.selectExpr("if(low = least, high, low) AS high", "least AS low")


def connected_components(links_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest reachable id.

    Root nodes are omitted from the result. Self-loops and edges with a null endpoint are ignored.
    """
    apply_default_conf(links_df.sparkSession)
    edges_df = links_df.toDF("a", "b").where("a != b")
    edges_df = edges_df.selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    while True:
        edges_df = materialize(edges_df.distinct(), "edges")
        min_neighbours_df = materialize(_find_min_neighbours(edges_df), "pointers")
        if not min_neighbours_df.where("unsettled").count():
            return edges_df.toDF("node", "root")
        edges_df = _small_star(_large_star(edges_df, min_neighbours_df))
