"""Graph traversal that finds the transitive dependents of rows, at any depth and with cycles."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, isnotnull, min_by

from carryover.operators.conform import union_all
from carryover.scratch import materialize

# Typical table hierarchies converge within this many passes; only long chains need shortcut edges.
PLAIN_PASSES = 10


def _keep_nearest_root(reached: DataFrame) -> DataFrame:
    return reached.groupBy("row_id").agg(
        F.min("depth").alias("depth"), min_by("root_id", "depth").alias("root_id")
    )


def _follow_edges(edges: DataFrame, reached: DataFrame) -> DataFrame:
    parents = reached.withColumnRenamed("row_id", "parent")
    return edges.join(parents, "parent").selectExpr(
        "row_id", "depth + hops AS depth", "root_id"
    )


def _double_edges(edges: DataFrame) -> DataFrame:
    """Join each row's single edge to its parent's, doubling the edge length (pointer jumping)."""
    parent_edges = edges.selectExpr("row_id AS parent", "parent AS beyond")
    doubled = edges.join(parent_edges, "parent").selectExpr(
        "row_id", "beyond AS parent", "hops * 2 hops"
    )
    return materialize(
        doubled.where(f"row_id != parent AND hops < {2**31}"), "shortcuts"
    )


def dependents(
    rows: DataFrame, roots: DataFrame, link_cols: Sequence[str], chain_col: str
) -> DataFrame:
    """Return the roots and every row that transitively references one through ``link_cols``.

    The result has ``row_id``, ``depth`` (the shortest distance to a root) and ``root_id`` (a root at
    that distance). Edges are materialized once, excluding those of the roots, and each pass writes
    only rows that are new or have a lower depth. In deep searches, pointer jumping along
    ``chain_col`` covers a chain of n rows, such as nested replies, in about log n passes.
    """
    frontier = materialize(
        roots.selectExpr("row_id", "0L AS depth", "row_id AS root_id"), "roots"
    )
    edges = rows.select(
        "row_id", explode(array(*link_cols)).alias("parent"), expr("1L AS hops")
    )
    edges = materialize(edges.dropna().join(frontier, "row_id", "left_anti"), "edges")
    shortcuts = rows.where(isnotnull(chain_col)).selectExpr(
        "row_id", f"{chain_col} parent", "1L hops"
    )
    visited_dfs = [frontier]
    for iteration in count(1):
        visited = union_all(visited_dfs)
        candidates = _follow_edges(edges, frontier)
        if iteration > PLAIN_PASSES:
            visited = materialize(_keep_nearest_root(visited), "reached")
            visited_dfs = [visited]
            shortcuts = _double_edges(shortcuts)
            candidates = candidates.union(_follow_edges(shortcuts, visited))
            edges = edges.union(shortcuts)
        not_improved = expr("new.row_id = old.row_id AND new.depth >= old.depth")
        improved = (
            _keep_nearest_root(candidates)
            .alias("new")
            .join(visited.alias("old"), not_improved, "left_anti")
        )
        frontier = materialize(improved, "frontier")
        if frontier.isEmpty():
            break
        visited_dfs.append(frontier)
    return _keep_nearest_root(visited).withColumn("depth", col("depth").cast("int"))
