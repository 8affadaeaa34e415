"""Referential integrity checks on the target: orphaned rows and references that block rollback."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count

from carryover.codes.codebook import Codebook, Rule
from carryover.plans.handover import get_target_foreign_keys
from carryover.runtime import create_local_df
from carryover.sources.source import Source
from carryover.sources.target import REFERENCE_COLUMNS, Target
from carryover.sources.warehouse import Warehouse

ROUTE_SEPARATOR = " -> "


def get_foreign_keys(
    codebook: Codebook, blocking: bool = False
) -> set[tuple[str, str, str]]:
    """Return (table, column, parent table) keys; if ``blocking``, only those blocking deletes."""

    def blocks_delete(rule: Rule) -> bool:
        return rule.kind == "restrict" and len({rule.scope, rule.label} - {None}) == 2

    rules = [
        rule
        for rule in codebook.rules("foreign_key")
        if blocks_delete(rule) or not blocking
    ]
    return {(rule.scope, rule.code, rule.label) for rule in rules}


def _get_target_foreign_keys(
    codebook: Codebook, target: Target, blocking: bool = False
) -> set[tuple]:
    """Return the codebook's foreign keys, plus those of loaded tables that no rule covers."""
    declared_columns = {key[:2] for key in get_foreign_keys(codebook)}
    undeclared_keys = {
        key
        for key in get_target_foreign_keys(target)
        if key[:2] not in declared_columns
    }
    return get_foreign_keys(codebook, blocking) | undeclared_keys


def _extract_references(
    df: DataFrame, foreign_keys: Collection[tuple[str, str, str]]
) -> DataFrame:
    """Return one row per non-null reference and foreign key, with the referenced ``parent`` ID."""
    schema = "table_name string, column_name string, parent_table string"
    foreign_keys_df = broadcast(create_local_df(df.sparkSession, foreign_keys, schema))
    references_df = df.unpivot(
        ["row_id", "table_name"], REFERENCE_COLUMNS, "column_name", "parent"
    )
    return references_df.where("parent IS NOT NULL").join(
        foreign_keys_df, ["table_name", "column_name"]
    )


def _select_parent_keys(df: DataFrame) -> DataFrame:
    return df.selectExpr("row_id AS parent", "table_name AS parent_table")


def find_orphans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List target references with no matching parent row, reflecting changes in ``output_dir``."""
    source = Source(spark, data_dir)
    target = Target(source, Warehouse(spark, output_dir))
    target_df = target.rows()
    references_df = _extract_references(
        target_df, _get_target_foreign_keys(source.codes, target)
    )
    return references_df.join(
        _select_parent_keys(target_df), ["parent", "parent_table"], "left_anti"
    ).selectExpr(
        "row_id", "column_name", "parent_table", "table_name", "parent AS missing_id"
    )


def find_delete_blockers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_id: int | None = None,
) -> DataFrame:
    """Count rows that reference a load (the latest by default), per non-cascading foreign key."""
    source = Source(spark, data_dir)
    target = Target(source, Warehouse(spark, output_dir))
    load_id = target.latest_load() if load_id is None else load_id
    parent_keys_df = _select_parent_keys(target.rows().where(col("load_id") == load_id))
    return (
        _extract_references(
            target.rows(), _get_target_foreign_keys(source.codes, target, blocking=True)
        )
        .join(parent_keys_df, ["parent", "parent_table"], "left_semi")
        .selectExpr(
            "parent_table", "table_name AS child_table", "column_name AS child_column"
        )
        .groupBy("parent_table", "child_table", "child_column")
        .agg(count("*").alias("blocking_rows"))
    )


def _find_shortest_routes(
    edges: Collection[tuple[str, str]], starts: Sequence[str], max_depth: int
) -> list[tuple[str, int, str]]:
    """Return the depth and shortest route to each table reachable over (parent, child) edges.

    Uses breadth-first search and breaks ties lexicographically.
    """
    visited: dict[str, tuple[int, str]] = {}
    frontier = {(start, start) for start in starts}
    for depth in range(1, max_depth + 1):
        routes_by_child: dict[str, list[str]] = {}
        for table, route in frontier:
            for parent, child in edges:
                if parent == table and child not in visited:
                    routes_by_child.setdefault(child, []).append(route)
        visited.update(
            {child: (depth, min(routes)) for child, routes in routes_by_child.items()}
        )
        frontier = {
            (child, min(route + ROUTE_SEPARATOR + child for route in routes))
            for child, routes in routes_by_child.items()
        }
    return [(table, *depth_and_route) for table, depth_and_route in visited.items()]


def table_dependency_closure(
    spark: SparkSession,
    data_dir: str,
    starts: Sequence[str] = ("account", "contact"),
    max_depth: int = 6,
) -> DataFrame:
    """List every table that a rollback of accounts and contacts must clear, with its row count.

    The graph has one edge per foreign key rule regardless of data volume, so it is traversed on the
    driver and only the row counting is distributed.
    """
    source = Source(spark, data_dir)
    edges = {
        (parent, child)
        for child, _, parent in get_foreign_keys(source.codes, blocking=True)
    }
    routes = _find_shortest_routes(edges, starts, max_depth)
    tables_df = create_local_df(
        spark, routes, "table_name string, shortest_depth int, reached_via string"
    )
    row_counts_df = source.declared("target_rows").groupBy("table_name").count()
    return tables_df.join(row_counts_df, "table_name", "left").selectExpr(
        "table_name AS dependent_table",
        "shortest_depth",
        "reached_via",
        "nvl(count, 0) table_rows",
    )
