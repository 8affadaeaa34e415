"""Helpers to read actual shuffle and recursion row counts from executed plan metrics."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame


def _seq_to_list(scala_seq) -> list:
    return [scala_seq.apply(i) for i in range(scala_seq.size())]


def _iter_operators(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    else:
        children = (
            [node.plan()]
            if "QueryStage" in node.nodeName()
            else _seq_to_list(node.children())
        )
    for child in children:
        yield from _iter_operators(child)


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Run the query and count the rows written by shuffles whose schema includes ``column``."""
    df.collect()
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in _iter_operators(df._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames()
    )


def count_recursion_rows(df: DataFrame) -> int:
    """Run the query and count the rows its recursive CTEs produce across all iterations."""
    df.collect()
    return sum(
        node.metrics().apply("numOutputRows").value()
        for node in _iter_operators(df._jdf.queryExecution().executedPlan())
        if node.nodeName() == "UnionLoop"
    )
