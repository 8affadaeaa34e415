"""Pushdown filters that let a Parquet scan skip rows a join would discard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from carryover.functions.literals import sql_literal
from carryover.operators.ordering import with_previous_non_null


def _build_outside_gaps_sql(key: str, gaps: Sequence[tuple[int, int]]) -> str:
    """Build a predicate excluding the sorted gaps, as a binary search to limit comparisons."""
    if not gaps:
        return "true"
    mid = len(gaps) // 2
    gap_start, gap_end = map(sql_literal, gaps[mid])
    lower_sql = _build_outside_gaps_sql(key, gaps[:mid])
    upper_sql = _build_outside_gaps_sql(key, gaps[mid + 1 :])
    return (
        f"({key} <= {gap_start} AND {lower_sql} OR {key} >= {gap_end} AND {upper_sql})"
    )


def build_range_filter(df: DataFrame, key: str, max_ranges: int) -> Column:
    """Build the tightest filter of up to ``max_ranges`` ranges covering the integer keys in ``df``.

    The ranges exclude the widest gaps between keys, and only their bounds are collected. When data
    is sorted by the key, files, row groups and pages that fall within a gap are skipped.
    """
    keys_df = with_previous_non_null(
        df.select(key).dropna().distinct(), [], [key], key, "_previous"
    )
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return lit(False)
    gap_width = col(key).cast("decimal(20, 0)") - col("_previous")
    gaps_df = (
        keys_df.where(gap_width > 1)
        .orderBy(gap_width.desc(), key)
        .select("_previous", key)
    )
    outside_gaps_sql = _build_outside_gaps_sql(
        key, sorted(gaps_df.take(max_ranges - 1))
    )
    return col(key).between(min_key, max_key) & expr(outside_gaps_sql)
