"""Row numbering, running totals and gaps-and-islands over data too large for a single task.

Rows are range-partitioned into *segments* and materialized once to freeze the sampled boundaries.
Each segment is then processed independently, with only one value carried over to the next.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    struct,
    when,
)

from carryover.functions.literals import sql_literal
from carryover.functions.text import quoted
from carryover.scratch import materialize

# monotonically_increasing_id stores the row position in these low bits and the partition id above.
_POSITION_BITS = 33
POSITION_IN_TASK = f"(monotonically_increasing_id() & {2**_POSITION_BITS - 1})"


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str], compared_last: Sequence[str] = ()
) -> DataFrame:
    """Sort rows globally by range-partitioning and sorting within partitions.

    Ties are broken by a row hash and then by the ``compared_last`` columns, which the hash
    excludes, so the result is independent of input order. Exact duplicates are distinguished by
    their source partition so that they too can span multiple segments.
    """
    hash_cols = [quoted(name) for name in df.columns if name not in compared_last]
    hash_args = ", ".join(f"{name}, isnull({name})" for name in hash_cols) or "0"
    sort_keys = [*order_by, "_row_hash", *map(quoted, compared_last)]
    return (
        df.selectExpr(
            "*",
            f"xxhash64({hash_args}) AS _row_hash",
            "spark_partition_id() AS _origin",
        )
        .repartitionByRange(*sort_keys, "_origin")
        .sortWithinPartitions(*sort_keys)
        .drop("_row_hash", "_origin")
    )


def _stored(df: DataFrame) -> DataFrame:
    """Materialize rows with their partition id as ``_segment`` and their ``_position`` in it."""
    position = f"{POSITION_IN_TASK} AS _position"
    return materialize(
        df.selectExpr("*", "spark_partition_id() AS _segment", position), "order"
    )


def _materialize_segments(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    return _stored(_range_partition_and_sort(df, order_by))


def assign_ids(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    first: int | Callable[[int], int] = 1,
    compared_last: Sequence[str] = (),
) -> DataFrame:
    """Assign deterministic, consecutive ids in the given order.

    Ids start at ``first``, or at ``first(row_count)`` if it is callable. If ``order_by`` is empty,
    rows are numbered in their current order without a shuffle or sort. The ``compared_last``
    columns only break ties between rows that are equal in all other columns.
    """
    observation = Observation()
    ordered_df = (
        _range_partition_and_sort(df, order_by, compared_last) if order_by else df
    )
    segments = _stored(ordered_df.observe(observation, count("*").alias("rows")))
    if len(segments.inputFiles()) > 1:
        sizes = dict(segments.groupBy("_segment").count().collect())
        counts = [sizes.get(segment, 0) for segment in range(max(sizes, default=0))]
        offsets = ", ".join(map(sql_literal, accumulate(counts, initial=0)))
        row_count = sum(sizes.values())
        row_index = f"array({offsets})[_segment] + _position"
    else:
        row_count = observation.get["rows"]
        row_index = "_position"
    start = sql_literal(first(row_count) if callable(first) else first)
    return segments.selectExpr(
        f"{start} + {row_index} AS {output_col}", *map(quoted, df.columns)
    )


def _with_carry(
    segments: DataFrame, keys: Sequence[str], summary: Column, carry: Column
) -> DataFrame:
    """Add ``_carry``, computed from the ``_summary`` of each key's preceding segments.

    Only keys that span a segment boundary have one, so at most one row per segment is broadcast.
    """
    key_window = Window.partitionBy(*keys).orderBy("_segment")
    carry_df = (
        segments.groupBy(*keys, "_segment")
        .agg(summary.alias("_summary"))
        .withColumn(
            "_carry", carry.over(key_window.rowsBetween(Window.unboundedPreceding, -1))
        )
        .where("_carry IS NOT NULL")
        .select(struct(*keys, "_segment").alias("_place"), "_carry")
    )
    keyed_df = segments.withColumn("_place", struct(*keys, "_segment"))
    return keyed_df.join(broadcast(carry_df), "_place", "left").drop("_place")


def _segment_window(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys, "_segment").orderBy("_position")


def _with_running_total(
    segments: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    running_window = _segment_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    with_carry_df = _with_carry(segments, keys, F.sum(value), F.sum("_summary"))
    total = F.sum(value).over(running_window) + coalesce("_carry", lit(0))
    return with_carry_df.withColumn(output_col, total).drop(
        "_carry", "_segment", "_position"
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add a per-key running total of a non-null column, including the current row."""
    return _with_running_total(
        _materialize_segments(df, [*keys, *order_by]), keys, col(value_col), output_col
    )


def label_islands(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    break_on: Sequence[str],
    numbered: bool = True,
) -> DataFrame:
    """Label each key's islands: runs of consecutive rows with equal ``break_on`` values.

    Adds ``starts_island``. If ``numbered``, an extra pass also adds ``island``, numbered from 1 per
    key. Nulls never compare equal, and gaps in the ``order_by`` values do not end an island.
    """
    state = struct(*break_on)
    segments = _materialize_segments(df, [*keys, *order_by])
    with_carry_df = _with_carry(
        segments, keys, max_by(state, "_position"), last("_summary")
    )
    previous = coalesce(lag(state).over(_segment_window(keys)), "_carry")
    matches_previous = " AND ".join(f"{name} = _previous.{name}" for name in break_on)
    flagged_df = (
        with_carry_df.withColumn("_previous", previous)
        .withColumn("starts_island", expr(f"({matches_previous}) IS NOT TRUE"))
        .drop("_previous", "_carry")
    )
    if not numbered:
        return flagged_df.drop("_segment", "_position")
    return _with_running_total(
        flagged_df, keys, col("starts_island").cast("bigint"), "island"
    )


def with_previous_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the last non-null ``value_col`` from preceding rows with the same key, or null if none."""
    segments = _materialize_segments(df, [*keys, *order_by])
    last_in_segment = max_by(value_col, when(isnotnull(value_col), col("_position")))
    with_carry_df = _with_carry(
        segments, keys, last_in_segment, last("_summary", ignorenulls=True)
    )
    preceding_window = _segment_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    previous = coalesce(
        last(value_col, ignorenulls=True).over(preceding_window), "_carry"
    )
    return with_carry_df.withColumn(output_col, previous).drop(
        "_carry", "_segment", "_position"
    )
