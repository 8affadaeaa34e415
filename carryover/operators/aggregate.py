"""Deduplication, control totals and ordered string concatenation."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    length,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    upper,
)

from carryover.errors import MappingError, ReconciliationError
from carryover.functions.numbers import MONEY, money_average, money_total
from carryover.operators.ordering import with_running_total
from carryover.runtime import collect_bookkeeping

_METRICS: dict[str, Callable[[str], Column]] = {
    "count": count,
    "sum": money_total,
    "avg": money_average,
    "min": lambda column: coalesce(F.min(column), lit(0)).cast(MONEY),
    "max": lambda column: coalesce(F.max(column), lit(0)).cast(MONEY),
}


def merge_duplicates(
    df: DataFrame, combine: Mapping[str, Callable[[str], Column]] | None = None
) -> DataFrame:
    """Deduplicate rows case-insensitively, keeping the minimum value of each string column.

    Nulls compare equal. Columns in ``combine`` are excluded from the comparison and merged with
    the given aggregate function.
    """
    combine = combine or {}
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in combine
    ]
    exact_cols = [
        name for name in df.columns if name not in string_cols and name not in combine
    ]
    aggregations = {**dict.fromkeys(string_cols, F.min), **combine}
    if not aggregations:
        return df.distinct()
    # min() on strings forces a sort-based aggregation. A leading hash key speeds up the sort by
    # resolving most comparisons on the first key.
    return (
        df.groupBy(
            F.hash(lit(0), *exact_cols),
            *exact_cols,
            *[upper(name) for name in string_cols],
        )
        .agg(*[agg_func(name).alias(name) for name, agg_func in aggregations.items()])
        .select(df.columns)
    )


def control_totals(metrics: Mapping[str, tuple[str, str]]) -> list[Column]:
    """Build aggregate expressions from ``{alias: (kind, column)}``.

    Each aggregate is exact and returns 0 when there are no values.
    """
    unknown_kinds = sorted({kind for kind, _ in metrics.values()} - set(_METRICS))
    if unknown_kinds:
        raise MappingError(
            f"unknown metric kinds {unknown_kinds}; choose from {list(_METRICS)}"
        )
    return [
        _METRICS[kind](column).alias(name) for name, (kind, column) in metrics.items()
    ]


def require_equal_totals(
    description: str, expected_df: DataFrame, actual_df: DataFrame
) -> None:
    """Compare column totals in a single job and raise ``ReconciliationError`` if any differ.

    DataFrames with a ``load_id`` are compared per load, and the error lists the mismatched loads.
    """
    metric_cols = actual_df.drop("load_id").columns
    negated_df = actual_df.withColumns({name: -col(name) for name in metric_cols})
    grouped = expected_df.unionByName(negated_df).groupBy(
        actual_df.drop(*metric_cols).columns
    )
    diff_df = grouped.agg(*[F.sum(name).alias(name) for name in metric_cols])
    mismatched_df = diff_df.where(" OR ".join(f"{name} != 0" for name in metric_cols))
    if mismatches := [
        row.asDict() for row in collect_bookkeeping(mismatched_df, "loads")
    ]:
        load_ids = [row["load_id"] for row in mismatches if "load_id" in row]
        raise ReconciliationError(
            f"{description} fall short of what was read by {mismatches[:5]}", load_ids
        )


def weighted_counts(weight_col: str, conditions: Mapping[str, str]) -> list[Column]:
    """Build conditional counts over pre-aggregated rows by summing ``weight_col``."""
    return [
        expr(f"sum(IF({condition}, {weight_col}, 0)) AS {name}")
        for name, condition in conditions.items()
    ]


def fill_nulls_with_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls in ``columns`` with 0, e.g. after an outer join, preserving data types."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {name: expr(f"coalesce({name}, CAST(0 AS {dtypes[name]}))") for name in columns}
    )


def ordered_concat(
    df: DataFrame,
    keys: Sequence[str],
    text_col: str,
    order_by: Sequence[str],
    separator: str = "",
    combine: Mapping[str, Callable[[str], Column]] | None = None,
    split: bool = False,
) -> DataFrame:
    """Concatenate ``text_col`` per key in ascending ``order_by`` order, breaking ties by text.

    Columns in ``combine`` are also aggregated, using ``sum``, ``min`` or ``max``. With ``split``,
    rows are range-partitioned so that each key is sorted and concatenated across many tasks. The
    final task for a key then only concatenates one partial result per range.
    """

    def concat_groups(
        input_df: DataFrame, group_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> DataFrame:
        sorted_texts = sort_array(collect_list(struct(*sort_cols, text_col)))[text_col]
        extra_aggs = [
            agg_func(name).alias(name) for name, agg_func in (combine or {}).items()
        ]
        return input_df.groupBy(*group_cols).agg(
            array_join(sorted_texts, separator).alias(text_col), *extra_aggs
        )

    if not split:
        return concat_groups(df, keys, order_by)
    partitioned_df = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*keys, *order_by, text_col, "_origin")
        .withColumn("_range", spark_partition_id())
    )
    return concat_groups(
        concat_groups(partitioned_df, [*keys, "_range"], order_by), keys, ["_range"]
    )


def paged_concat(
    df: DataFrame,
    keys: Sequence[str],
    text_col: str,
    order_by: Sequence[str],
    page_size: int,
    combine: Mapping[str, Callable[[str], Column]] | None = None,
    split: bool = False,
) -> DataFrame:
    """Like :func:`ordered_concat` without a separator, but in pages numbered by ``page_no``.

    Each page contains the strings that start within its ``page_size`` characters. Output values
    are therefore limited to ``page_size`` plus the length of one string, regardless of group size.
    """
    sized_df = df.withColumn("_size", length(text_col))
    if split:
        offsets_df = with_running_total(sized_df, keys, order_by, "_size", "_end")
    else:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
        offsets_df = sized_df.withColumn("_end", F.sum("_size").over(cumulative_window))
    paged_df = offsets_df.selectExpr(
        "*", f"(_end - _size) DIV {page_size:d} + 1 AS page_no"
    )
    return ordered_concat(
        paged_df, [*keys, "page_no"], text_col, ["_end"], combine=combine
    )
