"""Handle data skew by processing heavy keys separately, with more parallelism."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from carryover.functions.literals import null_safe_isin

MAX_LISTED_KEYS = 10_000

# With dynamic allocation, an idle cluster reports very few cores.
_MIN_CORES = 8


@dataclass(frozen=True)
class HeavyKeys:
    """The skewed values of a column, whose groups are too large for one task.

    ``any_large`` indicates whether any group, heavy or not, exceeds the ``heavy_rows`` threshold.
    """

    column: str
    values: Sequence
    any_large: bool = False

    @classmethod
    def among(
        cls, rows: DataFrame, column: str, heavy_rows: int, weight: str = "1"
    ) -> HeavyKeys:
        """Detect the heavy keys in ``column``, reading only that column.

        For pre-aggregated input, ``weight`` gives the number of rows each input row represents.

        A group of up to ``heavy_rows`` rows is never heavy, and one over ten times that size always
        is. In between, splitting is worthwhile only if it exceeds one core's share of the table.
        """
        count_expr = expr(f"sum({weight}) AS count")
        counts_df = rows.where(isnotnull(column)).groupBy(column).agg(count_expr)
        large_groups = dict(
            counts_df.where(col("count") > heavy_rows).take(MAX_LISTED_KEYS + 1)
        )
        if not large_groups:
            return cls(column, [])
        num_cores = max(rows.sparkSession.sparkContext.defaultParallelism, _MIN_CORES)
        threshold = max(
            heavy_rows,
            min(rows.agg(count_expr).first()[0] // num_cores, 10 * heavy_rows),
        )
        if len(large_groups) > MAX_LISTED_KEYS:
            large_groups = dict(
                counts_df.where(col("count") > threshold).take(MAX_LISTED_KEYS + 1)
            )
        return cls(
            column,
            [value for value, size in large_groups.items() if size > threshold],
            True,
        )

    def apart(
        self, rows: DataFrame, transform: Callable[[DataFrame, bool], DataFrame]
    ) -> DataFrame:
        """Apply ``transform(rows, split)`` to heavy and other keys separately and union the results.

        When ``split`` is true, the transform must distribute each group across tasks. That needs
        extra shuffles, so only heavy keys are split. If there are too many heavy keys to list,
        every group is split.
        """
        if not self.values or len(self.values) > MAX_LISTED_KEYS:
            return transform(rows, bool(self.values))
        is_heavy = null_safe_isin(self.column, self.values)
        return transform(rows.where(is_heavy), True).unionByName(
            transform(rows.where(~is_heavy), False)
        )
