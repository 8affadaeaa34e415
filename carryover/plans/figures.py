"""Compute per-client summary metrics from a migration's published tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from carryover.operators.conform import union_all


@dataclass(frozen=True)
class Figure:
    """A per-load metric: the sum of ``value`` over a table's rows or their distinct keys."""

    table: str
    where: str = "true"
    distinct_on: Sequence[str] = ()
    value: str = "1"
    kind: str = "bigint"

    def values(self, df: DataFrame, name: str) -> DataFrame:
        """Return ``load_id`` and the metric value per row, after filtering and any deduplication."""
        filtered_df = df.where(self.where)
        if self.distinct_on:
            filtered_df = filtered_df.selectExpr(
                *self.distinct_on, "load_id"
            ).distinct()
        return filtered_df.selectExpr("load_id", f"{self.value} AS {name}")


DISTINCT_PAYMENTS = Figure(
    "payment", distinct_on=("debt_code", "zid", "upper(transaction_no)")
)
NOTE_ENTRIES = Figure("entry", "entry_kind LIKE 'note%'", distinct_on=("debt_code",))


def with_metrics(
    clients_df: DataFrame,
    loads_df: DataFrame,
    metrics: Mapping[str, Figure],
    read_table: Callable[[str], DataFrame | None],
) -> DataFrame:
    """Add metrics summed over each client's loads, defaulting to 0 for clients without loads.

    ``clients_df`` has one row per ``client_code``. ``read_table`` returns a table by name, or None
    if it was never built.
    """
    table_dfs = {name: read_table(metric.table) for name, metric in metrics.items()}
    value_dfs = [
        metrics[name].values(df, name)
        for name, df in table_dfs.items()
        if df is not None
    ]
    client_struct = struct(*clients_df.columns).alias("client")
    input_dfs = [
        clients_df.select("client_code", client_struct).withColumns(
            dict.fromkeys(metrics, lit(0))
        )
    ]
    if value_dfs:
        input_dfs.append(
            union_all(value_dfs).join(
                loads_df.select("load_id", "client_code"), "load_id"
            )
        )
    sum_exprs = [
        F.sum(name).cast(metric.kind).alias(name) for name, metric in metrics.items()
    ]
    subtotals_df = union_all(input_dfs).groupBy("client_code", "client").agg(*sum_exprs)
    totals_df = subtotals_df.groupBy("client_code").agg(
        F.max("client").alias("client"), *sum_exprs
    )
    return totals_df.where("client IS NOT NULL").select("client.*", *metrics)
