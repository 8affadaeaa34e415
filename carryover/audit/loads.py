"""Row counts and metrics for each load in the target.

If ``output_dir`` is given, the target reflects the changes made by jobs that wrote there.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from carryover.functions.text import clean_text_sql
from carryover.operators.aggregate import control_totals, fill_nulls_with_zero
from carryover.operators.reshape import unpivot_roles
from carryover.plans.loads import LOAD_TABLE
from carryover.sources.source import Source
from carryover.sources.target import Target
from carryover.sources.warehouse import Warehouse

LINEAGE_COLUMNS = ("load_id", "create_session_id", "session_id")

# For each table in the load metrics, the lineage column that links its rows to a load.
METRIC_SCOPES = {
    "account": "load_id",
    "principal": "load_id",
    "cost": "load_id",
    "payment": "load_id",
    "bank_transaction": "load_id",
    "arrangement": "load_id",
    "allocation": "create_session_id",
    "account_contact": "create_session_id",
    "correspondence": "create_session_id",
    "time_on_account": "session_id",
}
AMOUNT_METRICS = {
    "total": ("sum", "amount"),
    "average": ("avg", "amount"),
    "minimum": ("min", "amount"),
    "maximum": ("max", "amount"),
}


def get_known_loads(source: Source, warehouse: Warehouse) -> DataFrame:
    """Return the ``load_id`` and ``session_id`` of the loads in the lookups or load registry."""
    labels_df = source.declared("lookup_labels").where("domain = 'load'")
    loads_df = labels_df.selectExpr("label_id AS load_id", "ref_id AS session_id")
    if warehouse.has(LOAD_TABLE):
        loads_df = loads_df.union(
            warehouse.read(LOAD_TABLE).where("NOT withdrawn").select(loads_df.columns)
        )
    return loads_df


def _read_rows_and_loads(
    source: Source, output_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    warehouse = Warehouse(source.spark, output_dir)
    return Target(source, warehouse).rows(), get_known_loads(source, warehouse)


def load_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scopes: Mapping[str, str] = METRIC_SCOPES,
    metrics: Mapping[str, tuple[str, str]] = AMOUNT_METRICS,
) -> DataFrame:
    """Compute metrics per load for each configured table, in a single scan of the target."""
    agg_exprs = control_totals(metrics)
    target_df, loads_df = _read_rows_and_loads(Source(spark, data_dir), output_dir)
    when_clauses = " ".join(
        f"WHEN '{table}' THEN {column}" for table, column in scopes.items()
    )
    metrics_df = (
        target_df.where(col("table_name").isin(*scopes))
        .groupBy("table_name", expr(f"CASE table_name {when_clauses} END AS scope"))
        .agg(count("*").alias("row_count"), *agg_exprs)
    )
    table_scopes = [
        {
            "table_name": table,
            "scope": col("load_id" if column == "load_id" else "session_id"),
        }
        for table, column in scopes.items()
    ]
    load_tables_df = unpivot_roles(loads_df, ["load_id"], table_scopes)
    joined_df = load_tables_df.join(metrics_df, ["table_name", "scope"], "left")
    metric_columns = ["row_count", *metrics]
    return fill_nulls_with_zero(joined_df, metric_columns).select(
        "load_id", "table_name", *metric_columns
    )


def attribute_rows_to_loads(lineage_df: DataFrame, loads_df: DataFrame) -> DataFrame:
    """Attribute row counts, grouped by table and lineage, to each load matching on ID or session.

    The input is pre-aggregated, so matching on all three lineage columns involves only a few rows
    per load and table.
    """
    table_key = lineage_df.drop(*LINEAGE_COLUMNS, "count").columns
    counts_df = lineage_df.withColumnRenamed("load_id", "own_load")
    unpivoted_df = counts_df.selectExpr(
        "*",
        "stack(3, 'load', own_load, 'session', create_session_id, 'session', session_id)",
    )
    loads_df = loads_df.selectExpr(
        "load_id", "stack(2, 'load', load_id, 'session', session_id)"
    )
    return (
        unpivoted_df.join(loads_df, ["col0", "col1"])
        .select("load_id", *counts_df.columns)
        .distinct()
        .groupBy("load_id", *table_key)
        .agg(
            F.sum("count").alias("row_count"),
            expr("sum(IF(own_load <=> load_id, 0, count)) AS session_only_rows"),
        )
    )


def load_census(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count rows per load and target table, matching on load ID or either session column."""
    target_df, loads_df = _read_rows_and_loads(Source(spark, data_dir), output_dir)
    return attribute_rows_to_loads(
        target_df.groupBy("table_name", *LINEAGE_COLUMNS).count(), loads_df
    )


def list_client_loads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List each client entity's loads with their account counts."""
    source = Source(spark, data_dir)
    clients_df = source.declared("lookup_labels").where(
        "domain = 'entity' AND parent_id IS NOT NULL"
    )
    accounts_df = Target(source, Warehouse(spark, output_dir)).rows("account")
    return (
        clients_df.selectExpr(
            "label_id entity_id", f"upper({clean_text_sql('label')}) client_code"
        )
        .join(accounts_df.groupBy("entity_id", "load_id").count(), "entity_id", "left")
        .selectExpr(
            "entity_id", "client_code", "load_id", "coalesce(count, 0) AS accounts"
        )
    )
