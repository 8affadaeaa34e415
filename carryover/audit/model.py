"""Referential integrity checks on a published model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from carryover.errors import MigrationError
from carryover.findings import report_findings
from carryover.model.build import list_model_tables
from carryover.model.catalog import PARENT_TABLES, is_required
from carryover.operators.aggregate import weighted_counts, fill_nulls_with_zero
from carryover.operators.conform import union_all
from carryover.operators.joins import flag_matching, aggregate_per_key
from carryover.runtime import collect_bookkeeping, create_local_df, apply_default_conf
from carryover.scratch import discarding_intermediates, materialize
from carryover.settings import DEFAULTS, Settings
from carryover.sources.warehouse import Warehouse

LINK_COUNTS = "link_count"
DANGLING = "dangling_reference"

_LINK_COLUMNS = ["table_name", "column_name", "parent_table"]
_LINK_STATE_CONDITIONS = {
    "linked": "found",
    "unlinked": "id IS NULL AND NOT found",
    "dangling": "id IS NOT NULL",
}


def _count_references(
    warehouse: Warehouse,
) -> tuple[list[tuple[str, str, str]], DataFrame]:
    """Return the foreign keys and row counts by link state; ``id`` is null unless dangling."""
    foreign_keys = []
    reference_dfs = []
    parent_dfs = []
    for table in list_model_tables(warehouse):
        df, primary_key = warehouse.read(table), f"{table}_id"
        if primary_key in df.columns:
            parent_dfs.append(
                df.selectExpr("load_id", f"'{table}' parent_table", f"{primary_key} id")
            )
        fk_columns = [
            name for name in df.columns if name in PARENT_TABLES and name != primary_key
        ]
        foreign_keys += [(table, name, PARENT_TABLES[name]) for name in fk_columns]
        if stack_args := ", ".join(
            f"'{name}', '{PARENT_TABLES[name]}', {name}" for name in fk_columns
        ):
            stack_sql = f"stack({len(fk_columns)}, {stack_args}) AS (column_name, parent_table, id)"
            reference_dfs.append(
                df.selectExpr("load_id", f"'{table}' AS table_name", stack_sql)
            )
    if not reference_dfs or not parent_dfs:
        raise MigrationError(f"no linked tables are published in {warehouse.root}")
    counts_df = aggregate_per_key(
        union_all(reference_dfs),
        ["load_id", *_LINK_COLUMNS, "id"],
        count("*").alias("n"),
    )
    # Use a sort-merge join: the model's full set of IDs is too large to broadcast, and a sort can
    # spill to disk whereas a hash table cannot.
    parent_keys_df = union_all(parent_dfs).hint("merge")
    return foreign_keys, (
        flag_matching(
            counts_df, parent_keys_df, ["load_id", "parent_table", "id"], "found"
        )
        .groupBy("load_id", *_LINK_COLUMNS, "found", expr("IF(found, NULL, id) AS id"))
        .agg(F.sum("n").alias("row_count"))
    )


@discarding_intermediates()
def check_model_links(
    spark: SparkSession, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count linked, unlinked and dangling rows per foreign key column, matching within each load.

    The counts are published as ``link_count`` and the dangling values as ``dangling_reference``;
    no model table is modified. The check fails on dangling references or null required ones.
    """
    apply_default_conf(spark)
    warehouse = Warehouse(spark, output_dir)
    foreign_keys, references_df = _count_references(warehouse)
    references_df = materialize(references_df, "references")
    state_counts_df = references_df.groupBy(*_LINK_COLUMNS).agg(
        *weighted_counts("row_count", _LINK_STATE_CONDITIONS)
    )
    foreign_keys_df = create_local_df(
        spark,
        foreign_keys,
        "table_name string, column_name string, parent_table string",
    )
    reports = {
        LINK_COUNTS: fill_nulls_with_zero(
            foreign_keys_df.join(state_counts_df, _LINK_COLUMNS, "left"),
            list(_LINK_STATE_CONDITIONS),
        ),
        DANGLING: references_df.where(_LINK_STATE_CONDITIONS["dangling"]).drop("found"),
    }
    warehouse.commit(*warehouse.write_all(reports))
    counts_df = warehouse.read(LINK_COUNTS)
    findings = []
    for table, column, _, _, unlinked, dangling in sorted(
        collect_bookkeeping(counts_df, "links")
    ):
        if dangling:
            findings.append(f"{table}.{column} dangles in {dangling} rows")
        if unlinked and is_required(table, column):
            findings.append(f"{table}.{column} is null in {unlinked} rows")
    report_findings(warehouse, "model links", findings, settings)
    return counts_df
