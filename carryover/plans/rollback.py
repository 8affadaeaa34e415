"""Roll back a load and cascade the delete to all rows that depend on it."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Collection
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, expr, isnotnull, when

from carryover.errors import LoadError, ReconciliationError
from carryover.functions.literals import null_safe_isin
from carryover.model.build import list_model_tables
from carryover.operators.conform import union_all
from carryover.operators.graph import dependents
from carryover.plans.loads import LoadRegister
from carryover.runtime import MAX_TABLES_PER_JOB, create_local_df
from carryover.scratch import discarding_intermediates, materialize_each
from carryover.sources.source import Source
from carryover.sources.target import REFERENCE_COLUMNS, Target, count_rows_per_partition
from carryover.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

WITHDRAWAL_TABLE = "withdrawal"
_ROLLBACK_CHOICE_TABLE = "rollback_choice"


def _remove_rows(
    target: Target, to_remove_df: DataFrame, dropped_load_ids: Collection[int] = ()
) -> DataFrame:
    """Remove rows from the target and record them in the ``removed_row`` audit table.

    The audit rows are written first, so they are fixed before anything changes, and identify the
    affected partitions. Partitions of ``dropped_load_ids`` are dropped, the few others are
    rewritten, and the rest of the target is untouched. All changes are committed atomically, so
    readers never see a child row without its parent.
    """
    warehouse = target.warehouse
    audit_write = warehouse.write("removed_row", to_remove_df, replaces=False)
    removed_df = warehouse.read_back(audit_write)
    partition_counts = count_rows_per_partition(removed_df)
    table_counts = Counter()
    partitions_to_drop = {
        partition
        for partition in (*partition_counts, *target.stored_parts())
        if partition.load_id in dropped_load_ids
    }
    changes = [target.removal(partitions_to_drop)] if partitions_to_drop else []
    if partitions_to_rewrite := partition_counts.keys() - partitions_to_drop:
        row_deletes_df = removed_df.where(~null_safe_isin("load_id", dropped_load_ids))
        changes.append(
            target.rewrite(
                partitions_to_rewrite,
                lambda df: df.join(row_deletes_df, "row_id", "anti"),
            )
        )
        if (
            not warehouse.read_back(changes[-1])
            .join(row_deletes_df, "row_id", "left_semi")
            .isEmpty()
        ):
            raise ReconciliationError(
                "rows that were to be removed are still in the target"
            )
    if changes:
        target.commit(*changes, audit_write)
    for partition, count in partition_counts.items():
        table_counts[partition.table_name] += count
    log.info("removed rows per table: %s", dict(table_counts))
    return removed_df.drop("load_id")


@discarding_intermediates()
def _roll_back(target: Target, load_ids: Collection[int]) -> DataFrame:
    target_df = target.rows()
    in_load = null_safe_isin("load_id", load_ids)
    accounts_df = (
        target.rows("account")
        .where(in_load)
        .selectExpr("row_id AS account_id", "1 AS own")
    )
    unshared_contacts_df = (
        target.rows("account_contact")
        .join(accounts_df, "account_id", "left")
        .groupBy(col("contact_id").alias("row_id"))
        .agg(bool_and(isnotnull("own")).alias("only_own"))
        .where("only_own")
        .join(target.rows("contact"), "row_id", "left_semi")
    )
    roots_df = (
        target_df.where(in_load)
        .select("row_id")
        .union(unshared_contacts_df.select("row_id"))
    )
    to_remove_df = target_df.join(
        dependents(target_df, roots_df, REFERENCE_COLUMNS, "parent_id"), "row_id"
    )
    reason = when(in_load, "load").when(col("depth") == 0, "unshared_contact")
    reason = reason.otherwise("dependent")
    audit_df = to_remove_df.select(
        "row_id", "table_name", "load_id", reason.alias("reason"), "depth"
    )
    return _remove_rows(target, audit_df, load_ids)


def _choose_latest_load(target: Target) -> int | None:
    """Return the target's latest load ID and persist it, so a retry won't pick an earlier load."""
    warehouse = target.warehouse
    chosen_ids = warehouse.slices(_ROLLBACK_CHOICE_TABLE)
    latest_id = max(chosen_ids | {target.latest_load()} - {None}, default=None)
    if latest_id is not None and latest_id not in chosen_ids:
        choice_df = create_local_df(
            warehouse.spark, [(latest_id,)], "chosen_load bigint"
        )
        warehouse.commit(
            warehouse.write(
                _ROLLBACK_CHOICE_TABLE, choice_df, "chosen_load", [latest_id]
            )
        )
    return latest_id


def rollback_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_id: int | None = None,
) -> DataFrame:
    """Remove a load from the target and return the removed rows.

    A pre-existing contact is also removed if only this load's accounts link to it. The delete
    cascades to any row that references a removed row, regardless of origin. A load built in this
    output is also withdrawn from the model. Defaults to the latest load; earlier loads require an
    explicit ``load_id``.
    """
    warehouse = Warehouse(spark, output_dir)
    target = Target(Source(spark, data_dir), warehouse)
    registry = LoadRegister(warehouse)
    with warehouse.as_one_commit():
        load_ids = {_choose_latest_load(target) if load_id is None else load_id} - {
            None
        }
        registry.withdraw(list(filter(registry.knows, load_ids)))
        return _roll_back(target, load_ids)


@discarding_intermediates()
def sweep_stranded_complaints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove orphaned complaints, whose account no longer exists, and all their descendants."""
    target = Target(Source(spark, data_dir), Warehouse(spark, output_dir))
    target_df = target.rows()
    accounts_df = target.rows("account").selectExpr("row_id AS account_id")
    complaints_df = target.rows("complaint").where("account_id IS NOT NULL")
    orphaned_df = complaints_df.join(accounts_df, "account_id", "left_anti")
    to_remove_df = target_df.join(
        dependents(target_df, orphaned_df, ["parent_id"], "parent_id"), "row_id"
    )
    audit_df = to_remove_df.selectExpr(
        "row_id", "table_name", "load_id", "depth", "root_id complaint_id"
    )
    return _remove_rows(target, audit_df)


def clear_from_target(warehouse: Warehouse, load_ids: Collection[int]) -> None:
    """Roll back any of the given loads that were written to the target from this warehouse."""
    target = Target(None, warehouse)
    if target_load_ids := {
        partition.load_id for partition in target.stored_parts()
    }.intersection(load_ids):
        _roll_back(target, target_load_ids)


@discarding_intermediates()
def withdraw_load(spark: SparkSession, output_dir: str, load_id: int) -> DataFrame:
    """Withdraw a load published in this warehouse and return the removed row count per table.

    Every model row carries its load ID and references only rows from the same load, so this is a
    single commit with no rows rewritten. The counts are saved in the ``withdrawal`` table, and the
    client can be migrated again. Repeated calls remove nothing; unknown loads raise ``LoadError``.
    """
    warehouse = Warehouse(spark, output_dir)
    registry = LoadRegister(warehouse)
    tables = sorted(
        set(registry.tables_of([load_id])).intersection(list_model_tables(warehouse))
    )
    if not (
        tables
        or registry.knows(load_id)
        or load_id in warehouse.slices(WITHDRAWAL_TABLE)
    ):
        raise LoadError(f"there is no load {load_id} in {warehouse.root}")

    def read_weighted_rows(weight: int) -> list[DataFrame]:
        load_dfs = {
            table: warehouse.read_slices(table, "load_id", [load_id])
            for table in tables
        }
        return [
            load_dfs[table].selectExpr(f"'{table}' table_name", f"{weight} n")
            for table in tables
        ]

    def sum_weights_by_table(dfs: Collection[DataFrame]) -> DataFrame:
        return union_all(dfs).groupBy("table_name").agg(F.sum("n").alias("n"))

    with warehouse.as_one_commit():
        zero_counts_df = create_local_df(
            spark, [(table, 0) for table in tables], "table_name string, n bigint"
        )
        before_dfs = read_weighted_rows(1)
        clear_from_target(warehouse, list(filter(registry.knows, [load_id])))
        registry.withdraw([load_id])
        count_dfs = map(
            sum_weights_by_table,
            batched(before_dfs + read_weighted_rows(-1), MAX_TABLES_PER_JOB),
        )
        removed_counts = materialize_each(
            [zero_counts_df, *count_dfs], "withdrawn"
        ).groupBy("table_name")
        removed_counts = removed_counts.agg(
            F.sum("n").alias("row_count"), expr(f"{load_id}L AS withdrawn_load")
        )
        report_write = warehouse.write(
            WITHDRAWAL_TABLE,
            removed_counts,
            "withdrawn_load",
            [load_id],
            replaces=False,
        )
        warehouse.commit(report_write)
    return warehouse.read_back(report_write).drop("withdrawn_load")
