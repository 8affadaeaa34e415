"""Insert built loads into the target, making them visible to its audits, top-up jobs and rollback.

All target tables share one ID sequence. A migration reserves all its IDs from that sequence, so a
row has the same ID in the model and in the target. The tables to insert and their foreign keys are
derived from the built model rather than from a hardcoded list.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from carryover.model.build import ACTIVE, CROSSWALK, Build, list_model_tables
from carryover.model.catalog import PARENT_TABLES
from carryover.model.progress import Trace
from carryover.operators.conform import union_all
from carryover.operators.joins import hint_shuffle_join
from carryover.operators.ordering import assign_ids
from carryover.runtime import MAX_TABLES_PER_JOB, collect_bookkeeping, map_concurrently
from carryover.scratch import discarding_intermediates
from carryover.sources import layouts
from carryover.sources.id_ranges import ANY_TABLE
from carryover.sources.target import REFERENCE_COLUMNS, TargetPartition, Target
from carryover.sources.warehouse import Write

log = logging.getLogger(__name__)

# Tables internal to the migration. Every other model table is a business table.
WORKING_TABLES = (CROSSWALK, "list_issue", "staged_cost", "undecided_charge")

# Table and column mappings for names that differ between the model and the target.
_TARGET_NAMES = {"work_record": "time_on_account"}
_TARGET_COLUMNS = {
    "account": {"amount": "total_principal"},
    "address": {"detail": "address"},
    "contact": {"detail": "coalesce(last_name, entity_name)"},
    "correspondence": {"detail": "channel"},
    "work_record": {"session_id": "create_session_id"},
}


def get_target_table_name(table: str) -> str:
    """Return the target table name for a model table."""
    return _TARGET_NAMES.get(table, table)


def _get_parent_tables(table: str, columns: Sequence[str]) -> dict[str, str]:
    """Map the target's foreign key columns to their parent tables for the given model table."""
    referenced_tables = [
        PARENT_TABLES[name]
        for name in columns
        if name == f"{PARENT_TABLES.get(name)}_id"
    ]
    parents = {}
    for parent in referenced_tables:
        if parent != table:
            has_dedicated_column = f"{parent}_id" in REFERENCE_COLUMNS
            parents.setdefault(
                f"{parent}_id" if has_dedicated_column else "parent_id", parent
            )
    return parents


def get_target_foreign_keys(target: Target) -> set[tuple[str, str, str]]:
    """Return (table, column, parent table) for every foreign key that inserted rows can have."""
    warehouse = target.warehouse
    loaded_tables = {part.table_name for part in target.stored_parts()}
    return {
        (get_target_table_name(table), column, get_target_table_name(parent))
        for table in list_model_tables(warehouse)
        if get_target_table_name(table) in loaded_tables
        for column, parent in _get_parent_tables(
            table, warehouse.read(table).columns
        ).items()
    }


def _to_target_rows(table: str, rows: DataFrame, layout: StructType) -> DataFrame:
    exprs = {name: name for name in rows.columns if name not in REFERENCE_COLUMNS}
    exprs |= {
        column: f"{parent}_id"
        for column, parent in _get_parent_tables(table, rows.columns).items()
    }
    exprs |= {
        "table_name": f"'{get_target_table_name(table)}'",
        "status_id": str(ACTIVE),
    }
    exprs |= _TARGET_COLUMNS.get(table, {})
    if f"{table}_id" in rows.columns:
        exprs["row_id"] = f"{table}_id"
    dtypes = {field.name: field.dataType.simpleString() for field in layout}
    return rows.selectExpr(
        [
            f"try_cast({exprs.get(name, 'NULL')} AS {dtype}) {name}"
            for name, dtype in dtypes.items()
        ]
    )


def _select_row_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    tables_with_ids = [
        table for table, df in tables.items() if f"{table}_id" in df.columns
    ]
    return union_all(
        tables[name].selectExpr("load_id", f"{name}_id row_id")
        for name in tables_with_ids
    )


def _find_loads_with_id_conflicts(
    build: Build, target: Target, tables: Mapping[str, DataFrame]
) -> set[int]:
    """Return the loads containing an ID that the target has since assigned to one of its rows."""
    next_id = target.extent().next_id
    build.ids.skip_to(next_id)
    if tables["account"].where(col("account_id") < next_id).isEmpty():
        return set()
    candidate_ids_df = _select_row_ids(tables).where(col("row_id") < next_id)
    existing_ids_df = hint_shuffle_join(target.rows().select("row_id"))
    conflicts_df = (
        candidate_ids_df.join(existing_ids_df, "row_id", "left_semi")
        .select("load_id")
        .distinct()
    )
    return {row.load_id for row in collect_bookkeeping(conflicts_df, "loads")}


def _reassign_ids(build: Build, names: Sequence[str]) -> None:
    """Shift all IDs in the loads to a new range, using a constant offset to avoid a shuffle."""
    tables = {name: build.table(name) for name in names}
    min_id, max_id = (
        _select_row_ids(tables).agg(F.min("row_id"), F.max("row_id")).first()
    )
    offset = build.reserve(ANY_TABLE, max_id - min_id + 1) - min_id
    log.warning(
        "the target has used ids of loads %s; they move up by %d",
        build.load_ids,
        offset,
    )

    def shift_ids(table: str, rows: DataFrame) -> DataFrame:
        id_columns = [
            name
            for name in rows.columns
            if name in PARENT_TABLES or name == f"{table}_id"
        ]
        return rows.withColumns({name: col(name) + offset for name in id_columns})

    shifted_dfs = {table: shift_ids(table, df) for table, df in tables.items()}
    build.warehouse.commit(
        *build.warehouse.write_all(
            shifted_dfs, "load_id", build.load_ids, partitioned=build.partitioned
        )
    )


def _write_target_tables(
    build: Build, target: Target, tables: Mapping[str, DataFrame]
) -> list[Write]:
    """Write the tables to the target in batches, without committing."""
    schema = StructType.fromDDL(layouts.TARGET_ROWS_SCHEMA)
    reserve_ids = partial(build.reserve, ANY_TABLE)

    def union_tables(names: Sequence[str]) -> DataFrame:
        return union_all(_to_target_rows(name, tables[name], schema) for name in names)

    tables_with_ids = [
        name for name, df in tables.items() if f"{name}_id" in df.columns
    ]
    batch_dfs = {
        names: union_tables(names)
        for names in batched(tables_with_ids, MAX_TABLES_PER_JOB)
    }
    for names in batched(
        [name for name in tables if name not in tables_with_ids], MAX_TABLES_PER_JOB
    ):
        batch_dfs[names] = assign_ids(
            union_tables(names).drop("row_id"), "row_id", [], reserve_ids
        )

    def write_batch(names: Sequence[str]) -> Write:
        partitions = [
            TargetPartition(get_target_table_name(name), load_id)
            for name in names
            for load_id in build.load_ids
        ]
        return target.add(
            partitions, batch_dfs[names].select(schema.names), build.partitioned
        )

    return map_concurrently(build.source.spark, write_batch, batch_dfs)


@discarding_intermediates()
def enter_loads(build: Build, target: Target) -> None:
    """Append the loads' business table rows to the target without rewriting its existing rows.

    A live target that ignores the reserved ID ranges may have used IDs from them. Loads with
    conflicting IDs are renumbered first. Rows without an ID in the model are assigned one here.
    """
    build = replace(build, trace=Trace())
    built_tables = list(filter(build.has, list_model_tables(build.warehouse)))
    tables = {
        name: build.table(name) for name in built_tables if name not in WORKING_TABLES
    }
    with build.warehouse.as_one_commit():
        if conflicting_load_ids := _find_loads_with_id_conflicts(build, target, tables):
            loads = [
                load for load in build.loads if load.load_id in conflicting_load_ids
            ]
            _reassign_ids(replace(build, loads=loads), built_tables)
            tables = {name: build.table(name) for name in tables}
        writes = _write_target_tables(build, target, tables)
        target.commit(*writes, *build.ids.records(build.trace.id_ranges))
