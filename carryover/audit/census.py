"""Row counts per load for every table that has a lineage column."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline

from carryover.audit.loads import (
    LINEAGE_COLUMNS,
    get_known_loads,
    attribute_rows_to_loads,
)
from carryover.errors import MigrationError
from carryover.functions.literals import typed_literal, sql_literal
from carryover.functions.text import quoted
from carryover.operators.aggregate import fill_nulls_with_zero
from carryover.operators.conform import union_all
from carryover.runtime import MAX_TABLES_PER_JOB, collect_bookkeeping
from carryover.scratch import discarding_intermediates, materialize_each
from carryover.sources.source import Source
from carryover.sources.target import ORIGINAL, TARGET, Target
from carryover.sources.warehouse import Warehouse

CENSUS = "census"
IN_TARGET, IN_OUTPUT = "target", "output"

_TABLE_KEY = ("store", "table_name")
_LINEAGE_FLAGS = tuple(f"has_{column}" for column in LINEAGE_COLUMNS)
_TABLES_SCHEMA = f"array<struct<store string, table_name string, {' boolean, '.join(_LINEAGE_FLAGS)} boolean>>"


def _normalize_column_name(column: str) -> str:
    """Lowercase a name and remove underscores and spaces, so ``LoadID`` matches ``load_id``."""
    return re.sub("[_ ]", "", column.lower())


def _iter_tables_with_lineage(
    warehouse: Warehouse,
) -> Iterator[tuple[str, list[bool], DataFrame]]:
    """Yield (name, column presence flags, lineage values) for each published table with lineage."""
    for table in warehouse.tables():
        if table in (CENSUS, ORIGINAL, TARGET):
            continue
        df = warehouse.read(table)
        columns = {_normalize_column_name(name): quoted(name) for name in df.columns}
        matches = {
            name: columns.get(_normalize_column_name(name)) for name in LINEAGE_COLUMNS
        }
        if any(matches.values()):
            lineage_exprs = [
                f"try_cast({matches[name] or 'NULL'} AS bigint) AS {name}"
                for name in LINEAGE_COLUMNS
            ]
            key_exprs = (
                f"'{IN_OUTPUT}' AS store",
                f"{sql_literal(table)} AS table_name",
            )
            yield table, list(map(bool, matches.values())), df.selectExpr(
                *key_exprs, *lineage_exprs
            )


def _get_target_lineage_flags(
    target: Target, lineage_df: DataFrame
) -> dict[str, list[bool]]:
    """Return flags indicating which lineage columns each target table has.

    Target tables share one schema, so a column counts as present if any row has a non-null value.
    A table that was loaded empty defaults to the lineage columns that the build sets on every row.
    """
    default_flags = {
        part.table_name: [True, True, False] for part in target.stored_parts()
    }
    by_table = lineage_df.where(col("store") == IN_TARGET).groupBy("table_name")
    flags_df = by_table.agg(array(*[count(column) > 0 for column in LINEAGE_COLUMNS]))
    return default_flags | dict(collect_bookkeeping(flags_df, "tables"))


@discarding_intermediates()
def take_census(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count rows per load in every table that has a load, create-session or session column.

    Covers both target and output tables, distinguished by ``store``. Lineage columns are matched by
    name, ignoring case and underscores. A row counts once for a load if any lineage column matches
    its load ID or session ID. Loads come from the lookups, the load registry and any other load ID
    found in the data. The result has one row per table and load, including zero counts, with flags
    for the table's lineage columns. It is published as ``census``; no other table is modified.
    """
    source = Source(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    target, tables, scans = Target(source, warehouse), [], []
    for table, flags, df in _iter_tables_with_lineage(warehouse):
        tables.append((IN_OUTPUT, table, *flags))
        scans.append(df)
    if source.has(TARGET):
        scans.append(
            target.rows().selectExpr(
                f"'{IN_TARGET}' AS store", "table_name", *LINEAGE_COLUMNS
            )
        )
    if not scans:
        raise MigrationError(
            f"there is no target, and nothing is published in {warehouse.root}"
        )
    batches = map(union_all, batched(scans, MAX_TABLES_PER_JOB))
    batch_counts = [df.groupBy(*_TABLE_KEY, *LINEAGE_COLUMNS).count() for df in batches]
    lineage_df = materialize_each(batch_counts, "lineages")
    tables += [
        (IN_TARGET, name, *flags)
        for name, flags in _get_target_lineage_flags(target, lineage_df).items()
    ]

    loads_df = union_all(
        [get_known_loads(source, warehouse), lineage_df.select("load_id").dropna()]
    )
    loads_df = loads_df.distinct()
    tables_literal = typed_literal(
        [dict(zip((*_TABLE_KEY, *_LINEAGE_FLAGS), table)) for table in tables],
        _TABLES_SCHEMA,
    )
    load_tables_df = (
        loads_df.select("load_id").distinct().select("load_id", inline(tables_literal))
    )
    counts_df = load_tables_df.join(
        attribute_rows_to_loads(lineage_df, loads_df), ["load_id", *_TABLE_KEY], "left"
    )
    return warehouse.publish(
        CENSUS, fill_nulls_with_zero(counts_df, ["row_count", "session_only_rows"])
    )
