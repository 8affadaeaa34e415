"""Archive client deliveries and move old snapshots to cold storage."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from itertools import chain

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, upper

from carryover.filesystem import get_size_bytes
from carryover.functions.dates import moment
from carryover.functions.literals import null_safe_isin
from carryover.functions.text import clean_text
from carryover.operators.conform import union_all
from carryover.runtime import collect_bookkeeping, map_concurrently, create_local_df
from carryover.settings import DEFAULTS, Settings
from carryover.sources.layouts import STAGED_TABLES
from carryover.sources.source import Source
from carryover.sources.warehouse import Warehouse, Write

log = logging.getLogger(__name__)

CATALOG_TABLE = "archive_catalog"
CLIENT_COLUMN = "archived_client"
RECLAIMABLE_TABLE = "reclaimable_folder"
SNAPSHOTS_AT_ONCE = 10_000

# (client code, ID of the load it is archived under, load timestamp)
ArchivedLoad = tuple[str, int, datetime | None]

_SNAPSHOT_KEY = ["client_code", "table_name"]
_CATALOG_SCHEMA = """snapshot string, client_code string, table_name string, load_id bigint,
    archived_at timestamp_ntz, swept_at timestamp_ntz"""


def _archive_table_name(table: str) -> str:
    return f"archive_{table}"


def _read_snapshots_with_client(
    warehouse: Warehouse, writes: Sequence[Write]
) -> DataFrame:
    """Read snapshot rows and add the client code as ``archived_client``."""
    return warehouse.read_back(*writes).withColumn(CLIENT_COLUMN, col(writes[-1].key))


def _with_row_counts(
    entries_df: DataFrame, snapshot_dfs: Mapping[str, DataFrame], name: str
) -> DataFrame:
    """Add each snapshot's row count to its catalog entry as column ``name``."""
    if not snapshot_dfs:
        return entries_df.withColumn(name, lit(0).cast("bigint"))
    keys_df = union_all(
        df.select(
            col(CLIENT_COLUMN).alias("client_code"), lit(table).alias("table_name")
        )
        for table, df in snapshot_dfs.items()
    )
    counts_df = keys_df.groupBy(*_SNAPSHOT_KEY).agg(count("*").alias(name))
    return entries_df.join(counts_df, _SNAPSHOT_KEY, "left").fillna(0, [name])


def _write_snapshots(
    warehouse: Warehouse, table: str, rows: DataFrame, clients: Sequence[str]
) -> Write:
    filtered_df = rows.where(null_safe_isin(CLIENT_COLUMN, clients))
    return warehouse.write(
        _archive_table_name(table),
        filtered_df,
        CLIENT_COLUMN,
        clients,
        partitioned=True,
    )


def _build_catalog_entries(
    spark: SparkSession, tables: Collection[str], loads: Sequence[ArchivedLoad]
) -> tuple[list[str], DataFrame]:
    """Return the snapshot names and catalog entries for the given tables and loads."""
    rows = [
        (f"{client}/{table}", client, table, load_id, archived_at, None)
        for client, load_id, archived_at in loads
        for table in tables
    ]
    return [name for name, *_ in rows], create_local_df(spark, rows, _CATALOG_SCHEMA)


def _commit_snapshots(
    warehouse: Warehouse,
    snapshot_writes: Mapping[str, Sequence[Write]],
    loads: Sequence[ArchivedLoad],
) -> DataFrame:
    """Atomically replace the clients' previous snapshots and catalog entries."""
    snapshot_names, entries_df = _build_catalog_entries(
        warehouse.spark, snapshot_writes, loads
    )
    snapshot_dfs = {
        table: _read_snapshots_with_client(warehouse, writes)
        for table, writes in snapshot_writes.items()
    }
    catalog_df = _with_row_counts(entries_df, snapshot_dfs, "rows_archived")
    catalog_write = warehouse.write(
        CATALOG_TABLE, catalog_df, "snapshot", snapshot_names
    )
    warehouse.commit(*chain(*snapshot_writes.values()), catalog_write)
    return warehouse.read_back(catalog_write)


def archive_published(
    warehouse: Warehouse, tables: Collection[str], loads: Sequence[ArchivedLoad]
) -> DataFrame:
    """Create zero-copy snapshots of the clients' rows in this warehouse's staging tables."""
    clients = [client for client, _, _ in loads]
    snapshot_writes = {
        table: warehouse.shared(table, clients, _archive_table_name(table))
        for table in tables
    }
    return _commit_snapshots(warehouse, snapshot_writes, loads)


def _archive_copies(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], loads: Sequence[ArchivedLoad]
) -> DataFrame:
    """Archive copies of rows that may be modified externally. Copying requires no shuffle."""
    clients = [client for client, _, _ in loads]

    def copy_table(table: str) -> tuple[str, list[Write]]:
        return table, [_write_snapshots(warehouse, table, tables[table], clients)]

    return _commit_snapshots(
        warehouse, dict(map_concurrently(warehouse.spark, copy_table, tables)), loads
    )


def archive_staging(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clients: Sequence[str] | None = None,
    dry_run: bool = False,
    tables: Sequence[str] = STAGED_TABLES,
) -> DataFrame:
    """Archive staged rows as is for each client with a load, optionally limited to ``clients``."""
    source = Source(spark, data_dir)
    loads = [
        (client, load.label_id, load.created_at)
        for client, load in source.codes.latest_loads().items()
        if clients is None or client in map(str.upper, clients)
    ]
    client_code = upper(clean_text("client_code"))
    staged_dfs = {
        name: source.stored(name).withColumn(CLIENT_COLUMN, client_code)
        for name in (f"legacy_{table}" for table in tables)
    }
    if dry_run:
        _, entries_df = _build_catalog_entries(spark, staged_dfs, loads)
        catalog_df = _with_row_counts(entries_df, staged_dfs, "rows_archived")
    else:
        catalog_df = _archive_copies(Warehouse(spark, output_dir), staged_dfs, loads)
    return catalog_df.select(*_SNAPSHOT_KEY, "load_id", "archived_at", "rows_archived")


def sweep_archive(
    spark: SparkSession,
    output_dir: str,
    cold_dir: str,
    settings: Settings = DEFAULTS,
    older_than_days: int = 30,
    dry_run: bool = False,
) -> DataFrame:
    """Move old snapshots to cold storage and return each snapshot's hot and cold row counts.

    A snapshot is removed from hot storage only after its copy has passed a row count check and been
    committed. At worst, retrying an interrupted sweep overwrites the first copy.

    No files are deleted. Folders that are no longer needed in hot storage are published to
    ``reclaimable_folder`` with their size in bytes.
    """
    hot = Warehouse(spark, output_dir)
    cold = Warehouse(spark, cold_dir)
    is_expired = col("archived_at") <= moment(
        settings.as_of - timedelta(days=older_than_days)
    )
    pending_df = (
        hot.read(CATALOG_TABLE)
        .where(is_expired & isnull("swept_at"))
        .orderBy("snapshot")
    )
    while batch := pending_df.take(SNAPSHOTS_AT_ONCE):
        log.info(
            "%d snapshots are due: %s", len(batch), [entry.snapshot for entry in batch]
        )
        if not dry_run:
            _remove_swept_snapshots(
                hot, _copy_and_verify(hot, cold, batch), settings.as_of
            )
            hot.publish(RECLAIMABLE_TABLE, _find_superseded_folders(hot))
        pending_df = pending_df.where(col("snapshot") > batch[-1].snapshot)
    tables = collect_bookkeeping(
        hot.read(CATALOG_TABLE).select("table_name").distinct(), "tables"
    )

    def read_snapshots(warehouse: Warehouse) -> dict[str, DataFrame]:
        table_writes = {
            table: warehouse.writes(_archive_table_name(table)) for (table,) in tables
        }
        return {
            table: _read_snapshots_with_client(warehouse, writes)
            for table, writes in table_writes.items()
            if writes
        }

    report_df = _with_row_counts(
        hot.read(CATALOG_TABLE), read_snapshots(hot), "hot_rows"
    )
    report_df = _with_row_counts(report_df, read_snapshots(cold), "cold_rows")
    return report_df.select(
        *_SNAPSHOT_KEY, "rows_archived", "hot_rows", "cold_rows", "swept_at"
    )


def _group_clients_by_table(entries: Sequence[Row]) -> dict[str, list[str]]:
    clients_by_table: dict[str, list[str]] = {}
    for entry in entries:
        clients_by_table.setdefault(entry.table_name, []).append(entry.client_code)
    return clients_by_table


def _copy_and_verify(
    hot: Warehouse, cold: Warehouse, batch: Sequence[Row]
) -> list[Row]:
    """Copy snapshots, commit those matching the catalog's row count, and return their entries."""
    clients_by_table = _group_clients_by_table(batch)

    def copy_table(table: str) -> tuple[Write, list[Row]]:
        snapshots_df = _read_snapshots_with_client(
            hot, hot.writes(_archive_table_name(table))
        )
        write = _write_snapshots(cold, table, snapshots_df, clients_by_table[table])
        counts_df = cold.read_back(write).groupBy(CLIENT_COLUMN).count()
        row_counts = dict(collect_bookkeeping(counts_df, "snapshots"))
        entries = [entry for entry in batch if entry.table_name == table]
        mismatched = [
            e.client_code
            for e in entries
            if row_counts.get(e.client_code, 0) != e.rows_archived
        ]
        if mismatched:
            log.error(
                "copies of %s differ from the catalog, so they stay: %s",
                table,
                mismatched,
            )
        verified = [entry for entry in entries if entry.client_code not in mismatched]
        return (
            replace(
                write, values=[e.client_code for e in verified], superseded=mismatched
            ),
            verified,
        )

    copies = map_concurrently(hot.spark, copy_table, clients_by_table)
    cold.commit(*[write for write, _ in copies])
    return [entry for _, entries in copies for entry in entries]


def _remove_swept_snapshots(
    hot: Warehouse, entries: Sequence[Row], swept_at: datetime
) -> None:
    snapshot_names = [entry.snapshot for entry in entries]
    entries_df = hot.read(CATALOG_TABLE).where(
        null_safe_isin("snapshot", snapshot_names)
    )
    swept_df = entries_df.withColumn("swept_at", moment(swept_at))
    removals = [
        hot.removal(_archive_table_name(t), clients)
        for t, clients in _group_clients_by_table(entries).items()
    ]
    hot.commit(
        *removals, hot.write(CATALOG_TABLE, swept_df, "snapshot", snapshot_names)
    )


def _find_superseded_folders(warehouse: Warehouse) -> DataFrame:
    spark = warehouse.spark
    folders = warehouse.superseded_folders()
    sizes = map_concurrently(
        spark, lambda folder: get_size_bytes(spark, folder), folders
    )
    log.info("%d folders with %d bytes can be reclaimed", len(folders), sum(sizes))
    return create_local_df(spark, zip(folders, sizes), "folder string, bytes bigint")


def list_superseded_folders(spark: SparkSession, output_dir: str) -> DataFrame:
    """List the folders that can be deleted once no job is running, such as swept snapshots."""
    return _find_superseded_folders(Warehouse(spark, output_dir))
