"""Exactly-once ingestion of files from the drop folder into staging."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from carryover.operators.conform import union_all
from carryover.operators.joins import find_missing_rows
from carryover.plans.staging import REJECTED_LINES, STAGED_FILES, write_typed
from carryover.runtime import collect_bookkeeping, map_concurrently, create_local_df
from carryover.scratch import discarding_intermediates, materialize
from carryover.settings import DEFAULTS, Settings
from carryover.sources.drop_folder import (
    normalize_bundled_files,
    list_empty_and_large_files,
    stream_drop_folder,
)
from carryover.sources.extracts import Extracts
from carryover.sources.source import Source
from carryover.sources.warehouse import Warehouse, Write
from carryover.streaming.batches import run_available_now, file_options, read_stream

LEDGER_TABLE = "intake_ledger"

_LEDGER_SCHEMA = """file_name string, client_code string, keyword string, status string,
    rows_staged bigint, rows_rejected bigint"""


@discarding_intermediates()
def ingest_files(extracts: Extracts, warehouse: Warehouse) -> None:
    """Append files that are not yet in the ledger to staging, and record them in the ledger.

    Rows, rejects and ledger entries are committed together. The ledger therefore makes ingestion
    idempotent, even if a batch is replayed or the checkpoint is lost. A file already staged by a
    migration is only recorded in the ledger.
    """
    files = extracts.files
    if warehouse.has(LEDGER_TABLE):
        # Duplicate file names are rare. Find them first to avoid shuffling the file contents.
        duplicates = (
            warehouse.read(LEDGER_TABLE)
            .select("file_name")
            .join(files, "file_name", "left_semi")
        )
        extracts = extracts.without(materialize(duplicates, "repeats"))
    parsed = extracts.parsed()
    inventory = parsed.inventory()
    keyword_clients_df = inventory.groupBy("keyword").agg(collect_set("client_code"))
    if not (
        clients_by_keyword := dict(collect_bookkeeping(keyword_clients_df, "keywords"))
    ):
        return
    staged_counts = [_find_staged_files(inventory, warehouse)]
    to_stage = parsed.without(inventory.where("rejected_count > 0")).without(
        staged_counts[0]
    )

    def stage_table(keyword: str) -> Write:
        table_write = write_typed(to_stage, warehouse, keyword)
        return replace(table_write, values=clients_by_keyword[keyword], replaces=False)

    writes = map_concurrently(warehouse.spark, stage_table, clients_by_keyword)
    staged_counts += [
        warehouse.read_back(write).groupBy("file_name").count() for write in writes
    ]
    ledger_entries = inventory.join(
        union_all(staged_counts), "file_name", "left"
    ).selectExpr(
        "file_name",
        "client_code",
        "keyword",
        """CASE WHEN rejected_count > 0 THEN 'error' WHEN record_count = 0 THEN 'no_data'
            ELSE 'processed' END AS status""",
        "coalesce(count, 0) AS rows_staged",
        "rejected_count AS rows_rejected",
    )
    rejects = parsed.rejected_lines()
    if warehouse.has(REJECTED_LINES):
        rejects = find_missing_rows(
            rejects, warehouse.read(REJECTED_LINES), ["file_name"]
        )
    audit_tables = {LEDGER_TABLE: ledger_entries, REJECTED_LINES: rejects}
    all_clients = set().union(*clients_by_keyword.values())
    writes += warehouse.write_all(
        audit_tables, "client_code", all_clients, replaces=False
    )
    warehouse.commit(*writes)


def _find_staged_files(inventory: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return ``file_name`` and row ``count`` for files already staged in a full delivery."""
    if not warehouse.has(STAGED_FILES):
        return create_local_df(warehouse.spark, [], "file_name string, count bigint")
    staged_files = warehouse.read(STAGED_FILES).join(
        inventory, "file_name", "left_semi"
    )
    return materialize(
        staged_files.selectExpr("file_name", "record_count AS count"), "staged-files"
    )


def ingest_drop_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_folder: str | None = None,
    files_per_batch: int | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stage the files that have arrived since the last run and return the full ledger."""
    source = Source(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    size_limit = settings.whole_file_bytes
    options = file_options(files_per_batch)
    if drop_folder:
        file_stream = stream_drop_folder(spark, str(drop_folder), size_limit, **options)
    else:
        file_stream = normalize_bundled_files(
            read_stream(source, "extract_files", files_per_batch)
        )
    extracts = Extracts.among(file_stream, source.codes, settings)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingest_files(replace(extracts, files=batch_df), warehouse)

    run_available_now(extracts.files, warehouse, LEDGER_TABLE, ingest_batch)
    if drop_folder:
        skipped_files = list_empty_and_large_files(spark, str(drop_folder), size_limit)
        ingest_files(
            Extracts.among(skipped_files, source.codes, settings, loose=True), warehouse
        )
    if not warehouse.has(LEDGER_TABLE):
        return create_local_df(spark, [], _LEDGER_SCHEMA)
    return warehouse.read(LEDGER_TABLE)
