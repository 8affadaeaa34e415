"""Incremental updates to note histories from lines that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from carryover.model.entries import require_lossless, build_unpaged_histories
from carryover.operators.conform import clean_columns
from carryover.operators.joins import keep_matching
from carryover.operators.pruning import build_range_filter
from carryover.runtime import create_local_df
from carryover.scratch import discarding_intermediates
from carryover.settings import DEFAULTS, Settings
from carryover.sources.layouts import UPPER_CASE_COLUMNS
from carryover.sources.source import Source
from carryover.sources.warehouse import Warehouse
from carryover.streaming.batches import (
    BATCH_ID_COLUMN,
    MergedTable,
    compact_batches,
    run_available_now,
    read_stream,
    write_batch,
)

NOTE_LINE_TABLE = "streamed_note_line"
NOTE_HISTORY_TABLE = "streamed_note_history"
DEBT_RANGES = 128
FOLDERS_PER_MERGE = 16

_SUMMARY_SCHEMA = """debt_code bigint, source_rows bigint, record_count bigint, note_count bigint,
    last_note_date timestamp_ntz"""


def _get_latest_versions(histories: DataFrame) -> DataFrame:
    latest_batches = histories.groupBy("debt_code").agg(
        F.max(BATCH_ID_COLUMN).alias(BATCH_ID_COLUMN)
    )
    return histories.join(latest_batches, ["debt_code", BATCH_ID_COLUMN], "left_semi")


def get_note_history_table(warehouse: Warehouse) -> MergedTable:
    """Return the table that holds the latest note history for each debt."""
    return MergedTable(warehouse, NOTE_HISTORY_TABLE, _get_latest_versions)


def _filter_to_updated_debts(earlier: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Filter previously stored lines to the debts that appear in ``new_lines``.

    Stored lines are sorted by debt, so Parquet can skip data outside the batch's debt code ranges.
    """
    pruned = earlier.where(build_range_filter(new_lines, "debt_code", DEBT_RANGES))
    return keep_matching(pruned, new_lines, ["debt_code"])


@discarding_intermediates()
def fold_batch(
    warehouse: Warehouse, lines: DataFrame, batch_id: int, settings: Settings
) -> None:
    """Write a micro-batch of cleaned lines and rebuild histories for the affected debts only.

    A late-arriving line can split a years-old note, so all lines must be retained. They are kept in
    a table rather than in streaming state, where one debt's lines would have to fit into one task.
    """
    batch_write = write_batch(
        warehouse, NOTE_LINE_TABLE, lines.sortWithinPartitions("debt_code"), batch_id
    )
    affected_lines = warehouse.read_back(batch_write)
    if warehouse.has(NOTE_LINE_TABLE):
        existing_lines = warehouse.read(NOTE_LINE_TABLE).where(
            col(BATCH_ID_COLUMN) != batch_id
        )
        affected_lines = affected_lines.unionByName(
            _filter_to_updated_debts(existing_lines, affected_lines)
        )
    histories = build_unpaged_histories(affected_lines, settings)
    get_note_history_table(warehouse).add(histories, batch_id, batch_write)
    compact_batches(
        warehouse, NOTE_LINE_TABLE, ["debt_code", "zid", "line_no"], FOLDERS_PER_MERGE
    )


def stream_note_histories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process note lines received since the last run and return a summary of every history."""
    warehouse = Warehouse(spark, output_dir)
    empty_summary = create_local_df(spark, [], _SUMMARY_SCHEMA)
    note_stream = read_stream(Source(spark, data_dir), "legacy_notes", files_per_batch)
    lines = clean_columns(note_stream, UPPER_CASE_COLUMNS)
    run_available_now(
        lines,
        warehouse,
        NOTE_HISTORY_TABLE,
        lambda batch_df, batch_id: fold_batch(warehouse, batch_df, batch_id, settings),
    )
    if not warehouse.has(NOTE_HISTORY_TABLE):
        return empty_summary
    histories = get_note_history_table(warehouse).read()
    require_lossless(warehouse.read(NOTE_LINE_TABLE), histories)
    return histories.select(empty_summary.columns)
