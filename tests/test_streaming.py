"""Streaming results match batch results regardless of batching, arrival order and restarts."""

import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from carryover.model.sql import NOTE_HISTORIES
from carryover.sources.warehouse import Warehouse
from carryover.streaming import (
    control_totals,
    correspondence,
    intake,
    note_histories,
    sql,
)
from carryover.streaming.batches import MergedTable, compact_batches, write_batch
from tests.comparison import assert_matches_sql, rows
from tests.interruptions import crash_after_commit
from tests.tables import make_column_rules, files, write_part, write_tables


@pytest.fixture
def in_parts(spark, rough_data, tmp_path):
    """Stream a table's rows in random order as three files, with a replayed batch and a restart."""

    def run(job, source_table, output_table):
        records = pq.read_table(f"{rough_data}/{source_table}.parquet").to_pylist()
        random.Random(5).shuffle(records)
        (tmp_path / "target_rows.parquet").symlink_to(
            Path(rough_data) / "target_rows.parquet"
        )
        run_stream = partial(job, spark, tmp_path, tmp_path / "out", files_per_batch=1)
        for part in range(3):
            write_part(
                tmp_path / f"{source_table}.parquet" / f"{part}.parquet",
                source_table,
                records[part::3],
            )
            if part == 0:
                run_stream()
            if part == 1:
                with crash_after_commit(output_table):
                    run_stream()
        return run_stream()

    return run


def test_control_totals(spark, in_parts, rough_data, tmp_path, session_conf):
    session_conf({"spark.sql.shuffle.partitions": "200"})
    totals_df = in_parts(
        control_totals.stream_control_totals,
        "legacy_payments",
        control_totals.TOTALS_TABLE,
    )
    assert_matches_sql(totals_df, sql.PAYMENT_TOTALS, rough_data)
    state_dirs = list(tmp_path.glob("out/_checkpoints/*/state/0/[0-9]*"))
    assert len(state_dirs) == control_totals.STATE_PARTITIONS
    assert spark.conf.get("spark.sql.shuffle.partitions") == "200"


@pytest.mark.parametrize("limits", [{}, {"DEBT_RANGES": 1, "FOLDERS_PER_MERGE": 2}])
def test_note_histories(spark, in_parts, rough_data, tmp_path, monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(note_histories, name, limit)
    sizes_df = in_parts(
        note_histories.stream_note_histories,
        "legacy_notes",
        note_histories.NOTE_HISTORY_TABLE,
    )
    assert_matches_sql(sizes_df, sql.NOTE_HISTORY_SIZES, rough_data)
    stored_df = note_histories.get_note_history_table(
        Warehouse(spark, tmp_path / "out")
    ).read()
    assert_matches_sql(
        stored_df.drop("record_count", "batch_id"), NOTE_HISTORIES, rough_data
    )


def test_compaction_limits_directory_count_and_is_idempotent_on_replay(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    for batch_id in [0, 1, 1, 2, 3, 4, 5, 5, 6]:
        warehouse.commit(
            write_batch(warehouse, "line", spark.range(batch_id, 70, 7, 1), batch_id)
        )
        compact_batches(warehouse, "line", ["id"], folders=2)
    reopened = Warehouse(spark, tmp_path)
    assert rows(reopened.read("line")) == [(row_id, row_id % 7) for row_id in range(70)]
    assert len(reopened.writes("line")) <= 3


@pytest.mark.parametrize("compact_after", [1, 16])
def test_correspondence(in_parts, rough_data, monkeypatch, compact_after):
    monkeypatch.setattr(
        correspondence, "MergedTable", partial(MergedTable, compact_after=compact_after)
    )
    result_df = in_parts(
        correspondence.stream_new_correspondence,
        "legacy_activity",
        correspondence.TIMELINE_TABLE,
    )
    assert_matches_sql(result_df, sql.NEW_CORRESPONDENCE, rough_data)


# These files, including the malformed one, are synthetic test data.
EARLY_FILES = {
    "D_A_RC_PAYMENTS_0002.csv": b"Debt\n1\n2\n",
    "D_A_RC_PAYMENTS.csv": b"",
    "notes.txt": b"x",
}
LATE_FILES = {
    "D_A_RC_PAYMENTS_0001.csv": b"Debt\n1\n2\n",
    "D_B_RC_PAYMENTS.csv": b'Debt\n3\n"4,5\n',
}
EXPECTED_FILE_LEDGER = [
    ("D_A_RC_PAYMENTS.csv", "A", "PAYMENTS", "no_data", 0, 0),
    ("D_A_RC_PAYMENTS_0001.csv", "A", "PAYMENTS", "processed", 2, 0),
    ("D_A_RC_PAYMENTS_0002.csv", "A", "PAYMENTS", "processed", 2, 0),
    ("D_B_RC_PAYMENTS.csv", "B", "PAYMENTS", "error", 0, 1),
]
RULES = make_column_rules("PAYMENTS", ("Debt", "debt_code", "bigint"))


def test_each_drop_folder_file_is_staged_exactly_once(spark, tmp_path):
    data_dir = write_tables(tmp_path, mapping_rules=RULES)
    output_dir = tmp_path / "out"
    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()
    for name, content in EARLY_FILES.items():
        (drop_dir / name).write_bytes(content)
    with crash_after_commit(intake.LEDGER_TABLE):
        intake.ingest_drop_folder(spark, data_dir, output_dir, drop_dir)
    for name, content in LATE_FILES.items():
        (drop_dir / name).write_bytes(content)
    assert (
        rows(intake.ingest_drop_folder(spark, data_dir, output_dir, drop_dir))
        == EXPECTED_FILE_LEDGER
    )
    read_table = Warehouse(spark, output_dir).read
    assert rows(read_table("staged_payments"), "debt_code") == [(1,), (1,), (2,), (2,)]
    assert rows(read_table("rejected_line"), "raw_line") == [('"4,5',)]


def test_bundled_files_produce_same_file_ledger(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        mapping_rules=RULES,
        extract_files=files({**EARLY_FILES, **LATE_FILES}),
    )
    assert rows(intake.ingest_drop_folder(spark, data_dir)) == EXPECTED_FILE_LEDGER
