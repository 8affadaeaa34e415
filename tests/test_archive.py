"""Tests for archiving staged tables and moving them to cold storage."""

from datetime import datetime

import pytest

from carryover.plans import archive
from carryover.settings import DEFAULTS
from carryover.sources.warehouse import Warehouse
from tests.comparison import rows
from tests.interruptions import crash_before_commit
from tests.tables import labels, write_tables

NOW = DEFAULTS.as_of
JUST_OLD = datetime(2025, 6, 15, 12)
NOTES = [
    {"client_code": client, "text": " as stored "}
    for client in ("A", " a", "B", "C", "NO LOAD")
]
LOAD_CREATED_AT = {
    "A": JUST_OLD,
    "B": JUST_OLD,
    "C": datetime(2025, 6, 15, 12, 0, 1),
    "D": JUST_OLD,
    "E": None,
}
LOADS = labels(
    "load",
    *[{"label": client, "created_at": time} for client, time in LOAD_CREATED_AT.items()]
)
EXPECTED_ARCHIVE_SUMMARY = [
    ("A", 0, 2, NOW),
    ("B", 0, 1, NOW),
    ("C", 1, 0, None),
    ("D", 0, 0, NOW),
    ("E", 0, 0, None),
]


@pytest.fixture
def hot(spark, tmp_path):
    data = write_tables(tmp_path / "first", legacy_notes=NOTES, lookup_labels=LOADS)
    archive.archive_staging(spark, data, tmp_path / "hot", tables=["notes"])
    return tmp_path / "hot"


def run_archive(spark, hot_dir, **options):
    summary_df = archive.sweep_archive(
        spark, hot_dir, hot_dir.with_name("cold"), **options
    )
    return rows(summary_df, "client_code", "hot_rows", "cold_rows", "swept_at")


def test_rearchiving_client_replaces_only_its_snapshot(spark, hot, tmp_path):
    new_data = write_tables(
        tmp_path / "later",
        legacy_notes=[{"text": "new"}],
        lookup_labels=labels("load", "A", "B", first_id=9),
    )
    options = {"clients": ["a"], "tables": ["notes"]}
    writes_before = Warehouse(spark, hot).writes("archive_legacy_notes")
    dry_run_df = archive.archive_staging(spark, new_data, hot, dry_run=True, **options)
    assert rows(dry_run_df) == [("A", "legacy_notes", 9, None, 1)]
    with crash_before_commit(archive.CATALOG_TABLE):
        archive.archive_staging(spark, new_data, hot, **options)
    assert Warehouse(spark, hot).writes("archive_legacy_notes") == writes_before
    archive.archive_staging(spark, new_data, hot, **options)
    read_table = Warehouse(spark, hot).read
    assert rows(read_table("archive_legacy_notes"), "client_code", "text") == [
        ("A", "new"),
        ("B", " as stored "),
        ("C", " as stored "),
    ]
    assert rows(read_table(archive.CATALOG_TABLE), "load_id") == [
        (2,),
        (3,),
        (4,),
        (5,),
        (9,),
    ]


def test_retrying_interrupted_sweep_is_idempotent(spark, hot):
    assert [row[2:] for row in run_archive(spark, hot, dry_run=True)] == [(0, None)] * 5
    with crash_before_commit(archive.CATALOG_TABLE):
        run_archive(spark, hot)
    assert run_archive(spark, hot) == EXPECTED_ARCHIVE_SUMMARY
    assert run_archive(spark, hot) == EXPECTED_ARCHIVE_SUMMARY


def test_snapshot_stays_in_hot_storage_if_copy_is_incomplete(spark, hot, monkeypatch):
    original_write = archive._write_snapshots

    def write_with_missing_row(warehouse, table, snapshots, clients):
        return original_write(
            warehouse, table, snapshots.where("client_code != ' a'"), clients
        )

    monkeypatch.setattr(archive, "_write_snapshots", write_with_missing_row)
    assert run_archive(spark, hot) == [("A", 2, 0, None), *EXPECTED_ARCHIVE_SUMMARY[1:]]
    monkeypatch.undo()
    assert run_archive(spark, hot) == EXPECTED_ARCHIVE_SUMMARY


def test_batched_sweep_reports_only_swept_folders_as_reclaimable(
    spark, hot, monkeypatch
):
    monkeypatch.setattr(archive, "SNAPSHOTS_AT_ONCE", 2)
    assert run_archive(spark, hot) == EXPECTED_ARCHIVE_SUMMARY
    reclaimable = rows(Warehouse(spark, hot).read(archive.RECLAIMABLE_TABLE))
    assert [folder.rpartition("=")[2] for folder, _ in reclaimable] == ["A", "B"]
    assert all(size > 0 for _, size in reclaimable)
