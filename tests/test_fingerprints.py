"""Fingerprints computed incrementally from stored checksums must match a full recomputation."""

import os

import pytest

from carryover.sources.fingerprints import FILE_CHECKSUM_TABLE, fingerprint_clients
from carryover.sources.source import Source
from carryover.sources.warehouse import Warehouse
from tests.tables import SCHEMAS, write_part

NOTES = {
    "a": [("A", "called"), (" a", "wrote")],
    "b": [("B", "paid"), ("A", None)],
    "c": [],
}


def write_notes_file(data, part, notes, mtime):
    """Write one notes part file and set its modification time, in epoch seconds."""
    path = data / "legacy_notes.parquet" / f"part {part}.parquet"
    records = [
        {"client_code": client, "text": text, "line_no": 0} for client, text in notes
    ]
    write_part(path, "legacy_notes", records)
    os.utime(path, (mtime, mtime))
    return path


def staged(folder, notes_by_part):
    for table in SCHEMAS.keys() - {"legacy_notes"}:
        write_part(folder / f"{table}.parquet", table, [])
    for index, part in enumerate(notes_by_part, 1):
        write_notes_file(folder, part, notes_by_part[part], 1000 * index)
    return folder


def fingerprints(spark, data, out=None, **overrides):
    """Return the fingerprints by client and whether the run had changes to commit."""
    warehouse = Warehouse(spark, out)
    result = fingerprint_clients(Source(spark, data, overrides), warehouse)
    warehouse.commit(*result.changes)
    return result.by_client, bool(result.changes)


@pytest.fixture
def data(tmp_path):
    return staged(tmp_path / "in folder", NOTES)


def test_known_files_are_not_read_again(spark, data, tmp_path):
    out = tmp_path / "out"
    initial, _ = fingerprints(spark, data, out)
    # Deliberately corrupt the file so that any attempt to read its rows fails.
    corrupt_file = data / "legacy_notes.parquet" / "part b.parquet"
    corrupt_file.write_bytes(bytes(corrupt_file.stat().st_size))
    os.utime(corrupt_file, (2000, 2000))
    assert fingerprints(spark, data, out) == (initial, False)
    write_notes_file(data, "d", [("C", "new")], 9000)
    updated, _ = fingerprints(spark, data, out)
    assert updated.pop("C") and updated == initial and set(initial) == {"A", "B"}


def test_changed_added_and_removed_files_match_full_recomputation(
    spark, data, tmp_path
):
    out = tmp_path / "out"
    removed_file = write_notes_file(data, "e", [("D", "withdrawn")], 5000)
    initial, _ = fingerprints(spark, data, out)
    removed_file.unlink()
    assert set(fingerprints(spark, data, out)[0]) == {"A", "B"}
    write_notes_file(data, "c", [("B", "paid")], 2500)
    write_notes_file(data, "d", [("C", "restored from a backup")], 1500)
    updated, _ = fingerprints(spark, data, out)
    all_notes = [
        ("C", "restored from a backup"),
        *NOTES["b"],
        ("B", "paid"),
        *NOTES["a"],
    ]
    assert (
        updated
        == fingerprints(spark, staged(tmp_path / "other", {"all": all_notes}))[0]
    )
    assert updated["A"] == initial["A"] and updated["B"] != initial["B"]
    assert (
        Warehouse(spark, out)
        .read(FILE_CHECKSUM_TABLE)
        .where("client_code = 'D'")
        .isEmpty()
    )


def test_table_override_is_always_hashed(spark, data, tmp_path):
    out = tmp_path / "out"
    notes_df = Source(spark, data).stored("legacy_notes")
    all_clients, _ = fingerprints(spark, data, out, legacy_notes=notes_df)
    single_client, _ = fingerprints(
        spark, data, out, legacy_notes=notes_df.where("client_code = 'B'")
    )
    assert single_client == {"B": all_clients["B"]}
    assert fingerprints(spark, data, out)[0] == all_clients
