"""Tests for job reruns, changed input, and consecutive jobs sharing an output directory."""

from datetime import datetime

import pytest

from carryover.errors import CheckFailed, LoadError
from carryover.model.accounts import build_accounts
from carryover.plans.delivery import replace_late_deliveries, run_migration
from carryover.plans.migration import migrate_staged_clients
from carryover.plans.rollback import withdraw_load
from carryover.settings import Settings
from carryover.sources.warehouse import Warehouse
from carryover.streaming.intake import ingest_drop_folder
from tests.comparison import rows
from tests.interruptions import crash_before_commit
from tests.tables import files, write_tables
from tests.test_migration import (
    FILES,
    HEADER,
    LABELS,
    EXPECTED_OUTCOMES,
    RULES,
    write_input_extracts,
)

# Synthetic late-arriving files, including a deliberately malformed one.
LATE_FILES = {
    "D_A_RC_ACCOUNT_EXTRACT_0002.csv": HEADER + b"6,G,5\n",
    "D_B_RC_PAYMENTS_0002.csv": b'Debt,No\n2,"cut, off\n',
    "D_NEW_RC_ACCOUNT_EXTRACT.csv": HEADER + b"7,G,70\n",
}


def test_late_files_are_rejected_or_replace_load_without_duplicates(spark, tmp_path):
    late_files = [
        {**file, "dropped_at": datetime(2025, 7, 16)} for file in files(LATE_FILES)
    ]
    new_client_label = {
        "domain": "entity",
        "label_id": 9,
        "label": "NEW",
        "parent_id": 1,
    }
    tables = {"lookup_labels": [*LABELS, new_client_label], "mapping_rules": RULES}
    data = write_tables(tmp_path, extract_files=files(FILES) + late_files, **tables)
    out = tmp_path / "out"

    def get_table_writes(*table_names):
        return [Warehouse(spark, out).writes(name) for name in table_names]

    assert (
        rows(run_migration(spark, data, out, dropped_before=datetime(2025, 7, 16)))
        == EXPECTED_OUTCOMES
    )
    loaded_tables = ("load", "account", "payment", "entry", "cost", "archive_catalog")
    initial_writes = get_table_writes(*loaded_tables)
    staged_files = rows(Warehouse(spark, out).read("staging_file"))
    with pytest.warns(
        CheckFailed, match="A: load 41 came from a delivery that has changed"
    ):
        result_df = run_migration(spark, data, out, clients=["A"])
    assert rows(result_df) == [("A", "refused", 0, 0, 0, 0, 0)]
    assert rows(Warehouse(spark, out).read("staging_file")) == staged_files
    assert (
        Warehouse(spark, out)
        .read("staged_account_extract")
        .where("debt_code = 6")
        .isEmpty()
    )
    with crash_before_commit("payment"):
        replace_late_deliveries(spark, data, out)
    assert get_table_writes(*loaded_tables) == initial_writes

    assert rows(replace_late_deliveries(spark, data, out)) == [
        ("A", "replaced", 1, 2, 15),
        ("B", "failed", 1, 1, 30),
        ("BROKEN", "untouched", 0, 0, 0),
        ("COSTLY", "untouched", 0, 0, 0),
        ("NEW", "loaded", 0, 1, 70),
        ("STRANGER", "untouched", 0, 0, 0),
    ]
    read_table = Warehouse(spark, out).read
    writes_after_replace = get_table_writes(*loaded_tables)
    assert rows(read_table("payment"), "debt_code", "load_id") == [(1, 43), (2, 42)]
    snapshots = set(rows(read_table("archive_catalog"), "client_code", "load_id"))
    assert snapshots == {("A", 43), ("B", 42), ("NEW", 44)}
    assert (
        read_table("archive_staged_account_extract").where("client_code = 'A'").count()
        == 3
    )
    assert rows(replace_late_deliveries(spark, data, out))[0] == (
        "A",
        "untouched",
        2,
        2,
        15,
    )
    assert get_table_writes(*loaded_tables) == writes_after_replace


def test_changed_staging_data_rejects_only_affected_client(spark, tmp_path):
    accounts = [
        {"debt_code": n, "client_code": c, "client_group": "G"}
        for n, c in enumerate("AB")
    ]
    out = tmp_path / "out"
    with crash_before_commit("account"):
        migrate_staged_clients(
            spark, write_input_extracts(tmp_path, {}, legacy_accounts=accounts), out
        )
    changed_data = write_input_extracts(
        tmp_path, {}, legacy_accounts=[*accounts, accounts[1]]
    )
    with pytest.warns(
        CheckFailed, match="B: load 42 came from a delivery that has changed"
    ):
        result_df = migrate_staged_clients(spark, changed_data, out)
    assert rows(result_df, "client_code", "status", "accounts") == [
        ("A", "success", 1),
        ("B", "refused", 0),
    ]


def test_builder_rejects_changed_settings_or_input_until_load_is_rolled_back(
    spark, tmp_path
):
    accounts = [{"debt_code": 1}, {"debt_code": 2, "closed": "2022-01-01"}]
    data = write_tables(tmp_path, legacy_accounts=accounts)
    out = tmp_path / "out"
    longer_retention = Settings(closed_months=60, first_id=500)
    assert build_accounts(spark, data, out).count() == 1
    with pytest.raises(LoadError, match="other settings or input"):
        build_accounts(spark, data, out, longer_retention)
    with pytest.raises(LoadError, match="other settings or input"):
        build_accounts(
            spark, write_tables(tmp_path, legacy_accounts=accounts[::-1]), out
        )
    assert ("account", 1) in rows(withdraw_load(spark, out, 1))
    build_accounts(spark, data, out, longer_retention)
    assert rows(Warehouse(spark, out).read("account"), "account_id") == [(500,), (501,)]


def test_ingestion_and_migration_share_staging_in_either_order(spark, tmp_path):
    data = write_input_extracts(tmp_path, {})
    drop_folder = tmp_path / "drop"
    out = tmp_path / "out"
    drop_folder.mkdir()

    def write_matching_files(predicate):
        for name in filter(predicate, FILES):
            (drop_folder / name).write_bytes(FILES[name])

    write_matching_files(lambda name: "_B_" not in name)
    ingest_drop_folder(
        spark, data, out, drop_folder, settings=Settings(whole_file_bytes=60)
    )
    write_matching_files(lambda name: "_B_" in name)
    assert (
        rows(run_migration(spark, data, out, drop_folder=drop_folder))
        == EXPECTED_OUTCOMES
    )
    ingest_log_df = ingest_drop_folder(spark, data, out, drop_folder)
    log_rows = rows(ingest_log_df.where("client_code = 'B'"), "status", "rows_staged")
    assert log_rows == [("processed", 1)] * 2
    read_table = Warehouse(spark, out).read
    assert rows(read_table("load"), "complete") == [(True,), (True,)]
    assert [
        read_table(t).count() for t in ("staged_account_extract", "rejected_line")
    ] == [6, 1]
    assert read_table("archive_staged_account_extract").count() == 3
