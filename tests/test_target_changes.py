"""Tests for the persisted results and idempotency of jobs that modify the target."""

import pytest

from carryover.audit.integrity import find_orphans
from carryover.codes.states import repair_address_states
from carryover.model.contact_upkeep import pick_primary_details
from carryover.operators import bloom
from carryover.plans.rollback import rollback_load, sweep_stranded_complaints
from carryover.plans.top_up import (
    insert_missing_complaints,
    update_last_contact,
    upsert_accounts,
)
from carryover.sources import target as target_module
from carryover.sources.source import Source
from carryover.sources.target import TargetPartition, Target
from carryover.sources.warehouse import Warehouse
from tests.comparison import rows
from tests.shuffles import count_shuffled_rows
from tests.tables import write_tables
from tests.worked_example import MAY


def stored(spark, data_dir, output_dir=None):
    target_rows = (
        Target(Source(spark, data_dir), Warehouse(spark, output_dir))
        .rows()
        .toArrow()
        .to_pylist()
    )
    rows_by_id = {row["row_id"]: row for row in target_rows}
    assert len(rows_by_id) == len(target_rows)
    return rows_by_id


@pytest.mark.parametrize(
    ("job", "is_change", "columns", "adds_rows"),
    [
        (insert_missing_complaints, "true", set(), True),
        (upsert_accounts, "action != 'unchanged'", {"amount"}, True),
        (update_last_contact, "changed", {"last_contact"}, False),
        (
            repair_address_states,
            "outcome IN ('exact', 'repaired')",
            {"state", "state_id"},
            False,
        ),
        (pick_primary_details, "false", set(), False),
    ],
    ids=["complaints", "accounts", "contacts", "states", "pointers"],
)
def test_job_updates_only_expected_columns_and_is_idempotent(
    spark, rough_data, tmp_path, job, is_change, columns, adds_rows
):
    before = stored(spark, rough_data)
    job(spark, rough_data, tmp_path)
    after = stored(spark, rough_data, tmp_path)
    assert {
        c for row_id, row in before.items() for c in row if row[c] != after[row_id][c]
    } == columns
    inserted_ids = set(after) - set(before)
    assert bool(inserted_ids) == adds_rows and all(
        row_id > max(before) for row_id in inserted_ids
    )
    assert job(spark, rough_data, tmp_path).where(is_change).isEmpty()
    assert stored(spark, rough_data, tmp_path) == after


def test_rollback_preserves_shared_contacts_and_leaves_no_orphans(spark, tmp_path):
    target_rows = [
        ("account", {"load_id": 2}),
        ("account", {"load_id": 1}),
        ("contact", {"load_id": 1, "parent_id": 8}),
        ("contact", {"load_id": 1}),
        ("account_contact", {"account_id": 1, "contact_id": 3}),
        ("account_contact", {"account_id": 1, "contact_id": 4}),
        ("account_contact", {"account_id": 2, "contact_id": 4}),
        ("address", {"contact_id": 3}),
        ("entry", {"account_id": 1}),
        ("entry", {"parent_id": 9}),
    ]
    foreign_keys = [
        ("account_contact", "contact_id", "contact"),
        ("entry", "parent_id", "entry"),
    ]
    data_dir = write_tables(
        tmp_path,
        target_rows=[
            {"row_id": n, "table_name": name, **row}
            for n, (name, row) in enumerate(target_rows, 1)
        ],
        mapping_rules=[
            dict(zip(("scope", "code", "label"), key), domain="foreign_key")
            for key in foreign_keys
        ],
    )
    output_dir = tmp_path / "out"
    assert rows(
        rollback_load(spark, data_dir, output_dir), "row_id", "reason", "depth"
    ) == [
        (1, "load", 0),
        (3, "unshared_contact", 0),
        *[(row_id, "dependent", 1) for row_id in (5, 6, 8, 9)],
        (10, "dependent", 2),
    ]
    assert set(stored(spark, data_dir, output_dir)) == {2, 4, 7}
    assert find_orphans(spark, data_dir, output_dir).isEmpty()
    assert rollback_load(spark, data_dir, output_dir, load_id=2).isEmpty()
    assert rollback_load(spark, data_dir, output_dir).isEmpty()


def test_orphaned_complaint_cleanup_is_idempotent(spark, rough_data, tmp_path):
    deleted_ids = {
        row_id
        for (row_id,) in rows(
            sweep_stranded_complaints(spark, rough_data, tmp_path), "row_id"
        )
    }
    assert (
        set(stored(spark, rough_data, tmp_path))
        == set(stored(spark, rough_data)) - deleted_ids
    )
    assert sweep_stranded_complaints(spark, rough_data, tmp_path).isEmpty()


def test_rollback_rewrites_only_partially_deleted_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(target_module, "FOLDER_ROWS", 1)
    base_rows = [
        {"row_id": 10 * load + n, "table_name": table, "load_id": load, **foreign_key}
        for load in (1, 2, 3)
        for n, (table, foreign_key) in enumerate(
            [
                ("account", {}),
                *[(name, {"account_id": 10 * load}) for name in ("payment", "entry")],
            ]
        )
    ]
    child_entry = {"row_id": 99, "table_name": "entry", "load_id": 2, "parent_id": 32}
    data_dir = write_tables(tmp_path, target_rows=[*base_rows, child_entry])
    output_dir = tmp_path / "out"
    target = Target(Source(spark, data_dir), Warehouse(spark, output_dir))
    partitions = {
        TargetPartition(row["table_name"], row["load_id"])
        for row in base_rows
        if row["load_id"] > 1
    }
    target.commit(target.rewrite(partitions, lambda df: df))

    def rollback_and_get_written_ids(load_id):
        files_before = set(output_dir.glob("target_rows/**/*.parquet"))
        rollback_load(spark, data_dir, output_dir, load_id)
        new_files = map(
            str, set(output_dir.glob("target_rows/**/*.parquet")) - files_before
        )
        return [
            row
            for file in new_files
            for row in rows(spark.read.parquet(file), "row_id")
        ]

    assert len(list(output_dir.glob("target_rows/*/part=*"))) == 6
    assert rollback_and_get_written_ids(3) == [(22,)]
    assert set(stored(spark, data_dir, output_dir)) == {10, 11, 12, 20, 21, 22}
    assert rollback_and_get_written_ids(1) == []
    assert set(stored(spark, data_dir, output_dir)) == {20, 21, 22}


@pytest.mark.parametrize(
    ("job", "is_change"),
    [(update_last_contact, "changed"), (upsert_accounts, "action != 'unchanged'")],
    ids=["contacts", "accounts"],
)
def test_sparse_update_shuffles_few_accounts_and_rewrites_one_load(
    spark, tmp_path, session_conf, monkeypatch, job, is_change
):
    session_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    account = {"table_name": "account", "status_id": 1}
    debts = [{"debt_code": debt} for debt in range(3000, 3100)]
    data_dir = write_tables(
        tmp_path,
        target_rows=[
            {**account, "row_id": n, "debt_code": n, "load_id": n // 1000}
            for n in range(20_000)
        ],
        legacy_accounts=[{**debt, "debit_amts": 5} for debt in debts],
        legacy_activity=[
            {**debt, "origin": "CONTACT", "event_time": MAY} for debt in debts
        ],
    )
    result_df = job(spark, data_dir, tmp_path / "out")
    assert 200 <= count_shuffled_rows(result_df, "debt_code") < 600
    assert rows(result_df.where(is_change), "debt_code") == [
        (debt,) for debt in range(3000, 3100)
    ]
    written_df = Warehouse(spark, tmp_path / "out").read("target_rows")
    assert rows(written_df.groupBy("load_id").count()) == [(3, 1000)]
    monkeypatch.setattr(bloom, "MAX_WORDS", 1)
    no_bloom_filter_df = job(spark, data_dir)
    assert count_shuffled_rows(no_bloom_filter_df, "debt_code") > 20_000
    assert rows(no_bloom_filter_df) == rows(result_df)
