"""End-to-end tests of migration, sign-off, audits and rollback on the worked example."""

import shutil

import pytest

from carryover.audit.census import take_census
from carryover.audit.integrity import find_delete_blockers, find_orphans
from carryover.audit.loads import list_client_loads, load_census, load_metrics
from carryover.audit.model import check_model_links
from carryover.audit.retention import reconcile_population
from carryover.errors import CheckFailed, MappingError
from carryover.model.build import list_model_tables
from carryover.operators.conform import union_all
from carryover.plans.handover import WORKING_TABLES, get_target_table_name
from carryover.plans.measures import MEASURES, Measure
from carryover.plans.migration import (
    migrate_full_model,
    migrate_into_target,
    sign_off_migration,
)
from carryover.plans.rollback import rollback_load, withdraw_load
from carryover.runtime import create_local_df
from carryover.settings import Settings
from carryover.sources.target import TargetPartition, Target
from carryover.sources.warehouse import Warehouse
from tests.comparison import rows
from tests.tables import write_tables
from tests.worked_example import LABELS, TABLES

SETTINGS = Settings(into_target=True, fold_notes=False, partition_accounts=1)


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), **TABLES)


@pytest.fixture(scope="module")
def migrated(spark, data, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("migrated")
    migrate_into_target(spark, data, output_dir, SETTINGS)
    return output_dir


@pytest.fixture
def out(migrated, tmp_path):
    """Return a copy of the migrated output that a test can safely modify."""
    return shutil.copytree(migrated, tmp_path / "out")


def test_account_ids_continue_target_sequence_and_rerun_is_idempotent(
    spark, data, out, caplog
):
    assert rows(migrate_into_target(spark, data, out, SETTINGS)) == [
        (90, 2, 40, 1, False, False),
        (101, 2, 41, 1, True, True),
        (102, 2, 41, 1, True, True),
    ]
    assert "already holds 1 debts of client A" in caplog.text
    loads_df = Warehouse(spark, out).read("load")
    assert rows(loads_df, "load_id", "session_id", "entity_id") == [(41, 701, 2)]


def test_unmerged_note_lines_keep_users_and_get_unique_ids(spark, migrated):
    entries_df = Warehouse(spark, migrated).read("entry")
    assert rows(entries_df.where("entry_kind = 'note line'"), "line_no", "user_id") == [
        (0, 2),
        (1, 3),
    ]
    target_ids = rows(Target(None, Warehouse(spark, migrated)).rows("entry"), "row_id")
    assert rows(entries_df, "entry_id") == target_ids and len(set(target_ids)) == 5


def test_large_load_is_partitioned_by_load_id(spark, migrated):
    files = (
        Warehouse(spark, migrated).read_slices("payment", "load_id", [41]).inputFiles()
    )
    assert files and all("/load_id=41/" in file for file in files)


def test_sign_off_reports_blocked_clients_and_all_tables(spark, data, out):
    with pytest.warns(CheckFailed, match="B: unmapped_charges|C: unresolved_client"):
        sign_off_df = sign_off_migration(spark, data, out, SETTINGS)
    assert sign_off_df.count() == 3 * 7
    assert rows(sign_off_df.where("staged != 0")) == [
        ("A", "comm_amt", False, 6, 3),
        ("A", "costs", False, 14, 5),
        ("A", "debit_amts", False, 207, 200),
        ("A", "invoice_amount", False, 87, 80),
        ("A", "outstanding", False, 56, 56),
        ("A", "paid_amts", False, 60, 60),
        ("A", "payment_amount", False, 65, 26),
        ("B", "costs", True, 10, 0),
        ("B", "debit_amts", True, 50, 0),
    ]
    warehouse = Warehouse(spark, out)
    stats_df = warehouse.read("run_statistics").where("load_id = 41")
    *table_stats, total_row = rows(
        stats_df, "stage", "table_name", "rows_written", "total_outstanding"
    )
    assert [row[1] for row in table_stats if row[0] == "target"] == list_model_tables(
        warehouse
    )
    assert ("target", "account_total", 2, 76) in table_stats
    assert total_row == ("total", "all", sum(row[2] for row in table_stats), None)
    assert list(out.glob("_reports/*/client_code=B/*.csv"))


def test_invalid_measure_or_missing_entry_type_fails_before_writing(
    spark, data, tmp_path
):
    median = Measure(
        "typical", "typical_debt", None, ("account", "total_principal"), "median"
    )
    with pytest.raises(MappingError, match="median"):
        sign_off_migration(spark, data, tmp_path / "out", measures=[*MEASURES, median])
    incomplete_labels = [label for label in LABELS if label["domain"] != "entry_type"]
    incomplete_data_dir = write_tables(
        tmp_path, **TABLES | {"lookup_labels": incomplete_labels}
    )
    with pytest.raises(MappingError, match="entry type"):
        migrate_full_model(spark, incomplete_data_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_audits_include_load_until_rollback(spark, data, out):
    population = rows(reconcile_population(spark, data, output_dir=out))
    assert population[0] == ("A", 41, 3, 2, 2, 0, 0, True)
    assert rows(list_client_loads(spark, data, out))[:2] == [
        (2, "A", 40, 1),
        (2, "A", 41, 2),
    ]
    assert (41, "payment", 2, 26, 13, -4, 30) in rows(load_metrics(spark, data, out))
    assert ("payment", "allocation", "parent_id", 3) in rows(
        find_delete_blockers(spark, data, out)
    )
    assert find_orphans(spark, data, out).isEmpty()
    row_counts = rows(
        load_census(spark, data, out).where("load_id = 41"), "table_name", "row_count"
    )
    assert {("account", 2), ("contact", 6), ("complaint_issue", 2)} < set(row_counts)

    assert (
        rows(rollback_load(spark, data, out).groupBy("table_name").count())
        == row_counts
    )
    assert rollback_load(spark, data, out).isEmpty()
    assert rows(load_census(spark, data, out)) == [
        (40, "account", 1, 0),
        (40, "payment", 1, 1),
    ]
    warehouse = Warehouse(spark, out)
    assert union_all(
        warehouse.read(t).select("load_id") for t in list_model_tables(warehouse)
    ).isEmpty()


def test_row_count_audit_covers_all_tables_cleared_by_withdraw_load(spark, data, out):
    before = Warehouse(spark, out)
    counts_df = take_census(spark, data, out).where("load_id = 41")
    after = Warehouse(spark, out)
    assert set(after.tables()) - set(before.tables()) == {"census"}
    assert all(after.writes(table) == before.writes(table) for table in before.tables())
    output_counts, target_counts = (
        dict(rows(counts_df.where(counts_df.store == store), "table_name", "row_count"))
        for store in ("output", "target")
    )
    deleted_counts = dict(rows(withdraw_load(spark, out, 41)))
    assert len(deleted_counts) == 53 and deleted_counts.items() <= output_counts.items()
    business_counts = {
        get_target_table_name(t): count
        for t, count in deleted_counts.items()
        if t not in WORKING_TABLES
    }
    assert (
        target_counts == business_counts
        and business_counts["incident"]
        and business_counts["letter"]
    )
    rollback_counts_df = (
        Warehouse(spark, out).read("removed_row").groupBy("table_name").count()
    )
    assert dict(rows(rollback_counts_df)) == {
        table: count for table, count in business_counts.items() if count
    }


def test_row_count_audit_uses_available_load_and_session_id_columns(
    spark, data, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    tables = {
        "visit": (
            "LoadID int, SESSION_ID bigint",
            [(40, 700), (None, 700), (7, None), (None, 1)],
        ),
        "remark": ("CreateSessionID string", [("700",), ("none",)]),
        "unused": ("load_id bigint", []),
        "unrelated": ("id int", [(40,)]),
    }
    for name, (schema, records) in tables.items():
        warehouse.publish(name, create_local_df(spark, records, schema))
    counts_df = take_census(spark, data, tmp_path)
    columns = (
        "table_name",
        "has_load_id",
        "has_create_session_id",
        "has_session_id",
        "row_count",
    )
    assert rows(counts_df.where("load_id = 40"), *columns) == [
        ("account", True, False, False, 1),
        ("payment", False, True, False, 1),
        ("remark", False, True, False, 1),
        ("unused", True, False, False, 0),
        ("visit", True, False, True, 2),
    ]
    assert rows(counts_df.where("load_id = 7"), "row_count") == [(0,)] * 4 + [(1,)]


def test_find_orphans_covers_tables_without_foreign_key_rules(spark, data, out):
    target = Target(None, Warehouse(spark, out))
    target.commit(target.removal([TargetPartition("incident", 41)]))
    orphans = rows(find_orphans(spark, data, out), "table_name", "parent_table")
    assert set(orphans) == {
        (name, "incident") for name in ("police_report", "policy", "witness")
    }


def test_null_and_dangling_foreign_keys_are_reported_and_fail_check(spark, out):
    warehouse = Warehouse(spark, out)
    [(arrangement_id,)] = rows(warehouse.read("reminder"), "arrangement_id")
    null_key_df = warehouse.read("cost").selectExpr(
        "* EXCEPT (account_id)", "bigint(NULL) account_id"
    )
    warehouse.commit(
        warehouse.removal("arrangement", [41]), warehouse.write("cost", null_key_df)
    )
    with pytest.warns(CheckFailed):
        check_model_links(spark, out)
    read_table = Warehouse(spark, out).read
    dangling_refs = rows(
        read_table("dangling_reference"), "table_name", "column_name", "id"
    )
    assert dangling_refs == [("reminder", "arrangement_id", arrangement_id)]
    assert rows(read_table("failed_check"), "problem") == [
        ("cost.account_id is null in 1 rows",),
        ("reminder.arrangement_id dangles in 1 rows",),
    ]
