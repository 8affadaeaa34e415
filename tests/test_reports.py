"""Tests for per-client results in stored run reports and preflight checks."""

import csv
from datetime import timedelta

import pytest

from carryover.errors import CheckFailed
from carryover.plans.delivery import report_table_statistics
from carryover.plans.preflight import preflight_migration
from carryover.sources.warehouse import Warehouse
from carryover.timing import timed
from tests.comparison import rows
from tests.tables import rules
from tests.test_migration import FILES, write_input_extracts
from tests.three_clients import DEBTS, RULES, TABLES, staged


@pytest.fixture(scope="module")
def out(spark, tmp_path_factory):
    """Migrate all clients, rerun client B, and return the output directory."""
    base_dir = tmp_path_factory.mktemp("reported")
    for clients in (None, ["B"]):
        report_table_statistics(
            spark,
            write_input_extracts(base_dir, FILES),
            base_dir / "out",
            clients=clients,
        )
    return base_dir / "out"


def get_report_rows_by_table(spark, out, client):
    report_df = Warehouse(spark, out).read("run_statistics")
    client_df = report_df.where(f"run_no = 1 AND client_code = '{client}'")
    return {row["table_name"]: row for row in client_df.toArrow().to_pylist()}


def test_report_records_step_timings_and_run_total(spark, out):
    rows_by_table = get_report_rows_by_table(spark, out, "A")
    total = rows_by_table.pop("all")
    assert (
        len({row["job_group"] for row in rows_by_table.values()})
        == len(rows_by_table)
        == 8
    )
    assert (
        rows_by_table["PAYMENTS"]["ended_at"] < rows_by_table["account"]["started_at"]
    )
    assert rows_by_table["account"]["ended_at"] < rows_by_table["payment"]["started_at"]
    for row in [*rows_by_table.values(), total]:
        assert (
            total["started_at"]
            <= row["started_at"]
            < row["ended_at"]
            <= total["ended_at"]
        )
        assert row["ended_at"] - row["started_at"] == timedelta(
            seconds=row["duration_seconds"]
        )
        assert row["rows_per_second"] == row["rows_written"] / row["duration_seconds"]
        assert (row["load_id"], row["session_id"], row["success"]) == (41, 701, True)
    assert (total["files"], total["rows_read"], total["rows_written"]) == (5, 9, 13)
    assert (rows_by_table["PAYMENTS"]["total_paid"], total["total_paid"]) == (8, None)


def test_failures_are_reported_on_affected_rows(spark, out):
    def get_status(client, table):
        row = get_report_rows_by_table(spark, out, client)[table]
        return row["success"], row["error"], row["message"]

    assert get_status("BROKEN", "ACCOUNT_EXTRACT") == (True, None, None)
    assert get_status("BROKEN", "PAYMENTS") == (
        False,
        "staging_failed",
        "1 lines were rejected",
    )
    assert get_status("BROKEN", "cost")[2] == "lines were rejected in PAYMENTS"
    assert get_status("COSTLY", "all")[2] == "nothing is decided for cost codes ZZZ"


def test_reports_are_appended_per_run_and_exported_per_client(spark, out):
    totals_df = Warehouse(spark, out).read("run_statistics").where("stage = 'total'")
    assert rows(totals_df.groupBy("run_no").count()) == [(1, 5), (2, 1)]
    [csv_path] = out.glob("_reports/run-2-*/client_code=B/*.csv")
    csv_rows = list(csv.DictReader(csv_path.read_text().splitlines()))
    assert len(csv_rows) == 7 and all(row["duration_seconds"] for row in csv_rows)


def test_timed_sets_job_group_unless_already_set(spark):
    def run_inner():
        return timed(spark, "inner", spark.range(3).count)

    (count, inner), outer = timed(spark, "outer", run_inner)
    assert count == 3 and inner.job_group == outer.job_group
    assert spark.sparkContext.statusTracker().getJobIdsForGroup(outer.job_group)
    assert spark.sparkContext.getLocalProperty("spark.jobGroup.id") is None


def test_preflight_reports_all_findings_without_building_model(spark, tmp_path):
    unknown_client_account = {"debt_code": 9, "client_code": "D", "ma_status": "new"}
    data = staged(
        tmp_path,
        legacy_accounts=[*TABLES["legacy_accounts"], unknown_client_account],
        legacy_costs=[{**DEBTS[0], "chg_zzz": 4}] * 2
        + [{"client_code": "X", "chg_zzz": 1}],
    )
    with pytest.warns(
        CheckFailed, match="A is not ready: charges|D is not ready: entity"
    ):
        result_df = preflight_migration(spark, data, tmp_path / "out")
    assert result_df.count() == 4 * 8
    assert set(rows(result_df.where("ready"), "client_code")) == {("B",), ("C",)}
    warehouse = Warehouse(spark, tmp_path / "out")
    assert rows(warehouse.read("preflight_finding")) == [
        ("A", "account_status", "LIMBO", 1, None),
        ("A", "charges", "ZZZ", 2, 8),
        ("B", "account_status", "LIMBO", 2, None),
        ("C", "account_status", "LIMBO", 1, None),
        ("D", "entity", "D", 1, None),
    ]
    assert warehouse.tables() == [
        "failed_check",
        "preflight_finding",
        "preflight_result",
    ]


def test_rule_with_missing_label_blocks_all_clients(spark, tmp_path):
    data = staged(
        tmp_path, mapping_rules=[*RULES, *rules("operator", XX="nobody", YY=None)]
    )
    result_df = preflight_migration(spark, data).where("check_name = 'rules'")
    assert rows(result_df, "findings", "verdict", "ready") == [(2, "stop", False)] * 3
