"""Tests for the command-line interface."""

import inspect

import pytest

from carryover import cli
from tests.comparison import rows
from tests.tables import labels, write_tables


@pytest.fixture
def data(spark, tmp_path):
    accounts = [{"debt_code": 1, "closed": "2020-01-01"}]
    entry_types = labels("entry_type", "TreatmentService Entry Type")
    return write_tables(tmp_path, legacy_accounts=accounts, lookup_labels=entry_types)


def test_all_required_job_parameters_have_cli_options():
    for job in cli.discover_jobs().values():
        required = {
            p.name
            for p in inspect.signature(job).parameters.values()
            if p.default is p.empty
        }
        assert required - {"spark"} <= set(cli._OPTIONS), job


def test_passes_settings_to_job_and_saves_result(spark, data, tmp_path):
    result_path = str(tmp_path / "result")
    command = [
        "retention_flags",
        "--data",
        data,
        "--as-of",
        "2020-06-01",
        "--save",
        result_path,
    ]
    assert cli.main(command) == 0
    assert rows(spark.read.parquet(result_path), "closed_recently") == [(True,)]


def test_rejected_job_and_stopped_client_have_distinct_exit_codes(data, tmp_path):
    assert (
        cli.main(["resume_loads", "--output", str(tmp_path), "--load", "5"])
        == cli.REFUSED
    )
    assert cli.main(["migrate_full_model", "--data", data]) == cli.CLIENTS_STOPPED
