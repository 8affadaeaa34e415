"""Isolating, quarantining and retrying a client that fails during a migration."""

import math
from dataclasses import replace
from functools import wraps

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from carryover.errors import CheckFailed, LoadError, MigrationError
from carryover.model import accounts, entries, ledger
from carryover.model.isolation import isolate_failing_loads
from carryover.plans.delivery import run_migration
from carryover.plans.resume import retry_failed_clients
from carryover.plans.verdicts import migration_status
from carryover.settings import Settings
from carryover.sources.warehouse import Warehouse
from tests.comparison import rows
from tests.test_migration import FILES, EXPECTED_OUTCOMES, write_input_extracts
from tests.three_clients import (
    DEBTS,
    make_failing_step,
    get_visible_load_ids,
    migrate,
    staged,
)

STATUS_COLUMNS = ("client_code", "status", "accounts", "note_entries")


def run_failure_isolation(load_count, get_error, general=False):
    """Return the failed loads, the successful loads in order, and the attempted batches."""
    succeeded, attempts = [], []

    def run_batch(batch):
        attempts.append(batch)
        if error := get_error(batch):
            raise error
        return batch

    return (
        set(
            isolate_failing_loads(
                range(load_count), run_batch, succeeded.extend, lambda: general
            )
        ),
        succeeded,
        attempts,
    )


@given(st.integers(1, 70), st.sets(st.integers(0, 69)))
def test_isolates_only_bad_loads_and_keeps_others_once_in_order(load_count, bad_loads):
    failed, succeeded, attempts = run_failure_isolation(
        load_count, lambda batch: bad_loads & set(batch) and RuntimeError()
    )
    assert failed == bad_loads & set(range(load_count))
    assert succeeded == [load for load in range(load_count) if load not in bad_loads]
    assert len(attempts) <= 1 + 2 * len(failed) * math.ceil(math.log2(load_count))


def test_error_with_load_ids_skips_bisection():
    failed, succeeded, attempts = run_failure_isolation(
        9, lambda batch: 4 in batch and MigrationError("", [4, 99])
    )
    assert (failed, len(succeeded), len(attempts)) == ({4}, 8, 2)


def test_transient_error_fails_no_load_and_general_error_is_raised():
    errors = [RuntimeError()]
    assert run_failure_isolation(5, lambda _: errors and errors.pop())[:2] == (
        set(),
        [0, 1, 2, 3, 4],
    )
    with pytest.raises(OSError):
        run_failure_isolation(5, lambda _: OSError(), general=True)


def with_transformed_rows(step, transform):
    @wraps(step)
    def wrapper(build):
        return [replace(output, rows=transform(output.rows)) for output in step(build)]

    return wrapper


def test_task_failure_quarantines_only_affected_client_until_retry(spark, tmp_path):
    data, out = staged(tmp_path), tmp_path / "out"
    failing_expr = expr("IF(debt_code = 3, raise_error('unreadable'), entry)")
    failing_step = with_transformed_rows(
        entries.note_entries, lambda df: df.withColumn("entry", failing_expr)
    )
    with pytest.warns(CheckFailed, match="B: .* in step note_entries: .*unreadable"):
        migrate(spark, data, out, failing_step)
    before_retry = Warehouse(spark, out)
    assert rows(migration_status(spark, out), *STATUS_COLUMNS, "step") == [
        ("A", "migrated", 1, 1, None),
        ("B", "failed", 0, 0, "note_entries"),
        ("C", "migrated", 1, 1, None),
    ]
    assert get_visible_load_ids(before_retry) == {1, 3}
    assert rows(before_retry.read("quarantined_account"), "account_id") == [(2,), (3,)]

    migrate(spark, data, out)
    after_retry = Warehouse(spark, out)
    assert rows(migration_status(spark, out), *STATUS_COLUMNS) == [
        ("A", "unchanged", 1, 1),
        ("B", "migrated", 2, 2),
        ("C", "unchanged", 1, 1),
    ]
    for table, count in {"account": 4, "entry": 4, "cost": 8}.items():
        assert len(set(rows(after_retry.read(table), f"{table}_id"))) == count
        assert set(rows(before_retry.read(table))) < set(rows(after_retry.read(table)))
    assert rows(after_retry.read("load_progress").where("run_no > 1"), "step") == [
        ("note_entries",)
    ]
    assert (
        after_retry.read("quarantined_account").isEmpty()
        and after_retry.read("failed_check").isEmpty()
    )
    assert after_retry.read("client_verdict").count() == 6


def test_failed_checks_stop_only_affected_clients_and_strict_mode_raises_at_end(
    spark, tmp_path
):
    notes = [
        {**debt, "text": "x" * (60 if debt["client_code"] == "C" else 5)}
        for debt in DEBTS
    ]
    data = staged(tmp_path, legacy_notes=notes * 2)
    out = tmp_path / "out"
    lossy_step = with_transformed_rows(
        ledger.costs, lambda df: df.where("client_code != 'A'")
    )
    settings = Settings(strict=True, heavy_rows=1, max_entry_characters=100)
    with pytest.raises(LoadError, match="A: .*staged costs fall short"):
        migrate(spark, data, out, lossy_step, settings=settings)
    statuses = rows(
        migration_status(spark, out), "client_code", "status", "step", "error"
    )
    assert [row[1:3] for row in statuses] == [
        ("failed", "costs"),
        ("migrated", None),
        ("failed", "note_entries"),
    ]
    assert "history of debt 4 " in statuses[2][3]
    assert rows(
        Warehouse(spark, out).read("load").where("complete"), "client_code"
    ) == [("B",)]


def test_first_step_failure_leaves_no_gap_in_account_ids(spark, tmp_path):
    failing_expr = expr("IF(debt_code = 2, raise_error('unreadable'), debt_code)")
    failing_step = with_transformed_rows(
        accounts.accounts, lambda df: df.withColumn("debt_code", failing_expr)
    )
    run = migrate(spark, staged(tmp_path), tmp_path / "out", failing_step)
    assert rows(run.build.table("account"), "account_id", "client_code") == [
        (1, "A"),
        (2, "C"),
    ]


def test_delivery_reports_failed_client_and_retries_from_stored_state(spark, tmp_path):
    data = write_input_extracts(tmp_path, FILES)
    out = tmp_path / "out"
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ledger, "costs", make_failing_step("A", ledger.costs))
        outcomes = rows(run_migration(spark, data, out))
    assert outcomes == [("A", "step_failed", 0, 0, 0, 0, 0), *EXPECTED_OUTCOMES[1:]]
    read_table = Warehouse(spark, out).read
    assert set(rows(read_table("archive_catalog"), "client_code")) == {("B",)}
    stats_df = read_table("run_statistics").where(
        "client_code = 'A' AND stage = 'target'"
    )
    message = "RuntimeError in step costs: out of the blue"
    assert (
        rows(stats_df, "rows_written", "error", "message")
        == [(0, "step_failed", message)] * 4
    )
    assert rows(retry_failed_clients(spark, out), "run_no", *STATUS_COLUMNS)[::4] == [
        (1, "B", "migrated", 1, 0),
        (2, "A", "migrated", 1, 1),
    ]
