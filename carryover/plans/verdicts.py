"""Track each client's outcome per run and report metrics on its published data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from carryover.operators.joins import select_best_match
from carryover.plans.figures import NOTE_ENTRIES, Figure, with_metrics
from carryover.plans.loads import LOAD_TABLE
from carryover.sources.records import write_records
from carryover.sources.warehouse import Warehouse, Write

OUTCOME_TABLE = "client_verdict"

MAIN_METRICS = {
    "accounts": Figure("account"),
    "note_entries": NOTE_ENTRIES,
    "sms_messages": Figure("sms"),
}

_OUTCOME_SCHEMA = """client_code string, run_no int, status string, reason string, load_id bigint,
    step string, error string, request string"""


class ClientOutcome(NamedTuple):
    """A client's outcome in one run, stored as a row of ``client_verdict``.

    Attributes:
        client_code: The client identifier.
        run_no: The run's sequence number within its output directory.
        status: ``migrated`` in this run, ``unchanged`` since an earlier run, ``stopped`` by a
            blocking check, or ``failed``.
        reason: The check that stopped the client, or ``refused`` or ``step_failed`` on failure.
        load_id: The client's load after the run: either its current load or the one on hold.
        step: The step that failed.
        error: The error message.
        request: The request that started the run, stored for retries.
    """

    client_code: str | None
    run_no: int
    status: str
    reason: str | None
    load_id: int | None
    step: str | None
    error: str | None
    request: str


def next_run_no(warehouse: Warehouse) -> int:
    """Return one more than the highest run number with a recorded outcome or report."""
    run_tables = [
        name
        for name in warehouse.tables()
        if warehouse.writes(name)[-1].key == "run_no"
    ]
    return 1 + max(set().union(*map(warehouse.slices, run_tables)), default=0)


def write_outcomes(
    warehouse: Warehouse, run_no: int, outcomes: Iterable[ClientOutcome]
) -> Write:
    """Write a run's client outcomes without committing."""
    return write_records(
        warehouse, OUTCOME_TABLE, outcomes, _OUTCOME_SCHEMA, "run_no", [run_no]
    )


def get_latest_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return each client's outcome from the latest run that included it."""
    return select_best_match(
        warehouse.read(OUTCOME_TABLE), ["client_code"], [-col("run_no")]
    )


def migration_status(
    spark: SparkSession, output_dir: str, metrics: Mapping[str, Figure] = MAIN_METRICS
) -> DataFrame:
    """Return each client's latest outcome with metrics on its published data across all loads."""
    warehouse = Warehouse(spark, output_dir)

    def read_if_exists(table: str) -> DataFrame | None:
        return warehouse.read(table) if warehouse.has(table) else None

    return with_metrics(
        get_latest_outcomes(warehouse).drop("request"),
        read_if_exists(LOAD_TABLE),
        metrics,
        read_if_exists,
    )
