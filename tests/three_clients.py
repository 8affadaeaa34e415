"""Synthetic staging data for three valid clients, and helpers to inject step failures."""

from __future__ import annotations

from functools import wraps
from pathlib import Path

from pyspark.sql import SparkSession

from carryover.model import accounts, entries, ledger
from carryover.model.build import Step, list_model_tables
from carryover.plans.gates import judge_clients
from carryover.plans.loads import LoadRegister, Request
from carryover.plans.reruns import review_loads
from carryover.plans.run import Run
from carryover.settings import DEFAULTS, Settings
from carryover.sources.source import Source
from carryover.sources.warehouse import Warehouse
from tests.comparison import rows
from tests.tables import labels, rules, write_tables

DEBTS = [
    {"debt_code": debt, "client_code": client} for debt, client in enumerate("ABBC", 1)
]
LABELS = [
    *labels("entity", "G", *[{"label": client, "parent_id": 1} for client in "ABC"]),
    *labels("account_status", "New", "Tracing"),
    *labels("cost_type", "Fee", "Handling"),
    *labels("relationship", "Secondary Contact"),
    *labels("arrangement_type", "Payment Plan"),
    *labels("closure_reason", "Other Reason - Please see notes"),
    *labels("complainant", "Unknown"),
]
RULES = rules("cost_type", COL="Fee", ADM="Fee")
TABLES = {
    "lookup_labels": LABELS,
    "mapping_rules": RULES,
    "legacy_accounts": [
        {**debt, "client_group": "G", "ma_status": "LIMBO"} for debt in DEBTS
    ],
    "legacy_notes": [{**debt, "text": "called"} for debt in DEBTS],
    "legacy_costs": [{**debt, "chg_col": 5, "chg_adm": 2} for debt in DEBTS],
}
STEPS = [accounts.accounts, [entries.note_entries, ledger.costs]]


def staged(data_dir: Path, **table_overrides: list[dict]) -> str:
    """Write the staging tables, optionally overriding the rows of individual tables."""
    return write_tables(data_dir, **TABLES | table_overrides)


def migrate(
    spark: SparkSession,
    data: str,
    out: Path,
    *overrides: Step,
    settings: Settings = DEFAULTS,
) -> Run:
    """Run a standard migration limited to accounts, notes and costs."""
    source = Source(spark, data)
    registry = LoadRegister(Warehouse(spark, out))
    request = Request.of(migrate, source, settings)
    validation = judge_clients(source)
    review = review_loads(
        registry, dict.fromkeys(validation.passed, ""), request, source.codes
    )
    with Run.of_clients(source, registry, request, validation, review) as run:
        run.migrate(STEPS, ["accounts"], overrides)
    return run


def make_failing_step(client_code: str, step: Step) -> Step:
    """Wrap a step to raise a generic error when the build includes a load for the given client."""

    @wraps(step)
    def failing_step(build):
        if any(load.client_code == client_code for load in build.loads):
            raise RuntimeError("out of the blue")
        return step(build)

    return failing_step


def get_visible_load_ids(warehouse: Warehouse) -> set[int]:
    """Return the IDs of loads with at least one model table row visible to readers."""
    table_dfs = [
        warehouse.read(table_name) for table_name in list_model_tables(warehouse)
    ]
    return {load_id for df in table_dfs for (load_id,) in rows(df, "load_id")}
