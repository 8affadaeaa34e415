"""Pass-through steps that publish staged rows with only cleaning and retention filtering applied.

Intended for target systems that apply their own transformations. Each step is named after its table.
"""

from __future__ import annotations

from carryover.model.build import Build, Output
from carryover.operators.retention import RETENTION_CLAUSES


def _copy_retained_rows(
    build: Build, staged_table: str, target_table: str
) -> list[Output]:
    return [
        Output(
            target_table,
            build.source.retained(build.staged(staged_table), build.settings),
        )
    ]


def account(build: Build) -> list[Output]:
    """Publish the retained account rows."""
    return [Output("account", build.kept_accounts().drop("kept", *RETENTION_CLAUSES))]


def party(build: Build) -> list[Output]:
    """Publish the party rows of retained debts."""
    return _copy_retained_rows(build, "parties", "party")


def invoice(build: Build) -> list[Output]:
    """Publish the invoice rows of retained debts."""
    return _copy_retained_rows(build, "invoices", "invoice")


def payment(build: Build) -> list[Output]:
    """Publish the payment rows of retained debts."""
    return _copy_retained_rows(build, "payments", "payment")


def activity(build: Build) -> list[Output]:
    """Publish the activity rows of retained debts."""
    return _copy_retained_rows(build, "activity", "activity")
