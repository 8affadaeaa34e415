"""Monetary measures for staged and built tables, defined once and shared by all reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column

from carryover.errors import MappingError
from carryover.functions.text import quoted
from carryover.model.ledger import COST, OVERPAYMENT, PRINCIPAL
from carryover.operators.aggregate import control_totals
from carryover.operators.reshape import get_amount_columns_by_code
from carryover.sources.layouts import CHARGE_PREFIX
from carryover.sources.source import Source

STAGING, TARGET = "staging", "target"

# (table name, SQL expression for each row's amount). Use a callable if the SQL depends on the source.
MeasureExpression = tuple[str, str | Callable[[Source], str]]


@dataclass(frozen=True)
class Measure:
    """A monetary amount that can be reconciled between a staged table and the table built from it.

    Attributes:
        name: Name of the measure in the sign-off report.
        figure: Report column that holds the measure, on the rows for its tables.
        staged: Table and expression in staging, or None if there is no staged equivalent.
        built: Table and expression in the model.
        kind: Aggregate function: sum, count, avg, min or max.
    """

    name: str
    figure: str
    staged: MeasureExpression | None
    built: MeasureExpression
    kind: str = "sum"


def _charged_costs_sql(source: Source) -> str:
    excluded_codes = source.codes.first_rules("not_cost")
    columns = get_amount_columns_by_code(source.staged("costs"), CHARGE_PREFIX)
    charge_exprs = [
        f"nvl({quoted(name)}, 0)"
        for code, name in columns.items()
        if code not in excluded_codes
    ]
    return " + ".join(charge_exprs) or "0"


def _if_origin(origin: str, column: str) -> str:
    return f"IF(origin = '{origin}', {column}, NULL)"


def _allocation_expression(type_id: int) -> MeasureExpression:
    return "allocation", f"IF(type_id = {type_id}, amount, NULL)"


SIGN_OFF_MEASURES = (
    Measure(
        "debit_amts",
        "total_debt",
        ("accounts", "debit_amts"),
        ("account", "total_principal"),
    ),
    Measure(
        "paid_amts",
        "total_paid",
        ("accounts", "paid_amts"),
        ("account", "total_payment"),
    ),
    Measure(
        "invoice_amount",
        "total_debt",
        ("invoices", _if_origin("INVOICE", "invoice_amount")),
        ("principal", _if_origin("INVOICE", "amount")),
    ),
    Measure(
        "outstanding",
        "total_outstanding",
        ("invoices", _if_origin("INVOICE", "outstanding")),
        ("principal", _if_origin("INVOICE", "balance")),
    ),
    Measure(
        "payment_amount",
        "total_paid",
        ("payments", "payment_amount"),
        ("payment", "amount"),
    ),
    Measure(
        "comm_amt",
        "total_commission",
        ("payments", "comm_amt"),
        ("payment", "commission"),
    ),
    Measure("costs", "total_costs", ("costs", _charged_costs_sql), ("cost", "amount")),
)

MEASURES = (
    *SIGN_OFF_MEASURES,
    Measure(
        "overpayments",
        "total_overpayments",
        ("payments", "allocated_overpayment"),
        _allocation_expression(OVERPAYMENT),
    ),
    Measure(
        "costs_paid",
        "total_costs",
        ("payments", "allocated_cost"),
        _allocation_expression(COST),
    ),
    Measure(
        "debt_paid",
        "total_debt",
        ("payments", "allocated_principal"),
        _allocation_expression(PRINCIPAL),
    ),
    Measure(
        "arranged", "total_debt", ("arrangements", "amount"), ("arrangement", "amount")
    ),
    Measure(
        "settled",
        "total_paid",
        ("arrangements", "total_paid"),
        ("arrangement", "total_paid"),
    ),
    Measure(
        "medical", "total_medical", None, ("principal", _if_origin("MEDICAL", "amount"))
    ),
    Measure("banked", "total_paid", None, ("bank_transaction", "amount")),
    Measure("scheduled", "total_debt", None, ("instalment", "amount")),
    Measure("charged", "total_costs", None, ("staged_cost", "amount")),
    Measure("ledger_debt", "total_debt", None, ("account_total", "total_principal")),
    Measure("ledger_paid", "total_paid", None, ("account_total", "total_payment")),
    Measure("ledger_costs", "total_costs", None, ("account_total", "total_cost")),
    Measure(
        "ledger_overpaid",
        "total_overpayments",
        None,
        ("account_total", "total_overpayment"),
    ),
    Measure("ledger_balance", "total_outstanding", None, ("account_total", "balance")),
)


def build_metric_aggregates(measures: Sequence[Measure]) -> dict[str, Column]:
    """Return the aggregate expression for each metric, rejecting unknown or conflicting kinds."""
    kinds = {measure.figure: measure.kind for measure in measures}
    totals = control_totals({m.name: (m.kind, m.figure) for m in measures})
    if conflicts := {
        measure.figure for measure in measures if measure.kind != kinds[measure.figure]
    }:
        raise MappingError(
            f"these figures have measures of several kinds: {sorted(conflicts)}"
        )
    return {
        measure.figure: total for measure, total in zip(measures, totals, strict=True)
    }


def build_amount_expressions(
    measures: Sequence[Measure], source: Source, stage: str, table: str
) -> dict[str, str]:
    """Return the per-row SQL amount expression for each metric of the given table."""
    stage_exprs = [
        (m.figure, m.staged if stage == STAGING else m.built) for m in measures
    ]
    table_exprs = {
        metric: spec[1] for metric, spec in stage_exprs if spec and spec[0] == table
    }
    return {
        metric: expr(source) if callable(expr) else expr
        for metric, expr in table_exprs.items()
    }
