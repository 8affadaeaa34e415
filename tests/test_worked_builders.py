"""Check builders and audits on the worked example against hand-computed rows.

All builders share one output, so this also checks referential integrity in any execution order.
"""

from datetime import date

import pytest

from carryover import cli
from carryover.audit.model import check_model_links
from carryover.audit.money import reconcile_debt_money
from carryover.codes.charges import check_unmapped_charges
from carryover.codes.clients import validate_clients
from carryover.codes.landed_costs import (
    STAGED_CHARGES,
    check_staged_costs,
    verify_landed_costs,
)
from carryover.errors import CheckFailed
from carryover.model import (
    accounts,
    arrangements,
    complaints,
    contact_details,
    correspondence,
    entries,
    insurance,
    ledger,
    messages,
    parties,
)
from carryover.plans.report import run_report
from carryover.settings import Settings
from carryover.sources.warehouse import Warehouse
from tests.comparison import rows
from tests.tables import write_tables
from tests.worked_example import JUNE, MAY, TABLES


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), **TABLES)


@pytest.fixture(scope="module")
def out(tmp_path_factory):
    return tmp_path_factory.mktemp("built")


@pytest.fixture
def built(spark, data, out):
    return lambda job, *columns: rows(job(spark, data, out), *columns)


@pytest.fixture
def saved(spark, out):
    return lambda table, *columns: rows(Warehouse(spark, out).read(table), *columns)


def test_account_totals_use_ledger_unless_costs_were_withheld(built):
    assert built(ledger.recalculate_account_totals) == [
        (1, 1, 100, 5, 30, 1, 76, 100, 30, False),
        (2, 1, 0, 0, 0, 0, 0, 100, 30, False),
        (3, 3, 0, None, 0, 0, None, 50, 0, True),
        (4, 4, 0, 0, 0, 0, 0, 0, 0, False),
    ]


def test_builds_principals_and_statement_invoices(built):
    assert built(ledger.build_principals) == [
        (1, "INVOICE", None, "IN1", None, None, 80, 0, 56),
        (1, "MEDICAL", 1, None, None, date(2024, 1, 2), 20, None, None),
        (1, "MEDICAL", 2, None, None, None, None, None, None),
    ]
    assert built(ledger.build_statement_invoices) == [
        (1, "A", None, MAY.date(), 1, None, False)
    ]


def test_payments_are_merged_and_each_references_one_bank_transaction(built, saved):
    assert built(ledger.build_payments) == [
        (1, 1, "T1", 30, 3, None, 1, False, 2, "IN1"),
        (1, 2, "T1", -4, None, None, 2, True, 1, None),
    ]
    transactions = built(
        ledger.build_bank_transactions, "transaction_no", "amount", "method_id"
    )
    assert transactions == [(None, 9, None), ("T1", -4, None), ("T1", 30, 2)]
    min_id_transaction = saved(
        "bank_transaction", "transaction_no", "bank_transaction_id"
    )[1]
    payment_keys = saved(
        "payment", "account_id", "transaction_no", "bank_transaction_id"
    )
    assert payment_keys == [(1, *min_id_transaction)] * 2


def test_duplicate_payment_is_allocated_once(built):
    assert built(
        ledger.build_allocations, "zid", "type_id", "amount", "allocated_to"
    ) == [
        (1, 1, 24, "IN1"),
        (1, 2, 5, "COL"),
        (1, 4, 1, None),
    ]


def test_financial_reconciliation_reports(spark, data, built):
    assert rows(reconcile_debt_money(spark, data)) == [
        (1, True, 100, 100, 30, 69),
        (3, True, 50, 0, 0, 0),
    ]
    assert [row[1:] for row in built(run_report) if row[0] == "A"] == [
        ("staging", "accounts", 3, 207, 60, 0, 0, 0),
        ("staging", "invoices", 2, 87, 0, 0, 0, 0),
        ("staging", "payments", 4, 0, 48, 10, 2, 6),
        ("target", "accounts", 2, 200, 60, 0, 0, 0),
        ("target", "invoices", 1, 80, 0, 0, 0, 0),
        ("target", "payments", 4, 0, 48, 10, 2, 6),
        ("total", "all", 16, *[None] * 5),
    ]


def test_validation_flags_unresolved_clients_and_unmapped_charges(spark, data):
    entities = rows(
        validate_clients(spark, data), "client_code", "account_rows", "entity_id"
    )
    assert entities == [("A", 3, 2), ("B", 1, 3), ("C", 1, None)]
    blocked_df = check_unmapped_charges(spark, data).where("client_stopped")
    assert rows(blocked_df) == [
        ("B", "COL", 1, 6, "mapped", True),
        ("B", "ZZZ", 1, 4, "unmapped", True),
    ]


def test_loaded_costs_are_verified_against_persisted_tables(spark, data, tmp_path):
    with pytest.warns(CheckFailed) as failures:
        verify_landed_costs(spark, data, tmp_path)
        assert rows(verify_landed_costs(spark, data, tmp_path)) == [
            ("A", "ADM", 1, 2, 0, 0, "lost", True),
            ("A", "COL", 3, 12, 2, 4, "partial", True),
            ("A", "DEB", 1, 100, 0, 0, "excluded", True),
            ("B", "COL", 1, 6, 1, 6, "landed", True),
            ("B", "ZZZ", 1, 4, 0, 0, "lost", True),
        ]
    assert "A lost its charges of ADM (1 for 2.00)" in str(
        failures.pop(CheckFailed).message
    )
    warehouse = Warehouse(spark, tmp_path)
    warehouse.commit(warehouse.removal(STAGED_CHARGES, ["B"]))
    assert ("B", "COL", 1, 6, 0, 0, "lost", True) in rows(
        check_staged_costs(spark, data, tmp_path)
    )


def test_unmapped_cost_code_records_failed_check_and_fails_cli(spark, data, tmp_path):
    argv = ["reconcile_cost_codes", "--data", data, "--output", str(tmp_path)]
    assert cli.main(argv) == cli.CHECK_FAILED
    assert rows(Warehouse(spark, tmp_path).read("failed_check")) == [
        ("cost codes", "charged cost codes without a decision: ZZZ")
    ]


def test_builds_complaints_and_issues(built, saved):
    assert built(complaints.build_complaint_issues) == [
        (1, 9, 2, 0, 2),
        (1, 9, 3, -1, None),
    ]
    complaint = (
        1,
        9,
        MAY,
        None,
        2,
        2,
        None,
        None,
        True,
        JUNE,
        "Completed",
        False,
        None,
    )
    assert built(complaints.build_complaints) == [complaint] * 2
    assert saved("account_complaint", "complaint_id", "account_id") == [(1, 1), (2, 1)]


def test_correspondence_requires_known_party(built):
    assert built(correspondence.build_correspondence) == [
        (1, "P", "Email", 4, MAY, True, 1),
        (1, "P", "IVR", 6, MAY, False, 1),
        (1, "P", "Letter", 3, MAY, True, 2),
        (1, "P", "SMS", 1, MAY, True, 2),
    ]
    columns = (
        "party_code",
        "total_count",
        "delivered_count",
        "unsolicited_count",
        "last_contact",
    )
    counters = built(correspondence.recalculate_correspondence_counters, *columns)
    assert counters == [("P", 4, 2, 1, MAY), ("W", 0, 0, 0, None)]


def test_messages_do_not_require_known_party(built, saved):
    sms_rows = built(messages.build_sms, "zid", "sender", "status_id")
    assert sms_rows == [(1, "ab", 2), (1, "ab", 2), (2, None, 5)]
    sms_keys = saved("sms", "sms_id", "account_id", "contact_id")
    assert sms_keys == [(1, 1, 1), (2, 1, 1), (3, 1, None)]
    assert built(messages.build_email_messages, "zid", "active") == [
        (4, False),
        (5, True),
    ]
    events = built(
        messages.build_contact_events, "party_code", "contact_type", "is_call"
    )
    assert events == [(None, "L", False), ("P", "V", True)]


def test_builds_insurance_parties_details_and_addresses(built):
    assert built(insurance.build_insurance_details) == [
        (1, "INS", 2, "041"),
        (1, "TPD", 5, "043"),
        (1, "TPI", 6, "1|2"),
    ]
    assert built(
        insurance.build_insurance_addresses, "tag", "address_type", "address"
    ) == [
        ("INC", "home", "Dock 4"),
        ("INS", "mail", "1 Quay\r\n"),
    ]
    assert built(insurance.build_insurance_parties) == [
        (1, "11*INS", 21, "Ida", "Ng"),
        (1, "11*IPD", 17, None, "Taken"),
        (1, "11*TPD", 18, None, "Oz"),
        (1, "11*TPI", 20, None, "ACME"),
    ]


def test_builds_incidents_police_reports_and_witnesses(built):
    assert built(insurance.build_witnesses) == [(1, "W", "w" * 500)]
    assert built(insurance.build_police_reports) == [
        (1, 1, "R2", None),
        (1, 2, None, None),
    ]
    incident = (1, 2, None, "Dock 4", "d" * 500, "11*INS", None, None, "C9")
    assert built(insurance.build_incidents) == [incident]


def test_builds_child_tables_of_accounts_and_parties(built):
    assert (
        built(accounts.build_status_history)
        == [(1, 1, 2, MAY)] * 2 + [(1, 2, 1, None)] * 2
    )
    assert built(accounts.build_workflow_lines) == [
        (1, 2, 8, 2),
        (1, 2, 8, 2),
        (3, 3, None, 1),
    ]
    outcomes = built(accounts.build_account_outcomes, "debt_code", "entry")
    assert outcomes == [(1, "Result: PTP - Promised")] * 2 + [(3, None), (4, None)]
    plans = built(
        accounts.build_treatment_plans, "debt_code", "current_treatment", "step"
    )
    assert plans == [(1, "SOFT", 1), (3, None, None), (4, None, None)]
    assigned_ids = built(accounts.assign_account_ids, "account_id", "debt_code")
    assert assigned_ids == [(101, 1), (102, 1), (103, 3), (104, 4)]
    assert built(arrangements.build_reminders, "method_id") == [(arrangements.BY_SMS,)]
    assert built(parties.build_related_parties, "party_code", "relationship_id") == [
        ("W", 1)
    ]
    assert built(contact_details.build_emails) == [
        (1, "P", "party", "A@example.org", False)
    ]
    assert built(entries.build_line_entries, "line_no", "user_id") == [(0, 2), (1, 3)]


def test_built_tables_have_referential_integrity(spark, out, built):
    built(messages.build_sms)
    assert not check_model_links(spark, out, Settings(strict=True)).isEmpty()
