"""Example-based tests for the builders, their options and their side output tables."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from carryover.audit.retention import audit_retention, retention_flags
from carryover.model import (
    arrangements,
    attributes,
    contact_details,
    ledger,
    messages,
    parties,
)
from carryover.model.accounts import build_accounts, finalize_accounts
from carryover.settings import Settings
from carryover.sources.warehouse import Warehouse
from tests.comparison import rows
from tests.tables import labels, rules, write_tables

DEBT = {"debt_code": 1}
DEBTOR = {**DEBT, "origin": "DEBTOR", "party_code": "P"}


@pytest.fixture
def data(tmp_path):
    """Return a function that writes input tables, with an open account for debt 1 by default."""
    return lambda **tables: write_tables(
        tmp_path, **{"legacy_accounts": [DEBT], **tables}
    )


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def saved(spark, out):
    return lambda table, *columns: rows(Warehouse(spark, out).read(table), *columns)


def test_retention_boundary_conditions(spark, data):
    cases = [
        (None, None),
        ("junk", None),
        ("2024-06-15 12:00:01", None),
        ("2024-06-15 12:00:00", datetime(2025, 1, 15, 12)),
        ("2020-01-01", None),
        ("2020-01-01", datetime(2025, 2, 1)),
        ("2020-01-01", None),
    ]
    input_dir = data(
        legacy_accounts=[
            {"debt_code": debt, "closed": closed_at, "last_pay_date": paid_at}
            for debt, (closed_at, paid_at) in enumerate(cases, 1)
        ],
        legacy_payments=[{"debt_code": 7, "date_time_entered": datetime(2025, 2, 1)}],
    )
    assert rows(retention_flags(spark, input_dir).where("NOT kept"), "debt_code") == [
        (4,),
        (5,),
    ]
    short_retention = Settings(closed_months=12, payment_months=5)
    assert rows(
        audit_retention(spark, input_dir, short_retention), "kept", "excluded"
    ) == [(2, 5)]


def test_phone_lists_are_aligned_by_position(spark, data):
    phone_lists = {
        "phone_numbers": "111||222|111",
        "phone_types": "H|W|X|H",
        "phone_rep_flags": "0|0|1",
        "phone_preferred_flags": "0|0|0|1",
        "rep_home_phones": "222|333",
    }
    input_dir = data(legacy_parties=[{**DEBTOR, **phone_lists, "rep_name": "Rep"}])
    assert rows(contact_details.build_phones(spark, input_dir)) == [
        (1, "P", "party", 6, "111", True),
        (1, "P", "representative", 2, "222", False),
        (1, "P", "representative", 6, "333", False),
    ]


def test_individual_steps_link_to_existing_rows_and_are_idempotent(
    spark, data, out, saved
):
    input_dir = data(
        legacy_parties=[{**DEBTOR, "street_address": "1 Test St||Unit 2|Town|VIC|3000"}]
    )
    for job in (
        build_accounts,
        parties.build_debtors,
        *[contact_details.build_addresses] * 2,
    ):
        job(spark, input_dir, out)
    assert saved("address", "account_id", "contact_id", "address", "postcode") == [
        (1, 1, "1 Test St\n\rUnit 2", "3000")
    ]


@pytest.mark.parametrize(
    ("representative", "ad_hoc", "debtor"), [(11, 12, 1), (1, 1, 9)]
)
def test_debtor_references_representative_marked_as_first_contact(
    spark, data, out, saved, representative, ad_hoc, debtor
):
    engagements = [{"rep_name": "Gone", "rep_end": "1/1/2020"}, {"rep_name": "Here"}]
    input_dir = data(
        legacy_parties=[
            {**DEBTOR, **rep, "mail_rep_first": "yes"} for rep in engagements
        ]
    )
    settings = Settings(
        representative_relationship_id=representative, ad_hoc_relationship_id=ad_hoc
    )
    parties.build_representatives(spark, input_dir, out, settings)
    active_rep_id = dict(saved("contact", "last_name", "contact_id"))["Here"]
    columns = (
        "role",
        "relationship_id",
        "approach_contact_id",
        "represented_contact_id",
        "active",
    )
    assert saved("account_contact", *columns) == [
        ("debtor", debtor, active_rep_id, None, True),
        ("representative", representative, None, 1, False),
        ("representative", representative, None, 1, True),
    ]


def test_account_can_be_named_after_organisation(spark, data):
    input_dir = data(legacy_parties=[{**DEBTOR, "last_name": "Acme", "abn": "1"}])
    accounts_df = finalize_accounts(
        spark, input_dir, settings=Settings(name_after_organisation=True)
    )
    assert rows(accounts_df, "account_name") == [("Acme",)]


def test_unmapped_charge_blocks_only_its_client(spark, data, out, saved):
    cost_row = {**DEBT, "chg_deb": 100, "chg_col": -5, "chg_adm": 0}
    input_dir = data(
        legacy_costs=[cost_row, {**cost_row, "client_code": "B", "chg_zzz": 7}],
        mapping_rules=[
            *rules("cost_type", COL="Fee", ADM="Fee"),
            *rules("not_cost", DEB=None),
        ],
    )
    assert rows(
        ledger.migrate_costs(spark, input_dir, out),
        "client_code",
        "cost_code",
        "amount",
    ) == [("A", "COL", -5)]
    columns = ("client_code", "cost_code", "charged_rows", "charged_total")
    assert saved("undecided_charge", *columns) == [("B", "ZZZ", 1, 7)]


def test_payments_are_allocated_once_and_reconcile_with_balance(
    spark, data, out, saved
):
    amounts = {
        "allocated_principal": 30,
        "allocated_cost": 10,
        "allocated_overpayment": 5,
    }
    payment = {
        **DEBT,
        "transaction_no": "T",
        "payment_amount": 45,
        "invoice_ref": "i 1",
        **amounts,
    }
    input_dir = data(
        legacy_accounts=[{**DEBT, "debit_amts": 99}],
        legacy_invoices=[
            {**DEBT, "origin": "INVOICE", "invoice_number": "I1", "invoice_amount": 50}
        ]
        * 2,
        legacy_costs=[{**DEBT, "chg_col": 8, "chg_adm": 4}],
        legacy_payments=[payment, payment, {**payment, "zid": 2, "rev_code": "R"}],
        mapping_rules=rules("cost_type", COL="Fee", ADM="Fee"),
    )
    totals_df = ledger.recalculate_account_totals(spark, input_dir, out)
    assert rows(totals_df) == [(1, 1, 100, 12, 45, 5, 72, 99, 0, False)]
    allocations = saved(
        "allocation", "payment_id", "type_id", "amount", "principal_id", "cost_id"
    )
    assert allocations[:3] == [
        (1, 1, 30, 1, None),
        (1, 2, 10, None, 1),
        (1, 4, 5, None, None),
    ]


@pytest.mark.parametrize(
    ("overdue_fails", "statuses"), [(False, [2, 4, 1]), (True, [2, 1, 4])]
)
def test_failed_arrangement_status_depends_on_overdue_setting(
    spark, data, overdue_fails, statuses
):
    deals = [
        {
            **DEBT,
            "origin": "DEAL",
            "amount": amount,
            "total_paid": 100,
            "due_date": datetime(2025, 7, day),
        }
        for amount, day in [(100, 16), (101, 16), (102, 14)]
    ]
    settings = Settings(fail_overdue_arrangements=overdue_fails)
    arrangements_df = arrangements.build_arrangements(
        spark, data(legacy_arrangements=deals), settings=settings
    )
    assert [
        status for _, status in rows(arrangements_df, "amount", "status_id")
    ] == statuses


def test_unparseable_instalments_become_null_and_are_reported(spark, data, out, saved):
    instalment_lists = {
        "instalment_amounts": "'10'|x|0.005",
        "instalment_dates": "2024-01-01|31/2/2024",
    }
    input_dir = data(
        legacy_arrangements=[{**DEBT, "origin": "PLAN", **instalment_lists}] * 2
    )
    arrangements.build_instalments(spark, input_dir, out)
    schedule = [(1, 10, date(2024, 1, 1)), (2, None, None), (3, Decimal("0.01"), None)]
    assert saved("instalment", "arrangement_id", "position", "amount", "due_date") == [
        (arrangement_id, *instalment)
        for arrangement_id in (1, 2)
        for instalment in schedule
    ]
    assert set(saved("list_issue", "list_name", "position", "item")) == {
        ("instalment_amounts", 2, "x"),
        ("instalment_dates", 2, "31/2/2024"),
    }


def test_document_without_template_still_creates_communication(spark, data, out, saved):
    input_dir = data(
        legacy_parties=[DEBTOR], legacy_activity=[{**DEBTOR, "origin": "DOCUMENT"}]
    )
    assert rows(messages.build_letters(spark, input_dir, out)) == []
    assert saved("communication", "communication_id") == [(1,)]
    assert saved("recipient", "communication_id") == [(1,)]


def test_second_load_does_not_duplicate_client_group_link(spark, data, out, saved):
    input_dir = data(
        lookup_labels=labels("attribute_group", "General"),
        mapping_rules=[
            {"domain": "attribute", "scope": "general", "code": "agent_name"}
        ],
    )
    for load_id in (1, 2):
        attributes.build_attribute_groups(
            spark, input_dir, out, Settings(load_id=load_id)
        )
    assert saved("group_instance", "load_id", "group_instance_id") == [(1, 1), (2, 2)]
    assert saved("client_attribute_group", "load_id", "client_code", "group_id") == [
        (1, "A", 1)
    ]
