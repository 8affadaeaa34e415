"""Build step ordering and foreign key relationships between model tables.

Members of a wave run concurrently, and each lane runs sequentially without waiting for other lanes.
Ids are assigned in the order that steps append to a table, so all steps that append to the same
table share a lane. Downstream logic prefers the lowest id, so debtors are built before other
contacts and phones before other contact details.
"""

from __future__ import annotations

from carryover.model import (
    accounts,
    arrangements,
    attributes,
    complaints,
    contact_details,
    contact_upkeep,
    correspondence,
    entries,
    insurance,
    ledger,
    messages,
    parties,
    retained_rows,
)
from carryover.model.build import Lane, Step, Wave
from carryover.settings import Settings

_NUMBERED_TABLES = (
    """account address arrangement bank_transaction communication complaint contact
    contact_detail cost group_instance incident payment principal treatment_plan work_record
    workflow_line""".split()
)

# Maps each foreign key column to the table it references.
PARENT_TABLES = {
    **{f"{table}_id": table for table in _NUMBERED_TABLES},
    "approach_contact_id": "contact",
    "represented_contact_id": "contact",
    "email_detail_id": "contact_detail",
    "phone_detail_id": "contact_detail",
}

# Nullable foreign keys: party references (the party may be unknown) and per-table exceptions.
_OPTIONAL_COLUMNS = ("contact_id", "approach_contact_id", "represented_contact_id")
_OPTIONAL_LINKS = {
    "allocation": ("principal_id", "cost_id"),
    "contact": contact_upkeep.PRIMARY_DETAIL_COLUMNS,
}

RETAINED_ROW_STEPS = (
    retained_rows.account,
    retained_rows.party,
    retained_rows.invoice,
    retained_rows.payment,
    retained_rows.activity,
)


def is_required(table: str, column: str) -> bool:
    """Return whether a foreign key column must be non-null in the given table."""
    if (table, column) == ("account_contact", "contact_id"):
        return True
    return column not in (*_OPTIONAL_COLUMNS, *_OPTIONAL_LINKS.get(table, ()))


def _select_notes_step(settings: Settings) -> Step:
    return entries.note_entries if settings.fold_notes else entries.line_entries


def delivery_steps(settings: Settings) -> list[Wave]:
    """Return the steps that can run from the account, payment, note and cost extracts."""
    return [
        accounts.accounts,
        [
            Lane(ledger.bank_transactions, ledger.payments),
            ledger.costs,
            _select_notes_step(settings),
        ],
    ]


def core_steps(settings: Settings) -> list[Wave]:
    """Return the steps required for the target system to start collections."""
    return [
        accounts.accounts,
        [
            Lane(parties.debtors, parties.related_parties, messages.text_messages),
            Lane(ledger.bank_transactions, ledger.payments),
            ledger.principals,
            arrangements.arrangements,
            _select_notes_step(settings),
        ],
    ]


def all_steps(settings: Settings) -> list[Wave]:
    """Return the steps that build the full model."""
    contacts_lane = Lane(
        parties.debtors,
        parties.representatives,
        parties.related_parties,
        insurance.insurance_parties,
        [
            Lane(
                contact_details.phones,
                contact_details.emails,
                insurance.insurance_details,
            ),
            Lane(contact_details.addresses, insurance.insurance_addresses),
            Lane(insurance.incidents, [insurance.police_reports, insurance.witnesses]),
            Lane(messages.email_messages, messages.letters),
            Lane(messages.contact_events, messages.call_history),
            Lane(correspondence.correspondence, correspondence.correspondence_counters),
            messages.text_messages,
        ],
    )
    ledger_lane = Lane(
        [
            Lane(ledger.bank_transactions, ledger.payments),
            ledger.principals,
            ledger.costs,
        ],
        [ledger.allocations, ledger.statement_invoices],
        ledger.account_totals,
    )
    return [
        accounts.accounts,
        [
            contacts_lane,
            ledger_lane,
            Lane(
                _select_notes_step(settings),
                accounts.account_outcomes,
                entries.treatment_entries,
            ),
            Lane(
                arrangements.arrangements,
                [arrangements.instalments, arrangements.reminders],
            ),
            Lane(
                accounts.workflow_lines,
                accounts.status_history,
                accounts.treatment_plans,
            ),
            Lane(
                attributes.attribute_groups,
                attributes.attribute_values,
                complaints.complaints,
            ),
        ],
        [contact_upkeep.audit_snapshots, accounts.account_names_and_contacts],
        [contact_upkeep.address_states, contact_upkeep.primary_details],
    ]
