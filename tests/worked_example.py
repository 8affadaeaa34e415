"""A synthetic source dataset small enough to compute the expected migration output by hand.

Client A migrates with debt 1, which covers a broad range of records and has a duplicate account
row; its debt 2 is excluded because it closed before the cutoff. Client B is blocked by a charge
with the unmapped code ZZZ, and client C has no matching entity.
"""

from datetime import date, datetime

from tests.tables import labels, rules

MAY = datetime(2024, 5, 1)
JUNE = datetime(2024, 6, 1)
ONE = {"debt_code": 1}

LABELS = [
    *labels("entity", "G", {"label": "A", "parent_id": 1, "ref_id": 8}),
    *labels("entity", {"label": "B", "parent_id": 1}, first_id=3),
    *labels("load", {"label": "A", "parent_id": 2, "ref_id": 700}, first_id=40),
    *labels("user", "admin", "pat", "sam"),
    *labels("account_status", "New", "Open"),
    *labels("payment_method", "Cash", "Cheque"),
    *labels("cost_type", "Fee"),
    *labels("master_cost", "Default Master Cost"),
    *labels("entry_type", "TreatmentService Entry Type", "Result"),
    *labels("outcome", {"label": "PTP", "description": "Promised"}),
    *labels("complainant", "Debtor", "Unknown"),
    *labels("complaint_method", "Phone", "Other"),
    *labels("complaint_root", "Billing", "Conduct", first_id=-1),
    *labels(
        "complaint_sub_issue",
        *[{"label": "Rude", "parent_id": root} for root in (-1, 0)]
    ),
    *labels("incident_type", "Property", "Flood", "Damage"),
    *labels("relationship", "Secondary Contact"),
    *labels("arrangement_type", "Payment Plan"),
    *labels("closure_reason", "Other Reason - Please see notes"),
    *labels("template", "DEMAND"),
    *labels("template_version", {"label": "v1", "parent_id": 1}),
]
FOREIGN_KEYS = [
    ("payment", "account_id", "account"),
    ("payment", "parent_id", "bank_transaction"),
    ("allocation", "parent_id", "payment"),
    ("account_contact", "contact_id", "contact"),
    ("contact", "parent_id", "address"),
    ("complaint_issue", "parent_id", "complaint"),
]
RULES = [
    *rules("operator", P1="pat", PAT="sam"),
    *rules("payment_method", CHQ="Cheque"),
    *rules("cost_type", COL="fee", ADM="Unheard of"),
    *rules("not_cost", DEB=None),
    *[
        {
            "domain": "foreign_key",
            "scope": table,
            "code": fk,
            "label": parent,
            "kind": "restrict",
        }
        for table, fk, parent in FOREIGN_KEYS
    ],
]

_CLAIM = {
    **ONE,
    "client_group": "g",
    "short_debt_code": 11,
    "debit_amts": 100,
    "paid_amts": 30,
    "ma_status": "open",
    "result_code": "ptp",
    "status_history": "Open|gone",
    "status_times": "1/5/2024",
    "current_treatment": "SOFT",
    "cause_description": "Water damage",
    "incident": {"place": "Dock 4", "description": "d" * 600, "claim_no": "C9"},
    "insured": {"first_name": "Ida", "name": "Ng", "mobile": "041", "line1": "1 Quay"},
    "insured_driver": {"first_name": "Not", "name": "Taken", "mobile": "042"},
    "other_driver": {"name": "Oz", "mobile": "043"},
    "other_owner": {"email": "nameless@example.org", "line1": "9 Nowhere"},
    "insurer": {"code": "ACME", "phone": "1|2"},
}
_PAYMENT = {
    **ONE,
    "zid": 1,
    "transaction_no": "t1",
    "payment_amount": 30,
    "comm_amt": 3,
    "payment_method": "chq",
    "operator": "P1",
    "invoice_ref": "IN 1",
    "allocated_principal": 24,
    "allocated_cost": 5,
    "allocated_overpayment": 1,
}
_REVERSAL = {"payment_amount": -4, "payment_code": "payd", "rev_code": "R"}
_INVOICE = {"invoice_number": "IN\n1", "invoice_amount": 80, "outstanding": 56}
_WITNESS = {"type_code": "no such", "witness_statement": "w" * 501}
_COMPLAINT = {
    "source": "a neighbour",
    "received_via": "pigeon",
    "issue_1": "no such",
    "issue_2": "conduct",
    "sub_issue_2": "RUDE",
    "issue_3": "Billing",
    "status": "on hold, then closed",
    "status_date": JUNE,
    "callback": "no call back required",
    "impact": "perhaps",
}


def _make_event(origin: str, zid: int, party: str | None = "P", **details) -> dict:
    return {
        **ONE,
        "origin": origin,
        "zid": zid,
        "event_time": MAY,
        "party_code": party,
        **details,
    }


TABLES = {
    "lookup_labels": LABELS,
    "mapping_rules": RULES,
    "legacy_accounts": [
        _CLAIM,
        _CLAIM,
        {"debt_code": 2, "client_group": "G", "debit_amts": 7, "closed": "1/1/2020"},
        {"debt_code": 3, "client_code": "B", "client_group": "G", "debit_amts": 50},
        {"debt_code": 4, "client_code": "C", "client_group": "G"},
    ],
    "legacy_parties": [
        {
            **ONE,
            "origin": "DEBTOR",
            "party_code": "p",
            "emails": "a@example.org||A@example.org",
        },
        {**ONE, "origin": "DEBTOR", "party_code": "P", "other_police_reports": "'R2'|"},
        {**ONE, "origin": "RELATED", "party_code": "W", **_WITNESS},
    ],
    "legacy_notes": [
        {**ONE, "operator": "P1", "text": "by alias"},
        {**ONE, "operator": "PAT", "text": "by an alias that is also a name"},
        {"debt_code": 2, "text": "too old"},
    ],
    "legacy_payments": [
        _PAYMENT,
        {**_PAYMENT, "transaction_no": "T1", "payment_method": "Cheque"},
        {**ONE, "zid": 2, "transaction_no": "T1", **_REVERSAL},
        {**ONE, "zid": 3, "payment_amount": 9},
    ],
    "legacy_invoices": [
        {**ONE, "origin": "INVOICE", **_INVOICE},
        {
            **ONE,
            "origin": "MEDICAL",
            "date_list": "'2/1/2024 10:00'",
            "amount_list": "20|x",
        },
        {**ONE, "origin": "STATEMENT", "invoice_date": date(2024, 5, 1), "tran_key": 1},
        {"debt_code": 2, "origin": "INVOICE", "invoice_amount": 7},
    ],
    "legacy_arrangements": [
        {**ONE, "origin": "PLAN", "amount": 60, "sms_reminder": "y"}
    ],
    "legacy_costs": [
        {**ONE, "chg_deb": 100, "chg_col": 5},
        {"debt_code": 2, "chg_col": -1, "chg_adm": 2},
        {"chg_col": 8},
        {"debt_code": 3, "client_code": "B", "chg_col": 6, "chg_zzz": 4},
    ],
    "legacy_activity": [
        *[_make_event("SMS", 1, solicited="y", sms={"source_tag": "a,b"})] * 2,
        _make_event("SMS", 2, "STRANGER", sms={"error_message": "no route"}),
        _make_event("DOCUMENT", 3, solicited="Y", document={"document_code": "demand"}),
        _make_event("EMAIL", 4, doc_hist_code=3, email={"fail_date": JUNE}),
        _make_event("EMAIL", 5, doc_hist_code=99),
        _make_event("CONTACT", 6, contact={"contact_type": "v"}),
        _make_event("CONTACT", 7, None, contact={"contact_type": "L"}),
        _make_event("TREATMENT", 8, treatment={"step": 1}),
        *[_make_event("COMPLAINT", 9, complaint=_COMPLAINT)] * 2,
        _make_event("COMPLAINT", 10, complaint={"details": "nobody complained"}),
    ],
    "target_rows": [
        {
            "row_id": 90,
            "table_name": "account",
            "load_id": 40,
            "entity_id": 2,
            "debt_code": 1,
        },
        {
            "row_id": 100,
            "table_name": "payment",
            "account_id": 90,
            "create_session_id": 700,
        },
    ],
}
