"""Schemas of the input tables, as Spark DDL strings."""

from __future__ import annotations

_ROLE_TYPE = """struct<first_name string, name string, home_phone string, work_phone string,
    mobile string, email string, line1 string, line2 string, suburb string, state string,
    postcode string>"""

FILES_SCHEMA = "file_name string, dropped_at timestamp_ntz, content binary"

# Each installation adds its own custom fields to accounts, in a struct named debt_info.
ACCOUNTS_SCHEMA = f"""
    debt_code bigint, client_code string, client_group string, short_debt_code bigint,
    account_no string, debit_amts decimal(18,2), paid_amts decimal(18,2),
    date_time_entered timestamp_ntz, date_of_debt timestamp_ntz, closed string,
    last_pay timestamp_ntz, last_pay_date timestamp_ntz, ma_status string, reason_closed string,
    worktype string, operator string, result_code string, result_date timestamp_ntz,
    status_history string, status_times string, current_treatment string, next_step_no int,
    cause_description string,
    incident struct<incident_date timestamp_ntz, place string, suburb string, state string,
        postcode string, description string, policy_no string, registration string,
        claim_no string>,
    insured {_ROLE_TYPE}, insured_driver {_ROLE_TYPE}, other_driver {_ROLE_TYPE}, other_owner {_ROLE_TYPE},
    insurer struct<code string, name string, phone string, email string>
"""

PARTIES_SCHEMA = """
    debt_code bigint, client_code string, origin string, party_code string, first_name string,
    last_name string, birth_date date, abn string, acn string, type_code string,
    phone_numbers string, phone_types string, phone_rep_flags string,
    phone_preferred_flags string, emails string, street_address string, mailing_address string,
    legal_address string, rep_name string, rep_agency string, rep_start string, rep_end string,
    contact_rep_first string, mail_rep_first string, rep_home_phones string, rep_emails string,
    police_report string, police_station string, other_police_reports string,
    other_police_stations string, witness_statement string
"""

NOTES_SCHEMA = """
    line_no bigint, debt_code bigint, client_code string, zid string,
    date_entered timestamp_ntz, operator string, text string
"""

PAYMENTS = """
    debt_code bigint, client_code string, zid bigint, payment_code string,
    date_time_entered timestamp_ntz, effective_date timestamp_ntz, payment_amount decimal(18,2),
    payment_method string, transaction_no string, comm_amt decimal(18,2), rev_code string,
    operator string, description string, allocated_principal decimal(18,2),
    allocated_cost decimal(18,2), allocated_overpayment decimal(18,2), invoice_ref string
"""

INVOICES_SCHEMA = """
    debt_code bigint, client_code string, origin string, description string, invoice_date date,
    invoice_number string, invoice_amount decimal(18,2), total_paid_amount decimal(18,2),
    outstanding decimal(18,2), tran_key bigint, number_list string, date_list string,
    amount_list string, paid_list string, balance_list string
"""

ARRANGEMENTS_SCHEMA = """
    debt_code bigint, client_code string, origin string, arrangement_date timestamp_ntz,
    amount decimal(18,2), total_paid decimal(18,2), no_instalments int,
    first_instal_date timestamp_ntz, last_instal_date timestamp_ntz, due_date timestamp_ntz,
    arrangement_type string, frequency string, payment_method string, instalment_dates string,
    instalment_amounts string, sms_reminder string, sms_mobile string, email_reminder string,
    email_address string
"""

ACTIVITY_SCHEMA = """
    debt_code bigint, client_code string, origin string, zid bigint, event_time timestamp_ntz,
    party_code string, operator string, solicited string, doc_hist_code bigint,
    sms struct<date_to_send timestamp_ntz, mobile_phone string, message_text string,
        error_message string, source_tag string>,
    email struct<document_code string, email_addr string, fail_date timestamp_ntz>,
    document struct<document_code string, date_printed timestamp_ntz,
        date_de_queued timestamp_ntz, doc_link_via string, skip_reason string>,
    contact struct<contact_type string, phone string, outcome string>,
    identity_check struct<check_type int, completed int, left_message int, wrong_number int>,
    treatment struct<step int, treatment_type string, result_code string, result string,
        code string, description string>,
    complaint struct<source string, received_via string, issue_1 string, sub_issue_1 string,
        issue_2 string, sub_issue_2 string, issue_3 string, sub_issue_3 string, details string,
        status string, status_date timestamp_ntz, callback string, impact string,
        priority string>
"""

TARGET_ROWS_SCHEMA = """
    row_id bigint, table_name string, load_id bigint, create_session_id bigint,
    session_id bigint, account_id bigint, contact_id bigint, parent_id bigint, entity_id bigint,
    debt_code bigint, zid bigint, status_id int, type_id int, is_primary boolean, detail string,
    state string, state_id bigint, amount decimal(18,2), last_contact timestamp_ntz
"""

LOOKUP_LABELS_SCHEMA = """
    label_id bigint, domain string, label string, description string, parent_id bigint,
    ref_id bigint, active boolean, created_at timestamp_ntz
"""

MAPPING_RULES_SCHEMA = """
    rule_id bigint, domain string, scope string, code string, label string, kind string, width int
"""

# legacy_costs has no declared schema: every column with this prefix is treated as a charge.
CHARGE_PREFIX = "chg_"

SCHEMAS_BY_TABLE = {
    "extract_files": FILES_SCHEMA,
    "legacy_accounts": ACCOUNTS_SCHEMA,
    "legacy_parties": PARTIES_SCHEMA,
    "legacy_notes": NOTES_SCHEMA,
    "legacy_payments": PAYMENTS,
    "legacy_invoices": INVOICES_SCHEMA,
    "legacy_arrangements": ARRANGEMENTS_SCHEMA,
    "legacy_activity": ACTIVITY_SCHEMA,
    "target_rows": TARGET_ROWS_SCHEMA,
    "lookup_labels": LOOKUP_LABELS_SCHEMA,
    "mapping_rules": MAPPING_RULES_SCHEMA,
}

STAGED_TABLES = (
    "accounts",
    "parties",
    "notes",
    "payments",
    "invoices",
    "arrangements",
    "costs",
    "activity",
)

# Maps each activity origin to the struct column that holds its details.
EVENT_DETAILS = {
    "SMS": "sms",
    "EMAIL": "email",
    "DOCUMENT": "document",
    "CONTACT": "contact",
    "IDENTITY": "identity_check",
    "TREATMENT": "treatment",
    "COMPLAINT": "complaint",
}

# Code columns that are compared and reported in upper case.
UPPER_CASE_COLUMNS = ("client_code", "client_group", "party_code", "origin")
