"""DuckDB SQL reference queries defining the expected output of the model builders."""

from carryover.codes.sql import INCIDENT_TYPE
from carryover.sql_terms import (
    CRLF,
    NOW,
    IS_RETAINED,
    clean,
    item,
    key,
    lookup_label_id,
    deduplicate_ignoring_case,
    explode_positions,
    resolved,
    remove_whitespace,
    statement,
    user,
    parse_timestamp,
    parse_decimal,
)

_STATUS_ID = f"coalesce({resolved('account_status', 'ma_status')}, 1)"
_USER = user("operator")
_IS_PARTY = """EXISTS (
    FROM party_row p WHERE p.debt_code = e.debt_code AND p.party_code = e.party_code)"""

ACCOUNTS = statement(f"""
    SELECT debt_code, client_code, account_no, {_STATUS_ID} AS status_id,
           {lookup_label_id("product", "worktype")} AS product_id,
           CASE WHEN reason_closed IS NOT NULL THEN coalesce(
               {resolved("closure_reason", "reason_closed")},
               {lookup_label_id("closure_reason", "'Other Reason - Please see notes'")}) END
                   AS closure_reason_id,
           {_USER} AS manager_id, debit_amts AS total_principal, paid_amts AS total_payment,
           date_time_entered AS date_of_debt, a.date_of_debt AS recovery_start,
           closed_at AS close_date
    FROM kept_row a""")

ACCOUNT_IDS = statement("""
    SELECT (SELECT coalesce(max(row_id), 0) FROM target_rows) + row_number() OVER (
               ORDER BY client_code NULLS LAST, last_pay DESC NULLS LAST, debt_code NULLS LAST)
           AS account_id, client_code, last_pay, debt_code
    FROM kept_row""")

WORKFLOW_LINES = statement(f"""
    SELECT debt_code, entity_id, workflow_id, {_STATUS_ID} AS status_id
    FROM kept_row JOIN client_entity USING (client_code)""")

STATUS_HISTORY = statement(
    f"""
    SELECT debt_code, position, coalesce({lookup_label_id("account_status", "status")}, 1) AS status_id,
           {parse_timestamp("changed")} AS changed_at
    FROM (SELECT debt_code, position, {item("status_history")} AS status,
                 {item("status_times")} AS changed
          FROM kept_row, {explode_positions("status_history")} WHERE debt_code IS NOT NULL)"""
)

ACCOUNT_OUTCOMES = statement(f"""
    SELECT debt_code, {NOW} - INTERVAL 1 SECOND AS opened_at, {NOW} AS closed_at, outcome_id,
           'Result: ' || o.label || ' - ' || coalesce(o.description, '') AS entry,
           IF(outcome_id IS NULL, NULL, result_date) AS entry_date
    FROM (SELECT *, {lookup_label_id("outcome", "result_code")} AS outcome_id FROM kept_row)
    LEFT JOIN label o ON o.domain = 'outcome' AND o.label_id = outcome_id
    WHERE debt_code IS NOT NULL""")

TREATMENT_PLANS = statement("""
    SELECT debt_code, current_treatment, next_step_no, t.origin IS NOT NULL AS has_line,
           event_time AS treatment_date, step, code, result
    FROM (FROM kept_row WHERE debt_code IS NOT NULL QUALIFY row_number() OVER (
              PARTITION BY debt_code
              ORDER BY next_step_no DESC NULLS LAST, current_treatment NULLS LAST) = 1)
    LEFT JOIN treatment_row t USING (debt_code)""")

ACCOUNT_NAMES = statement("""
    SELECT debt_code,
           (SELECT first(name ORDER BY origin, party_code NULLS FIRST, name)
            FROM (SELECT *, IF(origin = 'DEBTOR' AND (abn IS NOT NULL OR acn IS NOT NULL), '',
                               concat(first_name || ' ', last_name)) AS name
                  FROM party_row WHERE origin IN ('DEBTOR', 'RELATED')) p
            WHERE p.debt_code = d.debt_code) AS account_name,
           (SELECT max(event_time) FROM contact_row c WHERE c.debt_code = d.debt_code)
               AS last_contact
    FROM retained_debt d""")

_ATTRIBUTE_RULES = f"""(
    SELECT *, {lookup_label_id("attribute_group", "scope", "l.active")} AS group_id
    FROM rule WHERE domain = 'attribute')"""

ATTRIBUTE_GROUPS = statement(f"""
    SELECT debt_code, unnest((
        SELECT list(struct_pack(group_id := label_id, group_name := g.label)) FROM label g
        WHERE domain = 'attribute_group' AND label_id IN (SELECT group_id FROM {_ATTRIBUTE_RULES})),
        recursive := true)
    FROM retained_debt""")

_CUSTOM_FIELDS = {
    "value_string": """debt_ref_no2 debt_ref_no3 property_address client_advice agent_name
        new_postal_address new_postal_suburb solicitor_name leak_issue meter_reading
        contact_details copy_requested receipt_no mail_returned billing_issue""",
    "value_int": "third_party_auth",
    "value_decimal": "overdue_amount credit_limit fee_amount next_payment_amount",
    "value_time": "date_account_opened due_date move_in_date move_out_date settled_date",
}
_CUSTOM_VALUES = " UNION ALL BY NAME ".join(
    f"SELECT debt_code, field, {slot} FROM (UNPIVOT (SELECT debt_code, debt_info.* FROM kept_row)"
    f" ON {', '.join(fields.split())} INTO NAME field VALUE {slot})"
    for slot, fields in _CUSTOM_FIELDS.items()
)

ATTRIBUTE_VALUES = statement(f"""
    SELECT debt_code, group_id, attribute_id, {clean("v.value_string")} AS value_string, value_int,
           value_decimal, value_time
    FROM ({_CUSTOM_VALUES}) v
    JOIN (SELECT *, {lookup_label_id("attribute", "r.label", "l.parent_id = group_id")} AS attribute_id
          FROM {_ATTRIBUTE_RULES} r) ON upper(code) = upper(field)
    WHERE debt_code IS NOT NULL AND attribute_id IS NOT NULL
      AND (v.value_string IS NULL OR {clean("v.value_string")} IS NOT NULL)""")

DEBTORS = statement(
    deduplicate_ignoring_case(
        f"""
        SELECT debt_code, party_code, abn IS NULL AND acn IS NULL AS is_person,
               IF(is_person, 4, 3) AS contact_type_id,
               IF(is_person, p.first_name, NULL) AS first_name,
               IF(is_person, p.last_name, NULL) AS last_name,
               IF(is_person, NULL, p.last_name) AS entity_name, birth_date, abn, acn
        FROM party_row p WHERE origin = 'DEBTOR' AND {IS_RETAINED}""",
        "first_name",
        "last_name",
        "entity_name",
        "abn",
        "acn",
    )
)

REPRESENTATIVES = statement(
    deduplicate_ignoring_case(
        f"""
        SELECT debt_code, party_code, rep_name, rep_agency,
               IF({parse_timestamp("rep_end")} <= {NOW}, {parse_timestamp("rep_end")}, NULL) AS inactive_at,
               inactive_at IS NULL AS active,
               active AND ('YES' IN (upper(contact_rep_first), upper(mail_rep_first))) IS TRUE
                   AS approach_first,
               IF(approach_first, coalesce({parse_timestamp("rep_start")}, {NOW}), NULL) AS primary_since
        FROM party_row
        WHERE origin = 'DEBTOR' AND party_code IS NOT NULL AND rep_name IS NOT NULL
            AND {IS_RETAINED}""",
        "rep_name",
        "rep_agency",
    )
)

RELATED_PARTIES = statement(
    deduplicate_ignoring_case(
        f"""
        SELECT debt_code, party_code, first_name, last_name, birth_date, abn IS NULL AS is_person,
               IF(is_person, 4, 3) AS contact_type_id,
               CASE WHEN type_code IS NOT NULL THEN coalesce(
                   {resolved("relationship", "type_code")},
                   {lookup_label_id("relationship", "'Secondary Contact'")}) END AS relationship_id
        FROM party_row WHERE origin = 'RELATED' AND {IS_RETAINED}""",
        "first_name",
        "last_name",
    )
)

_PARTIES = f"""(
    FROM party_row WHERE origin IN ('DEBTOR', 'RELATED') AND party_code IS NOT NULL
        AND {IS_RETAINED})"""

PHONES = statement(f"""
    WITH listed AS (
        SELECT debt_code, party_code, IF(for_rep, 'representative', 'party') AS holder,
               CASE upper(kind) WHEN 'W' THEN 5 WHEN 'H' THEN 6 ELSE 2 END AS type_id, phone,
               (preferred = '1' OR for_rep AND upper(contact_rep_first) = 'YES') IS TRUE
                   AS is_primary
        FROM (SELECT *, upper({item("phone_numbers")}) AS phone, {item("phone_types")} AS kind,
                     {item("phone_preferred_flags")} AS preferred,
                     (origin = 'DEBTOR' AND {item("phone_rep_flags")} = '1') IS TRUE AS for_rep
              FROM {_PARTIES}, {explode_positions("phone_numbers")})
        WHERE phone IS NOT NULL AND NOT (for_rep AND rep_name IS NULL)),
    own AS (
        SELECT debt_code, party_code, 'representative' AS holder, 6,
               upper({item("rep_home_phones")}) AS phone, false
        FROM {_PARTIES}, {explode_positions("rep_home_phones")}
        WHERE origin = 'DEBTOR' AND rep_name IS NOT NULL AND phone IS NOT NULL)
    SELECT debt_code, party_code, holder, type_id, phone, bool_or(is_primary) AS is_primary
    FROM (FROM listed UNION ALL
    FROM own ANTI JOIN listed USING (debt_code, party_code, holder, phone))
    GROUP BY ALL""")

EMAIL_ADDRESSES = statement(f"""
    SELECT debt_code, party_code, holder, min(address) AS email, bool_or(comes_first) AS is_primary
    FROM (SELECT debt_code, party_code, 'party' AS holder, {item("emails")} AS address,
                 false AS comes_first
          FROM {_PARTIES}, {explode_positions("emails")} WHERE origin = 'DEBTOR'
          UNION ALL
          SELECT debt_code, party_code, 'party', emails, false FROM {_PARTIES}
          WHERE origin = 'RELATED'
          UNION ALL
          SELECT debt_code, party_code, 'representative', {item("rep_emails")},
                 (upper(contact_rep_first) = 'YES') IS TRUE
          FROM {_PARTIES}, {explode_positions("rep_emails")} WHERE origin = 'DEBTOR'
              AND rep_name IS NOT NULL)
    WHERE address IS NOT NULL GROUP BY debt_code, party_code, holder, upper(address)""")

ADDRESSES = statement(
    deduplicate_ignoring_case(
        f"""
        SELECT debt_code, party_code, address_type,
               concat({item("parts", "1")}, chr(10) || chr(13) || {item("parts", "2")},
                      chr(10) || chr(13) || {item("parts", "3")}) AS address,
               {item("parts", "4")} AS suburb, {item("parts", "5")} AS state,
               {item("parts", "6")} AS postcode,
               {lookup_label_id("state", item("parts", "5"))} AS state_id
        FROM (SELECT *, 'home' AS address_type, street_address AS parts FROM {_PARTIES}
              UNION ALL SELECT *, IF(origin = 'DEBTOR', 'mail', 'home'), mailing_address
              FROM {_PARTIES}
              UNION ALL SELECT *, 'legal', legal_address FROM {_PARTIES} WHERE origin = 'DEBTOR')
        WHERE {item("parts", "1")} IS NOT NULL OR suburb IS NOT NULL""",
        "address",
        "suburb",
        "state",
        "postcode",
    )
)

PRIMARY_DETAILS = """
    SELECT c.row_id AS contact_id,
           first(d.row_id ORDER BY d.is_primary DESC NULLS LAST, d.row_id)
               FILTER (d.table_name = 'contact_detail' AND d.type_id = 4) AS email_detail_id,
           first(d.row_id ORDER BY d.is_primary DESC NULLS LAST, d.row_id)
               FILTER (d.table_name = 'contact_detail' AND d.type_id IN (2, 5, 6))
                   AS phone_detail_id,
           min(d.row_id) FILTER (d.table_name = 'address') AS address_id
    FROM target_rows c LEFT JOIN target_rows d ON d.contact_id = c.row_id AND d.status_id = 1
    WHERE c.table_name = 'contact' AND c.load_id IS NOT NULL GROUP BY c.row_id"""

AUDIT_SNAPSHOTS = f"""
    SELECT row_id, table_name || '_audit' AS audit_table, {NOW} AS audit_time, load_id,
           IF(table_name = 'contact', row_id, contact_id) AS contact_id, type_id, detail, state,
           state_id
    FROM target_rows
    WHERE load_id IS NOT NULL
      AND (table_name = 'contact' OR table_name IN ('contact_detail', 'address')
          AND status_id = 1)"""

_ROLES = f"""(
    SELECT *, {clean("person.name")} AS name FROM (
        SELECT *, 'INS' AS tag, 21 AS contact_type_id, insured AS person FROM kept_row
        UNION ALL SELECT *, 'IPD', 17, insured_driver FROM kept_row
        UNION ALL SELECT *, 'TPD', 18, other_driver FROM kept_row
        UNION ALL SELECT *, 'TPO', 19, other_owner FROM kept_row)
    UNION ALL
    SELECT *, 'TPI', 20, NULL, coalesce({clean("insurer.name")}, {clean("insurer.code")})
    FROM kept_row)
    WHERE debt_code IS NOT NULL AND name IS NOT NULL"""

INSURANCE_PARTIES = statement(
    deduplicate_ignoring_case(
        f"""
        SELECT debt_code, short_debt_code || '*' || tag AS party_code, contact_type_id,
               IF(tag IN ('INS', 'TPO'), {clean("person.first_name")}, NULL) AS first_name,
               name AS last_name
        FROM {_ROLES}""",
        "first_name",
        "last_name",
    )
)

INSURANCE_DETAILS = statement(
    deduplicate_ignoring_case(
        f"""
        SELECT debt_code, tag AS role, type_id, {clean("slot")} AS detail
        FROM (SELECT debt_code, tag,
                     unnest([6, 5, 4, CASE tag WHEN 'INS' THEN 2 WHEN 'TPD' THEN 5 END]) AS type_id,
                     unnest([IF(tag = 'TPI', insurer.phone, person.home_phone), person.work_phone,
                             IF(tag = 'TPI', insurer.email, person.email), person.mobile]) AS slot
              FROM {_ROLES} AND short_debt_code IS NOT NULL)
        WHERE type_id IS NOT NULL AND detail IS NOT NULL""",
        "detail",
    )
)

_CLAIMS = f"""(
    FROM kept_row WHERE debt_code IS NOT NULL AND short_debt_code IS NOT NULL
        AND {clean("insured.name")} IS NOT NULL AND {clean("incident.place")} IS NOT NULL)"""

INSURANCE_ADDRESSES = statement(
    deduplicate_ignoring_case(
        f"""
        SELECT debt_code, tag, 'mail' AS address_type,
               {clean("person.line1")} || {CRLF} || coalesce({clean("person.line2")}, '')
                   AS address,
               {clean("person.suburb")} AS suburb, {clean("person.state")} AS state,
               {clean("person.postcode")} AS postcode
        FROM {_ROLES} AND short_debt_code IS NOT NULL AND address IS NOT NULL
        UNION ALL
        SELECT debt_code, 'INC', 'home', {clean("incident.place")}, {clean("incident.suburb")},
               {clean("incident.state")}, {clean("incident.postcode")}
        FROM {_CLAIMS}""",
        "address",
        "suburb",
        "state",
        "postcode",
    )
)

INCIDENTS = statement(
    deduplicate_ignoring_case(
        f"""
        SELECT debt_code, {lookup_label_id("incident_type", "kind")} AS incident_type_id,
               incident.incident_date, {clean("incident.place")} AS place,
               left({clean("incident.description")}, 500) AS description,
               short_debt_code || '*INS' AS insured_party,
               {clean("incident.policy_no")} AS policy_no,
               {clean("incident.registration")} AS registration,
               {clean("incident.claim_no")} AS claim_no
        FROM (SELECT *, {INCIDENT_TYPE} AS kind FROM {_CLAIMS})""",
        "place",
        "description",
        "policy_no",
        "registration",
        "claim_no",
    )
)

POLICE_REPORTS = statement(f"""
    WITH debtor AS (
        FROM party_row WHERE origin = 'DEBTOR' AND debt_code IN (SELECT debt_code FROM {_CLAIMS}))
    SELECT debt_code, 0 AS position, police_report AS file_number, police_station
    FROM debtor WHERE police_report IS NOT NULL
    UNION ALL
    SELECT debt_code, position, {item("other_police_reports", unquoted=True)},
           {item("other_police_stations", unquoted=True)}
    FROM debtor, {explode_positions("other_police_reports")}""")

WITNESSES = statement(
    deduplicate_ignoring_case(
        f"""
        SELECT debt_code, party_code, left(witness_statement, 500) AS remark FROM party_row
        WHERE origin = 'RELATED' AND party_code IS NOT NULL
          AND debt_code IN (SELECT debt_code FROM {_CLAIMS})""",
        "remark",
    )
)

_PRINCIPALS = f"""
    SELECT debt_code, origin, NULL AS position, {remove_whitespace("invoice_number")} AS reference,
           description, invoice_date AS transaction_date, invoice_amount AS amount,
           coalesce(total_paid_amount, 0) AS paid, coalesce(outstanding, 0) AS balance
    FROM invoice_row WHERE origin = 'INVOICE' AND {IS_RETAINED}
    UNION ALL
    SELECT debt_code, origin, position, {remove_whitespace(item("number_list", unquoted=True))}, description,
           CAST({parse_timestamp(item("date_list", unquoted=True))} AS DATE),
           {parse_decimal(item("amount_list", unquoted=True))},
           {parse_decimal(item("paid_list", unquoted=True))},
           {parse_decimal(item("balance_list", unquoted=True))}
    FROM invoice_row, {explode_positions("amount_list")}
    WHERE origin = 'MEDICAL' AND date_list IS NOT NULL AND {IS_RETAINED}"""

PRINCIPALS = statement(_PRINCIPALS)

STATEMENT_INVOICES = statement(f"""
    SELECT debt_code, client_code, description, invoice_date AS issue_date, tran_key AS invoice_ref,
           CAST(NULL AS DECIMAL(18,2)) AS invoice_total, false AS reversed
    FROM invoice_row WHERE origin = 'STATEMENT' AND {IS_RETAINED}""")

_COSTS = f"""
    SELECT client_code, debt_code, cost_code, amount,
           (SELECT label_id FROM own_key o WHERE o.domain = 'cost_type' AND k = {key("t.label")})
               AS cost_type_id,
           (SELECT label_id FROM own_key o WHERE o.domain = 'master_cost'
               AND k = {key("IF(m.domain IS NULL, 'Default Master Cost', m.label)")})
                   AS master_cost_id,
           (SELECT min(date_of_debt) FROM legacy_accounts a WHERE a.debt_code = c.debt_code)
               AS cost_date
    FROM charge c
    ANTI JOIN stopped_client USING (client_code)
    ANTI JOIN (FROM cost_rule WHERE domain = 'not_cost') USING (cost_code)
    LEFT JOIN (FROM cost_rule WHERE domain = 'cost_type') t USING (cost_code)
    LEFT JOIN (FROM cost_rule WHERE domain = 'master_cost') m USING (cost_code)
    WHERE {IS_RETAINED}"""

COSTS = statement(_COSTS)

BANK_TRANSACTIONS = statement(
    deduplicate_ignoring_case(
        f"""
        SELECT client_code, transaction_no, coalesce(payment_amount, 0) AS amount, description,
               effective_date AS transaction_date, date_time_entered AS created_at,
               {resolved("payment_method", "payment_method")} AS method_id
        FROM payment_row WHERE {IS_RETAINED}""",
        "transaction_no",
        "description",
    )
)

_PAYMENTS = deduplicate_ignoring_case(
    f"""
    SELECT debt_code, zid, transaction_no, payment_amount AS amount, comm_amt AS commission,
           date_time_entered AS payment_date,
           IF(upper(payment_code) = 'PAYD', 2, 1) AS payment_to_id,
           rev_code IS NOT NULL AS reversed, {_USER} AS user_id,
           {remove_whitespace("invoice_ref")} AS invoice_ref
    FROM payment_row WHERE transaction_no IS NOT NULL AND {IS_RETAINED}""",
    "transaction_no",
    "invoice_ref",
)

PAYMENTS = statement(_PAYMENTS)

ALLOCATIONS = statement(f"""
    WITH paid AS (
        SELECT DISTINCT debt_code, zid, upper(transaction_no),
               left(upper({remove_whitespace("invoice_ref")}), 30) AS invoice,
               allocated_principal, allocated_cost, allocated_overpayment
        FROM payment_row WHERE transaction_no IS NOT NULL AND {IS_RETAINED})
    SELECT debt_code, zid, 1 AS type_id, allocated_principal AS amount, invoice AS allocated_to
    FROM paid SEMI JOIN (SELECT debt_code, left(upper(reference), 30) AS invoice
    FROM ({_PRINCIPALS}))
        USING (debt_code, invoice)
    WHERE allocated_principal <> 0
    UNION ALL
    SELECT debt_code, zid, 2, allocated_cost, smallest
    FROM paid JOIN (SELECT debt_code, min(cost_code) AS smallest
                    FROM charge JOIN cost_rule USING (cost_code) WHERE domain = 'cost_type'
                    GROUP BY 1)
        USING (debt_code)
    WHERE allocated_cost <> 0
    UNION ALL
    SELECT debt_code, zid, 4, allocated_overpayment, NULL FROM paid
    WHERE allocated_overpayment <> 0""")

_ARRANGEMENTS = (
    f"(FROM arrangement_row WHERE origin IN ('DEAL', 'PLAN') AND {IS_RETAINED})"
)

ARRANGEMENTS = statement(f"""
    SELECT debt_code, origin, arrangement_date, amount, total_paid,
           CASE WHEN amount - total_paid <= 0 THEN 2
                WHEN IF(origin = 'DEAL', due_date, last_instal_date) >= '2025-07-16' THEN 4
                ELSE 1 END AS status_id,
           IF(origin = 'DEAL', {lookup_label_id("arrangement_type", "'Deal'")},
              {resolved("arrangement_type", "coalesce(arrangement_type, 'Payment Plan')")})
                  AS type_id,
           IF(origin = 'DEAL', 1, {resolved("payment_method", "payment_method")}) AS method_id,
           IF(origin = 'DEAL', NULL, {resolved("frequency", "frequency")}) AS frequency_id
    FROM {_ARRANGEMENTS}""")

INSTALMENTS = statement(f"""
    SELECT *, amount AS total_due_to_date FROM (
        SELECT debt_code, origin, arrangement_date, position,
               {parse_decimal(item("instalment_amounts", unquoted=True))} AS amount,
               CAST({parse_timestamp(item("instalment_dates", unquoted=True))} AS DATE) AS due_date
        FROM {_ARRANGEMENTS}, {explode_positions("instalment_amounts")}
        WHERE instalment_dates IS NOT NULL)""")

REMINDERS = statement(f"""
    SELECT debt_code, origin, arrangement_date, 1 AS method_id, sms_mobile AS destination
    FROM {_ARRANGEMENTS} WHERE upper(sms_reminder) = 'Y'
    UNION ALL
    SELECT debt_code, origin, arrangement_date, 2, email_address
    FROM {_ARRANGEMENTS} WHERE upper(email_reminder) = 'Y'""")

TEXT_MESSAGES = statement(f"""
    SELECT debt_code, zid, party_code, event_time AS queued_at, date_to_send, mobile_phone,
           message_text, replace(source_tag, ',', '') AS sender,
           IF(error_message IS NULL, 2, 5) AS status_id, {_USER} AS user_id
    FROM sms_row WHERE {IS_RETAINED}""")

EMAIL_MESSAGES = statement(f"""
    SELECT debt_code, zid, doc_hist_code, party_code, event_time AS queued_at,
           'Document' AS subject,
           document_code AS body, email_addr AS to_address, fail_date IS NULL AS active,
           {_USER} AS user_id
    FROM email_row WHERE doc_hist_code IS NOT NULL AND {IS_RETAINED}""")

_LETTERS = f"""(
    SELECT d.*, v.label_id AS version_id, v.ref_id AS document_group_id
    FROM (SELECT *, {lookup_label_id("template", "document_code")} AS template_id FROM document_row) d
    JOIN (FROM label WHERE domain = 'template_version' AND active
          QUALIFY row_number() OVER (PARTITION BY parent_id ORDER BY label_id DESC) = 1) v
        ON v.parent_id = template_id
    WHERE upper(doc_link_via) IS DISTINCT FROM 'H')"""

LETTERS = statement(f"""
    SELECT debt_code, zid, IF({_IS_PARTY}, party_code, NULL) AS recipient, template_id, version_id,
           document_group_id, event_time AS queued_at, date_printed AS printed_at,
           date_de_queued IS NULL AS active, IF(date_de_queued IS NULL, 3, 0) AS print_status_id,
           skip_reason, {_USER} AS user_id
    FROM {_LETTERS} e WHERE {IS_RETAINED}""")

CONTACT_EVENTS = statement(f"""
    SELECT debt_code, origin, zid, event_time, IF({_IS_PARTY}, party_code, NULL) AS party_code,
           upper(contact_type) AS contact_type, phone, outcome,
           (upper(contact_type) IN ('I', 'O', 'V')) IS TRUE AS is_call
    FROM contact_row e WHERE {IS_RETAINED}
    UNION ALL BY NAME
    SELECT debt_code, origin, zid, event_time, false AS is_call, check_type, completed,
           left_message,
           wrong_number
    FROM identity_row WHERE {IS_RETAINED}""")

_EVENT_COLUMNS = "debt_code, party_code, zid, event_time"
_CORRESPONDENCE = f"""
    SELECT DISTINCT debt_code, party_code, channel, zid, event_time, asked IS TRUE AS solicited,
           IF(delivered, 2, 1) AS status_id
    FROM (SELECT {_EVENT_COLUMNS}, 'SMS' AS channel, upper(solicited) = 'Y' AS asked,
                 error_message IS NULL AS delivered
          FROM sms_row
          UNION ALL
          SELECT {_EVENT_COLUMNS}, 'Email',
                 doc_hist_code IN (SELECT zid FROM document_row WHERE upper(solicited) = 'Y'),
                 fail_date IS NULL
          FROM email_row WHERE doc_hist_code IN (SELECT zid FROM document_row)
          UNION ALL
          SELECT {_EVENT_COLUMNS}, 'Letter', upper(solicited) = 'Y', date_de_queued IS NULL FROM {_LETTERS}
          UNION ALL
          SELECT {_EVENT_COLUMNS}, IF(upper(contact_type) = 'V', 'IVR', 'Phone'), upper(solicited) = 'Y',
                 false
          FROM contact_row WHERE upper(contact_type) IN ('I', 'O', 'V')) e
    WHERE zid IS NOT NULL AND {_IS_PARTY} AND {IS_RETAINED}"""

CORRESPONDENCE = statement(_CORRESPONDENCE)

CORRESPONDENCE_COUNTERS = statement(f"""
    SELECT debt_code, party_code, count(channel) AS total_count,
           count(*) FILTER (channel = 'SMS') AS sms_count,
           count(*) FILTER (channel = 'Email') AS email_count,
           count(*) FILTER (channel = 'Letter') AS letter_count,
           count(*) FILTER (channel = 'Phone') AS phone_count,
           count(*) FILTER (channel = 'IVR') AS ivr_count,
           count(*) FILTER (status_id = 2) AS delivered_count,
           count(*) FILTER (NOT solicited) AS unsolicited_count,
           count(*) FILTER (NOT solicited AND event_time > '2025-07-08 12:00:00'
               AND event_time <= {NOW})
               AS unsolicited_7_days,
           count(*) FILTER (NOT solicited AND event_time > '2025-06-15 12:00:00'
               AND event_time <= {NOW})
               AS unsolicited_30_days,
           min(event_time) AS first_contact, max(event_time) AS last_contact
    FROM (SELECT DISTINCT debt_code, party_code FROM party_row
          WHERE party_code IS NOT NULL AND {IS_RETAINED})
    LEFT JOIN ({_CORRESPONDENCE}) USING (debt_code, party_code) GROUP BY 1, 2""")

LOGICAL_NOTES = statement("FROM logical_note")

NOTE_HISTORIES = statement(f"""
    SELECT debt_code,
           string_agg(concat('--- ', strftime(note_date, '%d/%m/%Y %H:%M'), ' | ', operator, ' ---',
                             {CRLF}, note_text),
                      {CRLF} || {CRLF} ORDER BY note_date DESC NULLS LAST, note_no) AS entry,
           max(note_date) AS last_note_date, count(*) AS note_count,
           CAST(sum(source_rows) AS BIGINT) AS source_rows
    FROM logical_note GROUP BY 1""")

NOTE_ENTRIES = statement(f"""
    SELECT debt_code, 45 AS entry_type_id, 1 AS user_id,
           coalesce(max(note_date), {NOW}) AS entry_date,
           CAST(sum(source_rows) AS BIGINT) AS source_rows, count(*) AS source_records,
           true AS intact
    FROM note_record WHERE {IS_RETAINED} GROUP BY debt_code""")

LINE_ENTRIES = statement(f"""
    SELECT line_no, debt_code, text AS entry, date_entered AS entry_date, {_USER} AS user_id
    FROM note_row WHERE {IS_RETAINED}""")

TREATMENT_ENTRIES = statement(rf"""
    SELECT debt_code,
           (SELECT min(label_id) FROM label l WHERE domain = 'entry_type'
               AND regexp_replace(upper(l.label), '[ \t-]', '', 'g') = 'TREATMENTSERVICEENTRYTYPE')
               AS entry_type_id,
           string_agg(block, {CRLF} || {CRLF} ORDER BY event_time DESC, block) AS entry,
           max(event_time) AS entry_date, count(*) AS treatment_count
    FROM (SELECT *, concat('--- ', strftime(event_time, '%d/%m/%Y %H:%M'), ' ---', {CRLF}, step,
    ' - ',
                           treatment_type, ' - ', result_code, ' - ', result, ' - ', code, ' - ',
                           description) AS block
          FROM treatment_row WHERE event_time IS NOT NULL AND {IS_RETAINED})
    GROUP BY debt_code""")

COMPLAINTS = statement(f"""
    SELECT debt_code, zid, event_time AS received_at, details,
           coalesce({resolved("complainant", "source")}, {lookup_label_id("complainant", "'Unknown'")})
               AS complainant_id,
           coalesce({lookup_label_id("complaint_method", "received_via")},
                    {lookup_label_id("complaint_method", "'Other'")}) AS method_id,
           {resolved("complaint_root", "issue_1")} AS root_id,
           {lookup_label_id("complaint_priority", "priority")} AS priority_id,
           regexp_matches(upper(status), 'CLS|CLOSED') IS TRUE AS resolved,
           IF(resolved, status_date, NULL) AS resolved_at,
           CASE WHEN resolved THEN 'Completed' WHEN status ILIKE '%hold%'
               THEN 'Pending' END AS outcome,
           upper(callback) <> 'NO CALL BACK REQUIRED' AS callback,
           IF(upper(impact) IN ('YES', 'NO'), upper(impact) = 'YES', NULL) AS impact
    FROM complaint_row WHERE source IS NOT NULL AND {IS_RETAINED}""")

COMPLAINT_ISSUES = statement(f"""
    SELECT DISTINCT debt_code, zid, position, root_id,
           {lookup_label_id("complaint_sub_issue", "sub_issue", "l.parent_id = root_id")} AS sub_issue_id
    FROM (SELECT *, {resolved("complaint_root", "issue")} AS root_id
          FROM (SELECT debt_code, zid, unnest([1, 2, 3]) AS position,
                       unnest([issue_1, issue_2, issue_3]) AS issue,
                       unnest([sub_issue_1, sub_issue_2, sub_issue_3]) AS sub_issue
                FROM complaint_row WHERE source IS NOT NULL AND zid IS NOT NULL AND {IS_RETAINED}))
    WHERE root_id IS NOT NULL""")
