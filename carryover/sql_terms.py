"""Shared expressions and CTEs for the DuckDB queries that independently specify each job's output.

Every package keeps these reference queries in its ``sql`` module, and the tests compare the jobs
against them. They favour the most direct formulation over speed and assume the default settings.
"""

from __future__ import annotations

import re

NOW = "TIMESTAMP '2025-07-15 12:00:00'"
CRLF = "chr(13) || chr(10)"
SPACE = r"[\t-\r\x{85}\p{Z}]"


def clean(expr: str) -> str:
    """Build SQL that normalizes non-breaking spaces, trims, and converts empty strings to null."""
    normalized = f"replace({expr}, chr(160), ' ')"
    return f"nullif(regexp_replace({normalized}, '^{SPACE}+|{SPACE}+$', '', 'g'), '')"


def key(expr: str) -> str:
    """Build SQL for the uppercase alphanumeric match key, or null if it is empty."""
    return f"nullif(regexp_replace(upper({expr}), '[^A-Z0-9]', '', 'g'), '')"


def parse_timestamp(expr: str) -> str:
    """Build SQL that parses cleaned text as a timestamp, or null if invalid."""
    date_formats = ("%Y-%m-%d", "%d/%m/%Y", "%d-%m-%Y")
    time_formats = ("", " %H:%M", " %H:%M:%S")
    date_patterns = (r"\d{4}-\d\d-\d\d", r"\d\d?/\d\d?/\d{4}", r"\d\d?-\d\d?-\d{4}")
    branches = " ".join(
        rf"WHEN regexp_full_match({expr}, '{pattern}([ T]\d\d:\d\d(:\d\d)?)?')"
        f" THEN try_strptime(replace({expr}, 'T', ' '), {[date_fmt + time_fmt for time_fmt in time_formats]})"
        for date_fmt, pattern in zip(date_formats, date_patterns)
    )
    return f"CASE WHEN contains({expr}, '0000') THEN NULL {branches} END"


def parse_decimal(expr: str, data_type: str = "DECIMAL(18,2)") -> str:
    """Build SQL that parses cleaned text as a decimal (money by default), or null if invalid."""
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS {data_type}) END"


def item(items: str, position: str = "position", unquoted: bool = False) -> str:
    """Build SQL for one cleaned item of a pipe-delimited list, optionally without apostrophes."""
    items = f"replace({items}, '''', '')" if unquoted else items
    return clean(f"string_split({items}, '|')[{position}]")


def explode_positions(items: str) -> str:
    """Build a lateral table with the ``position`` of each item in a pipe-delimited list."""
    return (
        f"unnest(range(1, len(string_split({items}, '|')) + 1)) AS positions(position)"
    )


def remove_whitespace(expr: str) -> str:
    """Build SQL that removes CR, LF and spaces, returning null for an empty result."""
    return rf"nullif(regexp_replace({expr}, '[\r\n ]', '', 'g'), '')"


def lookup_label_id(domain: str, value: str, predicate: str = "true") -> str:
    """Build SQL for the lowest label id in a domain whose label equals a value, ignoring case."""
    return (
        f"(SELECT min(l.label_id) FROM label l"
        f" WHERE l.domain = '{domain}' AND upper(l.label) = upper({value}) AND {predicate})"
    )


def resolved(domain: str, value: str, column: str = "label_id") -> str:
    """Build SQL for the id or text of the label that a value resolves to."""
    predicate = f"r.domain = '{domain}' AND r.k = {key(value)}"
    return f"(SELECT r.{column} FROM resolution r WHERE {predicate})"


def operator_user_name(operator: str) -> str:
    """Build SQL that maps an operator code to a user name, falling back to the code itself."""
    rules = (
        f"FROM rule o WHERE o.domain = 'operator' AND upper(o.code) = upper({operator})"
    )
    return f"IF(EXISTS({rules}), (SELECT first(o.label ORDER BY o.rule_id) {rules}), {operator})"


def user(operator: str, default: str = "1") -> str:
    """Build SQL that looks up an operator's user id, falling back to ``default``."""
    subquery = f"(SELECT u.id FROM operator_user u WHERE u.code = upper({operator}))"
    return f"coalesce({subquery}, {default})"


def total(amount: str) -> str:
    """Build SQL for the sum of monetary amounts, defaulting to 0."""
    return f"CAST(coalesce(sum({amount}), 0) AS DECIMAL(28,2))"


def average(amount: str) -> str:
    """Build SQL for the mean of monetary amounts, rounded half away from zero, defaulting to 0."""
    cents = f"CAST(sum({amount}) * 100 AS HUGEINT)"
    count = f"nullif(count({amount}), 0)"
    mean = f"sign({cents}) * ((2 * abs({cents}) + {count}) // (2 * {count}))"
    return f"CAST(CAST(coalesce({mean}, 0) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2))"


def deduplicate_ignoring_case(query: str, *texts: str) -> str:
    """Build SQL that deduplicates a query's rows, ignoring case in the ``texts`` columns."""
    other_columns = f"* EXCLUDE ({', '.join(texts)})"
    aggregates = ", ".join(f"min({column}) AS {column}" for column in texts)
    uppercased = ", ".join(f"upper({column})" for column in texts)
    return (
        f"SELECT * EXCLUDE (folded) FROM"
        f" (SELECT {other_columns}, {aggregates} FROM (SELECT *, [{uppercased}] AS folded FROM ({query}))"
        f" GROUP BY ALL)"
    )


def _select_cleaned(table: str, upper_columns: str = "", texts: str = "") -> str:
    replacements = [f"upper({clean(name)}) AS {name}" for name in upper_columns.split()]
    replacements += [f"{clean(name)} AS {name}" for name in texts.split()]
    return f"SELECT * REPLACE ({', '.join(replacements)}) FROM {table}"


def _select_events(origin: str, struct: str, texts: str = "", others: str = "") -> str:
    fields = [f"{clean(f'{struct}.{name}')} AS {name}" for name in texts.split()]
    fields += [f"{struct}.{name} AS {name}" for name in others.split()]
    return (
        "SELECT debt_code, client_code, origin, zid, event_time, party_code, operator, solicited,"
        f" doc_hist_code, {', '.join(fields)} FROM activity_row WHERE origin = '{origin}'"
    )


def _parse_integer(expr: str) -> str:
    number = parse_decimal(f"trim({expr})", "DECIMAL(38,19)")
    return (
        f"coalesce(try_cast(CASE WHEN {number} % 1 = 0 THEN {number} END AS BIGINT), 0)"
    )


# CTEs in dependency order: each may reference those defined before it.
_TERMS = {
    "label": _select_cleaned("lookup_labels", texts="label description"),
    "rule": _select_cleaned("mapping_rules", texts="code label"),
    "account_row": _select_cleaned(
        "legacy_accounts",
        "client_code client_group",
        """account_no closed ma_status reason_closed worktype operator result_code status_history
        status_times current_treatment cause_description""",
    ),
    "party_row": _select_cleaned(
        "legacy_parties",
        "client_code origin party_code",
        """first_name last_name abn acn type_code phone_numbers phone_types phone_rep_flags
        phone_preferred_flags emails street_address mailing_address legal_address rep_name
        rep_agency rep_start rep_end contact_rep_first mail_rep_first rep_home_phones rep_emails
        police_report police_station other_police_reports other_police_stations
        witness_statement""",
    ),
    "note_row": _select_cleaned("legacy_notes", "client_code", "zid operator text"),
    "payment_row": _select_cleaned(
        "legacy_payments",
        "client_code",
        "payment_code payment_method transaction_no rev_code operator description invoice_ref",
    ),
    "invoice_row": _select_cleaned(
        "legacy_invoices",
        "client_code origin",
        "description invoice_number number_list date_list amount_list paid_list balance_list",
    ),
    "arrangement_row": _select_cleaned(
        "legacy_arrangements",
        "client_code origin",
        """arrangement_type frequency payment_method instalment_dates instalment_amounts
        sms_reminder sms_mobile email_reminder email_address""",
    ),
    "activity_row": _select_cleaned(
        "legacy_activity", "client_code origin party_code", "operator solicited"
    ),
    "sms_row": _select_events(
        "SMS",
        "sms",
        "mobile_phone message_text error_message source_tag",
        "date_to_send",
    ),
    "email_row": _select_events(
        "EMAIL", "email", "document_code email_addr", "fail_date"
    ),
    "document_row": _select_events(
        "DOCUMENT",
        "document",
        "document_code doc_link_via skip_reason",
        "date_printed date_de_queued",
    ),
    "contact_row": _select_events("CONTACT", "contact", "contact_type phone outcome"),
    "identity_row": _select_events(
        "IDENTITY",
        "identity_check",
        others="check_type completed left_message wrong_number",
    ),
    "treatment_row": _select_events(
        "TREATMENT",
        "treatment",
        "treatment_type result_code result code description",
        "step",
    ),
    "complaint_row": _select_events(
        "COMPLAINT",
        "complaint",
        """source received_via issue_1 sub_issue_1 issue_2 sub_issue_2 issue_3 sub_issue_3 details
        status callback impact priority""",
        "status_date",
    ),
    "charge": f"""
        SELECT debt_code, upper({clean("client_code")}) AS client_code,
               upper(substr(name, 5)) AS cost_code, amount
        FROM (UNPIVOT legacy_costs ON COLUMNS('^chg_') INTO NAME name VALUE amount)
        WHERE amount <> 0""",
    "cost_rule": """
        SELECT domain, upper(code) AS cost_code, first(label ORDER BY rule_id) AS label
        FROM rule WHERE code IS NOT NULL GROUP BY ALL""",
    "stopped_client": """
        SELECT DISTINCT client_code FROM charge WHERE cost_code NOT IN
            (SELECT cost_code FROM cost_rule WHERE domain IN ('cost_type', 'not_cost'))""",
    "own_key": f"""
        SELECT domain, {key("label")} AS k, min(label_id) AS label_id,
               arg_min(label, label_id) AS label
        FROM label GROUP BY 1, 2 HAVING k IS NOT NULL""",
    "resolution": f"""
        SELECT *, 'label' AS via FROM own_key
        UNION ALL
        SELECT a.domain, a.k, o.label_id, o.label, 'alias'
        FROM (SELECT domain, {key("code")} AS k, first(label ORDER BY rule_id) AS named
              FROM rule GROUP BY 1, 2) a
        JOIN own_key o ON o.domain = a.domain AND o.k = {key("a.named")}
        WHERE NOT EXISTS (FROM own_key d WHERE d.domain = a.domain AND d.k = a.k)""",
    "operator_user": f"""
        SELECT code, (SELECT first(label_id ORDER BY active IS NOT TRUE, label_id) FROM label l
                      WHERE l.domain = 'user' AND upper(l.label) = upper(sought)) AS id
        FROM (SELECT c.code, {operator_user_name("c.code")} AS sought
              FROM (SELECT upper(code) AS code FROM rule WHERE domain = 'operator'
                    UNION SELECT upper(label) FROM label WHERE domain = 'user') c)""",
    "client_entity": """
        SELECT a.client_code, a.client_group, e.label_id AS entity_id, e.ref_id AS workflow_id
        FROM (SELECT DISTINCT client_code, client_group FROM account_row) a
        JOIN label e ON e.domain = 'entity' AND upper(e.label) = a.client_code
        JOIN label g ON g.domain = 'entity' AND g.label_id = e.parent_id
                    AND upper(g.label) = a.client_group
        QUALIFY row_number() OVER (
            PARTITION BY a.client_code ORDER BY a.client_group, e.label_id) = 1""",
    "migrating_client": "SELECT client_code FROM client_entity EXCEPT FROM stopped_client",
    "latest_load": """
        SELECT upper(label) AS client_code, max(label_id) AS load_id,
               first(created_at ORDER BY label_id DESC) AS created_at
        FROM label WHERE domain = 'load' AND label IS NOT NULL GROUP BY 1""",
    "last_load": "SELECT max(load_id) FROM target_rows WHERE table_name = 'account'",
    "flagged_row": f"""
        SELECT *, {parse_timestamp("closed")} AS closed_at, closed_at IS NULL AS still_open,
               (closed_at > '2024-06-15 12:00:00') IS TRUE AS closed_recently,
               (last_pay_date > '2025-01-15 12:00:00') IS TRUE AS recent_last_pay,
               paid IS NOT NULL AS recent_payment,
               still_open OR closed_recently OR recent_last_pay OR recent_payment AS kept
        FROM account_row
        LEFT JOIN (SELECT DISTINCT debt_code AS paid FROM legacy_payments
                   WHERE date_time_entered > '2025-01-15 12:00:00') ON paid = debt_code""",
    "kept_row": "FROM flagged_row WHERE kept",
    "retained_debt": "SELECT DISTINCT debt_code FROM kept_row WHERE debt_code IS NOT NULL",
    "note_record": f"""
        SELECT debt_code, record, count(*) AS source_rows,
               string_agg(coalesce(text, ''), ' ' ORDER BY sub, line_no) AS text,
               any_value(date_entered ORDER BY sub, line_no) AS note_date,
               first(coalesce(operator, '') ORDER BY sub, line_no) AS operator
        FROM (SELECT *, {_parse_integer("head")} AS record, {_parse_integer("tail")} AS sub
              FROM (SELECT *, split_part(zid, '*', 1) AS head, substr(zid, len(head) + 2) AS tail
                    FROM note_row WHERE debt_code IS NOT NULL))
        GROUP BY 1, 2""",
    "logical_note": f"""
        SELECT debt_code, note_no, min(record) AS first_record, max(record) AS last_record,
               note_date, operator, CAST(sum(source_rows) AS BIGINT) AS source_rows,
               string_agg(text, {CRLF} ORDER BY record) AS note_text
        FROM (SELECT *, count(starts) OVER (PARTITION BY debt_code ORDER BY record) AS note_no
              FROM (SELECT *, IF(note_date = lag(note_date) OVER w
                                 AND operator = lag(operator) OVER w, NULL, 1) AS starts
                    FROM note_record WINDOW w AS (PARTITION BY debt_code ORDER BY record)))
        GROUP BY ALL""",
}

IS_RETAINED = "debt_code IN (FROM retained_debt)"


def statement(query: str) -> str:
    """Prepend the CTEs that a query references, directly or transitively."""
    ctes: list[str] = []
    for name, sql in reversed(_TERMS.items()):
        if re.search(rf"(FROM|JOIN|,) {name}\b", " ".join([query, *ctes])):
            ctes.insert(0, f"{name} AS ({sql})")
    return f"WITH {', '.join(ctes)} SELECT * FROM ({query})" if ctes else query
