"""DuckDB SQL queries for the expected results of the end-to-end jobs."""

from carryover.sql_terms import (
    IS_RETAINED,
    clean,
    key,
    lookup_label_id,
    resolved,
    remove_whitespace,
    statement,
    total,
    user,
)

_KEPT_ROW_JOIN = "SEMI JOIN kept_row USING (client_code, debt_code)"
_PUBLISHED_ROW_QUERIES = {
    "accounts": "SELECT client_code FROM kept_row",
    "parties": f"""SELECT DISTINCT client_code, debt_code, party_code FROM party_row {_KEPT_ROW_JOIN}
        WHERE party_code IS NOT NULL""",
    "invoices": f"SELECT client_code FROM invoice_row {_KEPT_ROW_JOIN} WHERE origin = 'INVOICE'",
    "payments": f"""SELECT DISTINCT client_code, debt_code, zid, upper(transaction_no)
        FROM payment_row {_KEPT_ROW_JOIN} WHERE transaction_no IS NOT NULL""",
    "arrangements": f"SELECT client_code FROM arrangement_row {_KEPT_ROW_JOIN}",
    "note_entries": f"SELECT DISTINCT client_code, debt_code FROM note_row {_KEPT_ROW_JOIN}",
    "sms_messages": f"SELECT client_code FROM sms_row {_KEPT_ROW_JOIN}",
}
_COUNTS = ", ".join(
    f"""(SELECT count(*) FROM ({query}) r
         WHERE r.client_code = c.client_code AND status = 'success') AS {name}"""
    for name, query in _PUBLISHED_ROW_QUERIES.items()
)

MIGRATED_CLIENTS = statement(f"""
    SELECT client_code, status, {_COUNTS}
    FROM (SELECT DISTINCT client_code,
                 CASE WHEN client_code NOT IN (SELECT client_code FROM client_entity)
                      THEN 'unresolved_client'
                      WHEN client_code IN (FROM stopped_client) THEN 'unmapped_charges'
                      ELSE 'success' END AS status
          FROM account_row) c""")

RUN_REPORT = statement(f"""
    WITH posting(client_code, table_name, migrates, debt, paid, costs, overpaid, commission) AS (
        SELECT client_code, 'accounts', kept, debit_amts, paid_amts, 0, 0, 0 FROM flagged_row
        UNION ALL
        SELECT client_code, 'invoices', {IS_RETAINED}, invoice_amount, total_paid_amount, 0, 0, 0
        FROM invoice_row WHERE origin = 'INVOICE'
        UNION ALL
        SELECT client_code, 'payments', {IS_RETAINED}, 0, allocated_principal, allocated_cost,
               allocated_overpayment, comm_amt
        FROM payment_row),
    wanted AS (
        SELECT *, unnest(['accounts', 'invoices', 'payments']) AS table_name
        FROM (SELECT DISTINCT client_code, unnest(['staging', 'target']) AS stage
        FROM account_row)),
    line AS (
        SELECT w.*, count(p.table_name) AS row_count, {total("debt")} AS total_debt,
               {total("paid")} AS total_paid, {total("costs")} AS total_costs,
               {total("overpaid")} AS total_overpayments, {total("commission")} AS total_commission
        FROM wanted w LEFT JOIN posting p ON p.client_code = w.client_code
            AND p.table_name = w.table_name AND (stage = 'staging' OR migrates)
        GROUP BY ALL)
    FROM line
    UNION ALL BY NAME
    SELECT client_code, 'total' AS stage, 'all' AS table_name,
           CAST(sum(row_count) AS BIGINT) AS row_count
    FROM line GROUP BY 1""")

_ARCHIVED_TABLES = (
    "accounts",
    "parties",
    "notes",
    "payments",
    "invoices",
    "arrangements",
    "costs",
    "activity",
)

ARCHIVE_CATALOG = statement(" UNION ALL ".join(f"""
        SELECT client_code, 'legacy_{table}' AS table_name, load_id, created_at AS archived_at,
               (SELECT count(*) FROM legacy_{table} t
                WHERE upper({clean("t.client_code")}) = l.client_code) AS rows_archived
        FROM latest_load l""" for table in _ARCHIVED_TABLES))

MISSING_COMPLAINTS = statement("""
    SELECT a.row_id AS account_id, c.debt_code, c.zid, event_time AS received_at
    FROM complaint_row c JOIN target_rows a ON a.table_name = 'account'
        AND a.debt_code = c.debt_code
    WHERE c.zid IS NOT NULL AND source IS NOT NULL AND NOT EXISTS (
        FROM target_rows t WHERE t.table_name = 'complaint' AND t.account_id = a.row_id
            AND t.zid = c.zid)""")

LAST_CONTACTS = statement("""
    SELECT *, previous_contact IS DISTINCT FROM last_contact AS changed FROM (
        SELECT row_id AS account_id, debt_code, a.last_contact AS previous_contact,
               coalesce((SELECT max(event_time) FROM contact_row c
                         WHERE c.debt_code = a.debt_code AND a.status_id = 1), a.last_contact)
                   AS last_contact
        FROM target_rows a WHERE table_name = 'account')""")

MERGED_ACCOUNTS = statement("""
    SELECT row_id AS existing_id, debt_code, coalesce(owed, a.amount) AS amount,
           CASE WHEN row_id IS NULL THEN 'inserted'
                WHEN coalesce(owed, a.amount) IS DISTINCT FROM a.amount THEN 'updated'
                ELSE 'unchanged' END AS action
    FROM (FROM target_rows WHERE table_name = 'account') a
    FULL JOIN (SELECT debt_code, max(debit_amts) AS owed FROM kept_row WHERE debt_code IS NOT NULL
               GROUP BY 1) USING (debt_code)""")

ROLLED_BACK_ROWS = statement("""
    WITH RECURSIVE own AS (FROM target_rows WHERE load_id = (FROM last_load)),
    link AS (
        SELECT contact_id,
               (account_id IN (SELECT row_id FROM own WHERE table_name = 'account')) IS TRUE
                   AS of_load
        FROM target_rows WHERE table_name = 'account_contact' AND contact_id IS NOT NULL),
    root AS (
        SELECT row_id FROM own
        UNION
        SELECT row_id FROM target_rows
        WHERE table_name = 'contact' AND row_id IN (SELECT contact_id FROM link WHERE of_load)
          AND row_id NOT IN (SELECT contact_id FROM link WHERE NOT of_load)),
    edge AS (SELECT row_id, unnest([account_id, contact_id, parent_id]) AS named FROM target_rows),
    walk AS (
        SELECT row_id, [row_id] AS path FROM root
        UNION ALL
        SELECT e.row_id, list_append(path, e.row_id) FROM walk w JOIN edge e ON named = w.row_id
        WHERE NOT list_contains(path, e.row_id))
    SELECT row_id, table_name,
           CASE WHEN row_id IN (SELECT row_id FROM own) THEN 'load'
                WHEN min(len(path)) = 1 THEN 'unshared_contact' ELSE 'dependent' END AS reason,
           min(len(path)) - 1 AS depth
    FROM walk JOIN target_rows USING (row_id) GROUP BY 1, 2""")

ORPHANED_ROWS = """
    WITH RECURSIVE stranded AS (
        SELECT row_id, table_name FROM target_rows
        WHERE table_name = 'complaint' AND account_id IS NOT NULL
          AND account_id NOT IN (SELECT row_id FROM target_rows WHERE table_name = 'account')),
    walk AS (
        SELECT *, 0 AS depth, row_id AS complaint_id FROM stranded
        UNION ALL
        SELECT t.row_id, t.table_name, depth + 1, complaint_id
        FROM walk w JOIN target_rows t ON t.parent_id = w.row_id
        WHERE t.row_id NOT IN (SELECT row_id FROM stranded))
    SELECT * FROM walk"""

_IS_MIGRATING_CLIENT = "client_code IN (FROM migrating_client)"
_MIGRATED_ROW_FILTER = f"{_KEPT_ROW_JOIN} WHERE {_IS_MIGRATING_CLIENT}"
_IS_COST = (
    "cost_code NOT IN (SELECT cost_code FROM cost_rule WHERE domain = 'not_cost')"
)

TARGET_ACCOUNTS = statement(f"""
    WITH earlier AS (
        SELECT row_id AS account_id, entity_id, load_id, debt_code
        FROM target_rows WHERE table_name = 'account'),
    opened AS (
        SELECT client_code, entity_id, row_number() OVER (ORDER BY client_code) + greatest(
                   0, (SELECT max(load_id) FROM target_rows),
                   (SELECT max(label_id) FROM label WHERE domain = 'load')) AS load_id
        FROM client_entity WHERE {_IS_MIGRATING_CLIENT})
    SELECT *, false AS is_new, false AS already_present FROM earlier
    UNION ALL
    SELECT (SELECT coalesce(max(row_id), 0) FROM target_rows) + row_number() OVER (
               ORDER BY client_code, last_pay DESC NULLS LAST, debt_code NULLS LAST),
           entity_id, load_id, debt_code, true,
           (debt_code IN (SELECT debt_code FROM earlier)) IS TRUE
    FROM kept_row JOIN opened USING (client_code)""")

SIGN_OFF_AMOUNTS = statement(f"""
    WITH paid AS (
        SELECT DISTINCT client_code, debt_code, zid, upper(transaction_no),
               payment_amount, comm_amt,
               date_time_entered, {user("operator")}, (upper(payment_code) = 'PAYD') IS TRUE,
               rev_code IS NULL, upper({remove_whitespace("invoice_ref")})
        FROM payment_row {_MIGRATED_ROW_FILTER} AND transaction_no IS NOT NULL),
    sides AS (
        SELECT client_code, true AS is_staged, debit_amts, paid_amts FROM account_row
        UNION ALL BY NAME SELECT client_code, debit_amts, paid_amts FROM kept_row WHERE {_IS_MIGRATING_CLIENT}
        UNION ALL BY NAME SELECT client_code, true AS is_staged, invoice_amount, outstanding
            FROM invoice_row WHERE origin = 'INVOICE'
        UNION ALL BY NAME SELECT client_code, invoice_amount, outstanding
            FROM invoice_row {_MIGRATED_ROW_FILTER} AND origin = 'INVOICE'
        UNION ALL BY NAME SELECT client_code, true AS is_staged, payment_amount, comm_amt
            FROM payment_row
        UNION ALL BY NAME SELECT client_code, payment_amount, comm_amt FROM paid
        UNION ALL BY NAME SELECT client_code, true AS is_staged, amount AS costs
            FROM charge WHERE {_IS_COST}
        UNION ALL BY NAME SELECT client_code, amount AS costs FROM charge {_MIGRATED_ROW_FILTER} AND {_IS_COST})
    SELECT client_code, measure, NOT {_IS_MIGRATING_CLIENT} AS stopped,
           {total("IF(is_staged, money, 0)")} AS staged,
           {total("IF(is_staged, 0, money)")} AS migrated
    FROM sides UNPIVOT INCLUDE NULLS (money FOR measure IN (
        debit_amts, paid_amts, invoice_amount, outstanding, payment_amount, comm_amt, costs))
    WHERE client_code IN (SELECT client_code FROM account_row)
    GROUP BY client_code, measure""")

_LINKED_ROWS = {
    "cost.account_id": f"SELECT true FROM charge {_MIGRATED_ROW_FILTER} AND {_IS_COST}",
    "arrangement.account_id": f"SELECT true FROM arrangement_row {_MIGRATED_ROW_FILTER}",
    "reminder.arrangement_id": f"""SELECT true FROM (
        SELECT unnest([sms_reminder, email_reminder]) AS flag FROM arrangement_row {_MIGRATED_ROW_FILTER})
        WHERE upper(flag) = 'Y'""",
    "sms.account_id": f"SELECT true FROM sms_row {_MIGRATED_ROW_FILTER}",
    "complaint.account_id": f"SELECT true FROM complaint_row {_MIGRATED_ROW_FILTER} AND source IS NOT NULL",
    "attempt.account_id": f"SELECT true FROM contact_row {_MIGRATED_ROW_FILTER}",
    "attempt.contact_id": f"""SELECT known FROM contact_row
        LEFT JOIN (SELECT DISTINCT client_code, debt_code, party_code, true AS known FROM party_row)
        USING (client_code, debt_code, party_code) {_MIGRATED_ROW_FILTER}""",
}
MAIN_LINK_COUNTS = statement(
    " UNION ALL ".join(
        f"""SELECT '{foreign_key}' AS link, count(known) AS linked, count(*) - count(known) AS unlinked,
            0::BIGINT AS dangling FROM ({query}) AS children(known)"""
        for foreign_key, query in _LINKED_ROWS.items()
    )
)

_WITHDRAWN_ROWS = {
    "account": "SELECT client_code FROM kept_row",
    "cost": f"SELECT client_code FROM charge {_KEPT_ROW_JOIN} WHERE {_IS_COST}",
    "arrangement": _PUBLISHED_ROW_QUERIES["arrangements"],
    "invoice": f"SELECT client_code FROM invoice_row {_KEPT_ROW_JOIN} WHERE origin = 'STATEMENT'",
    "sms": _PUBLISHED_ROW_QUERIES["sms_messages"],
    "note_entry": _PUBLISHED_ROW_QUERIES["note_entries"],
}


def _rows_per_client_sql(tables: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"""SELECT c.client_code, '{table}' AS table_name, count(r.client_code) AS n
            FROM migrating_client c LEFT JOIN ({query}) r USING (client_code) GROUP BY 1"""
        for table, query in tables.items()
    )


ROWS_AFTER_WITHDRAWAL = statement(f"""
    SELECT client_code, table_name, IF(goes, n, 0) AS rows_removed, IF(goes, 0, n) AS rows_left
    FROM (SELECT *, client_code = first(client_code) OVER (
                        ORDER BY table_name != 'account', n DESC, client_code) AS goes
          FROM ({_rows_per_client_sql(_WITHDRAWN_ROWS)}))""")

_INSERTED_ROWS = {
    **{table: _WITHDRAWN_ROWS[table] for table in ("account", "sms", "invoice")},
    "email": f"SELECT client_code FROM email_row {_KEPT_ROW_JOIN} WHERE doc_hist_code IS NOT NULL",
    "letter": f"""SELECT client_code FROM document_row {_KEPT_ROW_JOIN}
        WHERE upper(doc_link_via) IS DISTINCT FROM 'H' AND {lookup_label_id("template", "document_code")}
            IN (SELECT parent_id FROM label WHERE domain = 'template_version' AND active)""",
    "call": f"""SELECT client_code FROM contact_row {_KEPT_ROW_JOIN}
        WHERE upper(contact_type) IN ('I', 'O', 'V')""",
    "identity_check": f"SELECT client_code FROM identity_row {_KEPT_ROW_JOIN}",
}
ROWS_IN_TARGET = statement(
    f"SELECT client_code, table_name, n AS row_count FROM ({_rows_per_client_sql(_INSERTED_ROWS)})"
)

METRICS_UNDER_RULES = statement(
    f"""
    SELECT client_code, coalesce(accounts, 0) AS accounts, coalesce(by_default, 0) default_status,
           coalesce(costs, 0) AS costs, CAST(coalesce(charged, 0) AS DECIMAL(28,2)) AS cost_total
    FROM migrating_client
    LEFT JOIN (
        SELECT client_code, count(*) AS accounts, count(*) FILTER (status_id = 1) AS by_default
        FROM (SELECT client_code, coalesce({resolved("account_status", "ma_status")}, 1) status_id
              FROM kept_row)
        GROUP BY 1) USING (client_code)
    LEFT JOIN (
        SELECT client_code, count(*) AS costs, sum(amount) AS charged
        FROM charge {_KEPT_ROW_JOIN} WHERE {_IS_COST} GROUP BY 1) USING (client_code)"""
)

_CODED_CELLS = {
    "account_status": "SELECT client_code, ma_status FROM account_row",
    "payment_method": """SELECT client_code, payment_method FROM payment_row
        UNION ALL SELECT client_code, payment_method FROM arrangement_row""",
    **{
        domain: f"SELECT client_code, {domain} FROM arrangement_row WHERE origin = 'PLAN'"
        for domain in ("arrangement_type", "frequency")
    },
    "complaint_root": "SELECT client_code, unnest([issue_1, issue_2, issue_3]) FROM complaint_row",
}
_UNRESOLVED_CELLS = " UNION ALL ".join(
    f"""SELECT client_code, '{domain}' FROM ({query}) AS cells(client_code, cell)
        WHERE cell IS NOT NULL AND {resolved(domain, "cell")} IS NULL"""
    for domain, query in _CODED_CELLS.items()
)
_BLOCKING_CHECKS = ["entity", "charges", "rules"]

PREFLIGHT_OUTCOMES = statement(
    f"""
    WITH client AS (SELECT DISTINCT client_code FROM account_row),
    finding(client_code, check_name) AS (
        SELECT client_code, 'entity' FROM client ANTI JOIN client_entity USING (client_code)
        UNION ALL
        SELECT client_code, 'charges' FROM charge WHERE cost_code NOT IN
            (SELECT cost_code FROM cost_rule WHERE domain IN ('cost_type', 'not_cost'))
        UNION ALL
        SELECT client_code, 'rules' FROM client, rule
        WHERE rule.domain IN ('cost_type', 'master_cost', 'operator') AND NOT EXISTS (
            FROM own_key o WHERE o.k = {key("rule.label")}
                AND o.domain = IF(rule.domain = 'operator', 'user', rule.domain))
        UNION ALL {_UNRESOLVED_CELLS}),
    line AS (
        SELECT client_code, check_name, count(f.check_name) AS findings,
               CASE WHEN findings = 0 THEN 'ok'
                    WHEN check_name IN {_BLOCKING_CHECKS} THEN 'stop' ELSE 'warn' END AS verdict
        FROM (SELECT *, unnest({[*_BLOCKING_CHECKS, *_CODED_CELLS]}) AS check_name FROM client)
        LEFT JOIN finding f USING (client_code, check_name) GROUP BY 1, 2)
    SELECT *, bool_and(verdict != 'stop') OVER (PARTITION BY client_code) AS ready FROM line"""
)
