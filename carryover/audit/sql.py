"""Expected results of the audit jobs, expressed as DuckDB SQL queries."""

from carryover.sql_terms import (
    IS_RETAINED,
    average,
    clean,
    item,
    explode_positions,
    resolved,
    statement,
    total,
    parse_decimal,
)

_STATUS_ID = resolved("account_status", "ma_status")

RETENTION_FLAGS = statement("""
    SELECT debt_code, client_code, closed_at, still_open, closed_recently, recent_last_pay,
           recent_payment, kept
    FROM flagged_row""")

PORTFOLIO_BY_STATUS = statement(f"""
    SELECT client_code, coalesce(found, 1) AS status_id, count(*) AS accounts,
           count(*) - count(found) AS defaulted, {total("debit_amts")} AS total_debt,
           {total("paid_amts")} AS total_paid, total_debt - total_paid AS balance
    FROM (SELECT *, {_STATUS_ID} AS found FROM kept_row) GROUP BY 1, 2""")

RETENTION_BY_CLIENT = statement(f"""
    SELECT client_code, count(*) AS staged_rows, count(*) FILTER (still_open) AS still_open,
           count(*) FILTER (closed_recently) AS closed_recently,
           count(*) FILTER (recent_last_pay) AS recent_last_pay,
           count(*) FILTER (recent_payment) AS recent_payment,
           count(*) FILTER (kept) AS kept, count(*) FILTER (NOT kept) AS excluded,
           count(*) FILTER (kept AND found IS NULL) AS kept_unmapped,
           count(*) FILTER (NOT kept AND found IS NULL) AS excluded_unmapped
    FROM (SELECT *, {_STATUS_ID} AS found FROM flagged_row) GROUP BY 1""")

EXCLUSIONS_BY_STATUS = statement(f"""
    SELECT client_code, coalesce(upper(found), upper(ma_status), '(null)') AS status,
           count(*) AS excluded, count(*) - count(last_pay_date) AS never_paid,
           min(closed_at) AS oldest_closed, max(closed_at) AS newest_closed
    FROM (SELECT *, {resolved("account_status", "ma_status", "label")} AS found
          FROM flagged_row WHERE NOT kept)
    GROUP BY 1, 2""")

EXCLUSION_IMPACT = statement(f"""
    SELECT client_code, child, count(*) AS staged_rows,
           count(*) FILTER (fate = 'migrated') AS migrated_rows,
           count(*) FILTER (fate = 'excluded') AS excluded_rows,
           count(*) FILTER (fate = 'orphan') AS orphan_rows
    FROM (SELECT *, CASE WHEN {IS_RETAINED} THEN 'migrated'
                         WHEN debt_code IN (SELECT debt_code FROM legacy_accounts) THEN 'excluded'
                         ELSE 'orphan' END AS fate
          FROM (SELECT client_code, debt_code, 'notes' AS child FROM note_row
                UNION ALL SELECT client_code, debt_code, 'treatments' FROM treatment_row
                UNION ALL SELECT client_code, debt_code, 'payments' FROM payment_row))
    GROUP BY 1, 2""")

POPULATION_BY_CLIENT = statement("""
    WITH actual_account AS (FROM target_rows WHERE table_name = 'account')
    SELECT client_code, load_id, count(*) AS staged_rows, count(*) FILTER (kept) AS expected,
           (SELECT count(*) FROM actual_account a WHERE a.load_id = s.load_id) AS actual,
           count(*) FILTER (kept AND NOT present) AS passed_but_missing,
           count(*) FILTER (present AND NOT kept) AS excluded_but_present,
           bool_and(kept = present) AS reconciled
    FROM (SELECT client_code, load_id, kept,
                 EXISTS (FROM actual_account a
                         WHERE a.load_id = l.load_id AND a.debt_code = f.debt_code) AS present
          FROM flagged_row f LEFT JOIN latest_load l USING (client_code)) s
    GROUP BY 1, 2""")

DEBT_MONEY_DIFFERENCES = statement(
    f"""
    WITH stated AS (
        SELECT debt_code, max(debit_amts) AS debt, max(paid_amts) AS paid, true AS found
        FROM legacy_accounts GROUP BY 1),
    billed AS (
        SELECT debt_code, sum(amount) AS billed FROM (
            SELECT debt_code, invoice_amount AS amount FROM invoice_row WHERE origin = 'INVOICE'
            UNION ALL
            SELECT debt_code, {parse_decimal(item("amount_list", unquoted=True))}
            FROM invoice_row, {explode_positions("amount_list")} WHERE origin = 'MEDICAL')
        GROUP BY 1),
    banked AS (
        SELECT debt_code, sum(payment_amount) AS banked FROM payment_row WHERE rev_code IS NULL
        GROUP BY 1)
    SELECT debt_code, found IS TRUE AS has_account, coalesce(debt, 0) AS stated_debt,
           coalesce(billed, 0) AS invoiced, coalesce(paid, 0) AS stated_paid,
           coalesce(banked, 0) AS received
    FROM stated FULL JOIN billed USING (debt_code) FULL JOIN banked USING (debt_code)
    WHERE debt_code IS NOT NULL AND (stated_debt <> invoiced OR stated_paid <> received)"""
)

LOAD_METRICS = statement(f"""
    WITH wanted AS (
        SELECT label_id, ref_id,
               unnest(['account', 'principal', 'cost', 'payment', 'bank_transaction', 'arrangement',
                       'allocation', 'account_contact', 'correspondence',
                       'time_on_account']) AS name
        FROM lookup_labels WHERE domain = 'load')
    SELECT label_id AS load_id, name AS table_name, count(row_id) AS row_count,
           {total("amount")} AS total, {average("amount")} AS average,
           coalesce(min(amount), 0) AS minimum, coalesce(max(amount), 0) AS maximum
    FROM wanted LEFT JOIN target_rows t ON t.table_name = name AND CASE
        WHEN name = 'time_on_account' THEN t.session_id = ref_id
        WHEN name IN ('allocation', 'account_contact', 'correspondence')
            THEN t.create_session_id = ref_id
        ELSE t.load_id = label_id END
    GROUP BY 1, 2""")

LOAD_CENSUS = """
    SELECT label_id AS load_id, table_name, count(*) AS row_count,
           count(*) FILTER (t.load_id IS DISTINCT FROM label_id) AS session_only_rows
    FROM lookup_labels JOIN target_rows t
        ON t.load_id = label_id OR create_session_id = ref_id OR session_id = ref_id
    WHERE domain = 'load' GROUP BY 1, 2"""

CLIENT_LOADS = statement("""
    SELECT e.label_id AS entity_id, upper(e.label) AS client_code, load_id,
           count(row_id) AS accounts
    FROM label e LEFT JOIN target_rows t ON t.table_name = 'account' AND t.entity_id = e.label_id
    WHERE e.domain = 'entity' AND e.parent_id IS NOT NULL GROUP BY 1, 2, 3""")

_REFERENCES = """(
    SELECT DISTINCT t.row_id, k.scope, k.code, k.label, k.kind = 'restrict' AS restricts,
           CASE k.code WHEN 'account_id' THEN account_id WHEN 'contact_id' THEN contact_id
                WHEN 'parent_id' THEN parent_id END AS named
    FROM rule k JOIN target_rows t ON k.domain = 'foreign_key' AND t.table_name = k.scope) r"""

ORPHANS = statement(
    f"""
    SELECT DISTINCT row_id, code AS column_name, r.label AS parent_table, scope AS table_name,
           named AS missing_id
    FROM {_REFERENCES}
    WHERE named IS NOT NULL
      AND NOT EXISTS (FROM target_rows p WHERE p.row_id = named AND p.table_name = r.label)"""
)

DELETE_BLOCKERS = statement(
    f"""
    SELECT r.label AS parent_table, scope AS child_table, code AS child_column,
           count(*) AS blocking_rows
    FROM {_REFERENCES} JOIN target_rows p ON p.row_id = named AND p.table_name = r.label
    WHERE restricts AND scope <> r.label AND p.load_id = (FROM last_load) GROUP BY ALL"""
)

DEPENDENT_TABLES = statement("""
    WITH RECURSIVE edge AS (
        SELECT DISTINCT label AS parent, scope AS child FROM rule
        WHERE domain = 'foreign_key' AND kind = 'restrict' AND scope <> label),
    route AS (
        SELECT child, 1 AS depth, parent AS via FROM edge WHERE parent IN ('account', 'contact')
        UNION ALL
        SELECT e.child, depth + 1, via || ' -> ' || e.parent
        FROM route r JOIN edge e ON e.parent = r.child WHERE depth < 6)
    SELECT child AS dependent_table, min(depth) AS shortest_depth,
           first(via ORDER BY depth, via) AS reached_via,
           (SELECT count(*) FROM target_rows WHERE table_name = child) AS table_rows
    FROM route GROUP BY child""")

FILE_ROUTES = statement(r"""
    WITH named AS (
        SELECT file_name, octet_length(content) AS size_bytes,
               string_split(file_name[:-5], '_') AS pieces, list_position(pieces, 'RC') AS marker,
               pieces[marker + 1:] AS rest,
               list_position([regexp_full_match(p, '\d{4}') FOR p IN rest], true) AS stop
        FROM extract_files WHERE contains(file_name, 'RC_') AND ends_with(file_name, '.csv')),
    routed AS (
        SELECT *, IF(marker > 0, upper(array_to_string(rest[:coalesce(stop - 1, -1)], '_')), NULL)
                   AS keyword
        FROM named)
    SELECT file_name, IF(marker > 0, pieces[1], NULL) AS source_db,
           IF(marker > 0, pieces[2], NULL) AS client_code, keyword,
           coalesce(try_cast(regexp_extract(file_name, '_(\d{4})\.csv$', 1) AS INT), 0)
               AS sequence_no,
           EXISTS (FROM mapping_rules WHERE domain = 'column' AND scope = keyword) AS known,
           size_bytes
    FROM routed""")

_LIST_LENGTHS = " UNION ALL ".join(
    f"""SELECT client_code, '{sibling}' AS list_name,
               coalesce(len(string_split({sibling}, '|')), 0)
                   - coalesce(len(string_split({lead}, '|')), 0) AS excess
        FROM {table}_row WHERE coalesce({lead}, {sibling}) IS NOT NULL"""
    for table, lead, siblings in [
        ("account", "status_history", "status_times"),
        ("party", "phone_numbers", "phone_types phone_rep_flags phone_preferred_flags"),
        ("party", "other_police_reports", "other_police_stations"),
        ("invoice", "amount_list", "number_list date_list paid_list balance_list"),
        ("arrangement", "instalment_amounts", "instalment_dates"),
    ]
    for sibling in siblings.split()
)

LIST_ALIGNMENT = statement(f"""
    SELECT client_code, list_name, count(*) AS row_count,
           count(*) FILTER (excess < 0) AS short_rows, count(*) FILTER (excess > 0) AS long_rows,
           CAST(-sum(least(excess, 0)) AS BIGINT) AS missing_items,
           CAST(sum(greatest(excess, 0)) AS BIGINT) AS surplus_items
    FROM ({_LIST_LENGTHS}) GROUP BY 1, 2""")

_CHILD_ROWS = " UNION ALL ".join(
    f"""SELECT 'legacy_{table}' AS table_name, upper({clean("client_code")}) AS client, debt_code
        FROM legacy_{table}"""
    for table in (
        "parties",
        "notes",
        "payments",
        "invoices",
        "arrangements",
        "costs",
        "activity",
    )
)

MISFILED_ROWS = statement(f"""
    SELECT client AS client_code, table_name, count(*) AS staged_rows,
           count(*) FILTER (NOT list_contains(owners, client)) AS misfiled_rows,
           count(*) FILTER (owners IS NULL) AS orphan_rows
    FROM ({_CHILD_ROWS})
    LEFT JOIN (SELECT debt_code, list(DISTINCT client_code) AS owners FROM account_row GROUP BY 1)
        USING (debt_code)
    GROUP BY 1, 2""")
