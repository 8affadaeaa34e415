"""DuckDB reference queries for the expected output of the code-mapping jobs."""

from carryover.sql_terms import (
    SPACE,
    clean,
    key,
    lookup_label_id,
    operator_user_name,
    resolved,
    statement,
    total,
    user,
)

CLIENT_ENTITIES = statement("""
    SELECT client_code, account_rows, client_group, entity_id, entity_id IS NOT NULL AS resolved
    FROM (SELECT client_code, count(*) AS account_rows FROM account_row GROUP BY 1)
    LEFT JOIN client_entity USING (client_code)""")

CODE_DECISIONS = statement(
    f"""
    WITH cell(domain, code) AS (
        SELECT 'account_status', ma_status FROM account_row
        UNION ALL SELECT 'closure_reason', reason_closed FROM account_row
        UNION ALL SELECT 'payment_method', payment_method FROM payment_row
        UNION ALL SELECT 'payment_method', payment_method FROM arrangement_row
        UNION ALL SELECT 'arrangement_type', arrangement_type FROM arrangement_row
        WHERE origin = 'PLAN'
        UNION ALL SELECT 'frequency', frequency FROM arrangement_row WHERE origin = 'PLAN'
        UNION ALL SELECT 'relationship', type_code FROM party_row WHERE origin = 'RELATED'
        UNION ALL SELECT 'complainant', source FROM complaint_row
        UNION ALL SELECT 'complaint_root', unnest([issue_1, issue_2, issue_3]) FROM complaint_row),
    counted AS (
        SELECT domain, code, count(*) AS cells,
               CASE WHEN code IS NULL THEN IF(domain = 'arrangement_type', 'Payment Plan', NULL)
                    WHEN domain = 'relationship' THEN 'Secondary Contact'
                    WHEN domain = 'complainant' THEN 'Unknown'
                    WHEN domain = 'closure_reason'
                        THEN 'Other Reason - Please see notes' END AS fallback
        FROM cell GROUP BY 1, 2)
    SELECT c.domain, coalesce(code, '') AS old_value,
           coalesce(r.label, fallback, code) AS new_value,
           CASE WHEN via IS NOT NULL THEN via WHEN fallback IS NOT NULL THEN 'fallback'
                WHEN code IS NULL THEN 'blank' ELSE 'unresolved' END AS outcome, cells
    FROM counted c LEFT JOIN resolution r ON r.domain = c.domain AND r.k = {key("code")}"""
)

NORMALIZED_LABELS = statement(rf"""
    WITH cell(raw_value) AS (
        SELECT unnest([ma_status, reason_closed]) FROM legacy_accounts
        UNION ALL SELECT payment_method FROM legacy_payments),
    stepped AS (
        SELECT raw_value, count(*) AS cells,
               upper(regexp_replace(raw_value, '\xE2\x{{20AC}}[\x{{201C}}\x{{201D}}]', '-', 'g'))
                   AS a,
               regexp_replace(a, '[\x{{2013}}\x{{2014}}\x{{FFFD}}]', '-', 'g') AS b,
               regexp_replace(b, '[\xC2\xA0]', ' ', 'g') AS c
        FROM cell WHERE raw_value IS NOT NULL GROUP BY 1)
    SELECT raw_value, {clean("raw_value")} AS clean_text,
           trim(regexp_replace(c, '{SPACE}+', ' ', 'g')) AS normalized,
           coalesce({key("raw_value")}, '') AS match_key, cells
    FROM stepped""")

INCIDENT_TYPE = """
    CASE WHEN cause_description ILIKE '%theft%' THEN 'Theft'
         WHEN cause_description ILIKE '%fire%' THEN 'Fire'
         WHEN cause_description ILIKE '%water%' THEN 'Flood'
         WHEN cause_description ILIKE '%damage%' THEN 'Damage'
         ELSE coalesce((SELECT arg_min(t.label, t.label_id) FROM label t
                        WHERE t.domain = 'incident_type'
                            AND upper(t.label) = upper(cause_description)),
                       'Property') END"""

INCIDENT_TYPES = statement(f"""
    SELECT *, {lookup_label_id("incident_type", "incident_type")} AS incident_type_id
    FROM (SELECT debt_code, cause_description, {INCIDENT_TYPE} AS incident_type
    FROM account_row)""")

_OPERATOR_CELLS = """(
    SELECT 'legacy_accounts' AS source_table, upper(operator) AS operator_code FROM account_row
    UNION ALL SELECT 'legacy_payments', upper(operator) FROM payment_row
    UNION ALL SELECT 'legacy_activity', upper(operator) FROM activity_row
    UNION ALL SELECT 'legacy_notes', upper(operator) FROM note_row)
    WHERE operator_code IS NOT NULL"""

OPERATOR_USERS = statement(
    f"""
    SELECT source_table, operator_code, row_count, coalesce(found, 1) AS user_id,
           CASE WHEN found IS NULL THEN 'default'
                WHEN operator_code IN (SELECT upper(code) FROM rule WHERE domain = 'operator')
                THEN 'alias' ELSE 'name' END AS matched_by
    FROM (SELECT *, {user("operator_code", "NULL")} AS found
          FROM (SELECT *, count(*) AS row_count FROM {_OPERATOR_CELLS} GROUP BY ALL))"""
)

REPAIRED_STATES = statement(f"""
    WITH judged AS (
        SELECT *, {lookup_label_id("state", clean("state"))} AS exact_id,
               {resolved("state", "state")} AS resolved_id,
               {resolved("state", "state", "label")} AS resolved_text,
               (load_id = (FROM last_load) AND state_id IS NULL) IS TRUE AS lacking
        FROM target_rows WHERE table_name = 'address'),
    decided AS (
        SELECT *, CASE WHEN NOT lacking THEN 'untouched' WHEN exact_id IS NOT NULL THEN 'exact'
                       WHEN resolved_id IS NOT NULL THEN 'repaired' ELSE 'unresolved' END AS outcome
        FROM judged)
    SELECT row_id, IF(outcome = 'repaired', resolved_text, state) AS state,
           CASE outcome WHEN 'exact' THEN exact_id WHEN 'repaired' THEN resolved_id
                ELSE state_id END AS state_id, outcome
    FROM decided""")

BUSIEST_UNRESOLVED_CODES = statement(f"""
    WITH coded(domain, code) AS (
        SELECT 'account_status', upper(ma_status) FROM account_row
        UNION ALL SELECT 'payment_method', upper(payment_method) FROM payment_row
        UNION ALL SELECT 'payment_method', upper(payment_method) FROM arrangement_row),
    unresolved AS (
        SELECT domain, code, count(*) AS row_count FROM coded c
        WHERE code IS NOT NULL
          AND NOT EXISTS (FROM resolution r WHERE r.domain = c.domain AND r.k = {key("c.code")})
        GROUP BY ALL
        UNION ALL
        SELECT 'operator', operator_code, row_count
        FROM (SELECT *, {operator_user_name("operator_code")} AS sought
              FROM (SELECT operator_code, count(*) AS row_count FROM {_OPERATOR_CELLS} GROUP BY 1))
        WHERE NOT EXISTS (FROM own_key WHERE domain = 'user' AND k = {key("sought")}))
    SELECT domain, row_number() OVER (PARTITION BY domain ORDER BY row_count DESC, code) AS place,
           code, row_count
    FROM unresolved QUALIFY place <= 20""")

MAPPING_PROBLEMS = statement(f"""
    WITH counted AS (
        SELECT *, (SELECT count(*) FROM label l
                   WHERE l.domain = IF(r.domain = 'operator', 'user', r.domain)
                     AND {key("l.label")} = {key("r.label")}) AS candidates
        FROM rule r
        WHERE domain IN ('account_status', 'closure_reason', 'payment_method', 'arrangement_type',
                         'frequency', 'relationship', 'complainant', 'complaint_root', 'state',
                         'cost_type', 'master_cost', 'operator'))
    SELECT rule_id, problem, domain, code, label, candidates,
           domain = 'operator' AND problem IN ('missing_target', 'too_long') AS fatal
    FROM (SELECT *, 'missing_target' AS problem FROM counted WHERE candidates = 0
          UNION ALL SELECT *, 'ambiguous_target' FROM counted WHERE candidates > 1
          UNION ALL SELECT *, 'too_long' FROM counted WHERE length(label) > width)""")

CHARGE_DECISIONS = statement(f"""
    SELECT client_code, cost_code, count(*) AS charged_rows, {total("amount")} AS charged_total,
           CASE WHEN cost_code IN (SELECT cost_code FROM cost_rule WHERE domain = 'not_cost')
                THEN 'excluded'
                WHEN cost_code IN (SELECT cost_code FROM cost_rule WHERE domain = 'cost_type')
                THEN 'mapped' ELSE 'unmapped' END AS decision,
           client_code IN (FROM stopped_client) AS client_stopped
    FROM charge GROUP BY 1, 2""")

COST_CODE_REVIEW = statement(f"""
    WITH charge_column AS (
        SELECT upper(substr(column_name, 5)) AS cost_code FROM (DESCRIBE legacy_costs)
        WHERE starts_with(column_name, 'chg_')),
    facts AS (
        SELECT cost_code, cost_code IN (FROM charge_column) AS has_column,
               c.domain IS NOT NULL AS catalogued,
               coalesce(t.domain, n.domain) IS NOT NULL AS decided,
               c.label AS catalog_label, t.label AS decided_label
        FROM (FROM charge_column UNION SELECT cost_code FROM cost_rule
              WHERE domain IN ('cost_catalog', 'cost_type', 'not_cost'))
        LEFT JOIN (FROM cost_rule WHERE domain = 'cost_catalog') c USING (cost_code)
        LEFT JOIN (FROM cost_rule WHERE domain = 'cost_type') t USING (cost_code)
        LEFT JOIN (FROM cost_rule WHERE domain = 'not_cost') n USING (cost_code))
    SELECT cost_code, catalogued AND NOT decided AS undecided,
           has_column AND NOT catalogued AND NOT decided AS uncatalogued,
           catalogued AND NOT has_column AS no_column,
           catalog_label IS NOT NULL AND decided_label IS NOT NULL
               AND {key("catalog_label")} IS DISTINCT FROM {key("decided_label")} AS overridden,
           count(amount) AS charged_rows, {total("amount")} AS charged_total,
           IF(NOT decided, catalog_label, NULL) AS proposed_label
    FROM facts LEFT JOIN charge USING (cost_code) GROUP BY ALL""")

LANDED_COSTS = statement(f"""
    WITH code AS (
        SELECT cost_code, bool_or(domain = 'not_cost') AS excluded,
               any_value(label) FILTER (domain = 'cost_type') AS cost_type,
               IF(bool_or(domain = 'master_cost'), any_value(label) FILTER (domain = 'master_cost'),
                  'Default Master Cost') AS master_cost
        FROM cost_rule GROUP BY 1),
    judged AS (
        SELECT *, debt_code IS NOT NULL AND NOT excluded
               AND {key("cost_type")} IN (SELECT k FROM own_key WHERE domain = 'cost_type')
               AND {key("master_cost")} IN (SELECT k FROM own_key WHERE domain = 'master_cost')
               AS lands
        FROM charge LEFT JOIN code USING (cost_code)),
    counted AS (
        SELECT client_code, cost_code, count(*) AS charged_rows, {total("amount")} AS charged_total,
               count(*) FILTER (lands) AS landed_rows,
               {total("IF(lands, amount, 0)")} AS landed_total,
               CASE WHEN bool_or(excluded) THEN 'excluded' WHEN landed_rows = 0 THEN 'lost'
                    WHEN landed_rows < charged_rows THEN 'partial' ELSE 'landed' END AS verdict
        FROM judged GROUP BY 1, 2)
    SELECT *, bool_or(verdict = 'lost') OVER (PARTITION BY client_code) AS client_stopped
    FROM counted""")
