"""DuckDB reference queries for each streaming job's output once all input is processed."""

from carryover.sql_terms import average, clean, statement, total

NOTE_HISTORY_SIZES = statement("""
    SELECT debt_code, source_rows, record_count, note_count, last_note_date
    FROM (SELECT debt_code, CAST(sum(source_rows) AS BIGINT) AS source_rows,
    count(*) AS record_count
          FROM note_record GROUP BY 1)
    JOIN (SELECT debt_code, count(*) AS note_count, max(note_date) AS last_note_date
          FROM logical_note GROUP BY 1) USING (debt_code)""")

PAYMENT_TOTALS = statement(f"""
    SELECT client_code, count(*) AS row_count, {total("allocated_principal")} AS total_paid,
           {total("allocated_cost")} AS total_costs,
           {total("allocated_overpayment")} AS total_overpayments,
           {total("comm_amt")} AS total_commission, {average("payment_amount")} AS average_payment,
           coalesce(min(payment_amount), 0) AS smallest_payment,
           coalesce(max(payment_amount), 0) AS largest_payment
    FROM payment_row GROUP BY 1""")

NEW_CORRESPONDENCE = statement(f"""
    SELECT a.row_id AS account_id, channel, e.zid, min(event_time) AS event_time
    FROM (SELECT debt_code, zid, event_time, 'SMS' AS channel FROM sms_row
          UNION ALL
          SELECT debt_code, zid, event_time, IF(upper(contact_type) = 'V', 'IVR', 'Phone')
          FROM contact_row WHERE upper(contact_type) IN ('I', 'O', 'V')) e
    JOIN target_rows a ON a.table_name = 'account' AND a.debt_code = e.debt_code
    WHERE e.zid IS NOT NULL AND NOT EXISTS (
        FROM target_rows t WHERE t.table_name = 'correspondence' AND t.account_id = a.row_id
            AND t.zid = e.zid AND upper({clean("t.detail")}) = upper(channel))
    GROUP BY 1, 2, 3""")
