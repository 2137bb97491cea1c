WITH split AS (
    SELECT line_id, file_name, line_no,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){18}') AS has_shape,
           [
               nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] AS fields
    FROM signal_file_lines
    WHERE line_no <> 1 AND line_text <> ''
),
judged AS (
    SELECT *,
           CASE
               WHEN NOT has_shape THEN 'shape'
               WHEN len([
                   field FOR field IN list_select(fields, [2, 11, 13, 18])
                   IF field <> 'NaN' AND NOT (
                       regexp_full_match(field, '[+-]?[0-9]+')
                       AND try_cast(field AS INTEGER) IS NOT NULL
                   )
               ]) + len([
                   field FOR field IN list_select(fields, [6, 7, 8, 9, 10, 12, 14, 15, 16, 17])
                   IF field <> 'NaN' AND NOT (
                       regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       AND coalesce(isfinite(try_cast(field AS DOUBLE)), false)
                   )
               ]) > 0 THEN 'number'
               WHEN fields[1] IS NULL THEN 'key'
           END AS reject_reason,
           CASE WHEN reject_reason IS NULL THEN fields END AS kept
    FROM split
)
SELECT line_id, file_name, line_no, reject_reason,
       kept[1] AS borrower_id,
       nullif(kept[2], 'NaN')::INTEGER AS age,
       kept[3] AS location,
       kept[4] AS employment_type,
       kept[5] AS borrower_type,
       nullif(kept[6], 'NaN')::DOUBLE AS credit_score,
       nullif(kept[7], 'NaN')::DOUBLE AS traditional_payment_history_pct,
       nullif(kept[8], 'NaN')::DOUBLE AS credit_inquiries,
       nullif(kept[9], 'NaN')::DOUBLE AS utility_on_time_pct,
       nullif(kept[10], 'NaN')::DOUBLE AS rent_avg_days_late,
       nullif(kept[11], 'NaN')::INTEGER AS mobile_disconnects,
       nullif(kept[12], 'NaN')::DOUBLE AS avg_bank_balance,
       nullif(kept[13], 'NaN')::INTEGER AS overdraft_events,
       nullif(kept[14], 'NaN')::DOUBLE AS job_tenure_months,
       nullif(kept[15], 'NaN')::DOUBLE AS monthly_income,
       nullif(kept[16], 'NaN')::DOUBLE AS income_fluctuation_pct,
       nullif(kept[17], 'NaN')::DOUBLE AS existing_debt,
       nullif(kept[18], 'NaN')::INTEGER AS is_default
FROM judged
