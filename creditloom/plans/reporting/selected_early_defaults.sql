-- uses: selected_rows
SELECT selection_id,
       row_number() OVER (
           PARTITION BY selection_id ORDER BY months_to_default, borrower_id, application_id
       )::INTEGER AS list_rank,
       borrower_id, application_id, borrower_type, risk_category, approved_loan_amount,
       months_to_default
FROM selected_rows
WHERE is_default = 1 AND months_to_default <= 6
  AND application_id IS NOT NULL AND risk_category IS NOT NULL
QUALIFY list_rank <= 50
ORDER BY selection_id, list_rank
