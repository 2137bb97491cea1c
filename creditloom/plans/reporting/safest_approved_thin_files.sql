-- uses: selected_rows
SELECT selection_id,
       row_number() OVER (
           PARTITION BY selection_id
           ORDER BY risk_probability NULLS FIRST, borrower_id, application_id
       )::INTEGER AS list_rank,
       borrower_id, application_id, employment_type, location, risk_probability, risk_category,
       approved_loan_amount
FROM selected_rows
WHERE borrower_type = 'Thin File' AND loan_status = 'Approved' AND risk_category IS NOT NULL
QUALIFY list_rank <= 50
ORDER BY selection_id, list_rank
