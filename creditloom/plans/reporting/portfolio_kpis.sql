-- uses: selected_rows
WITH figures AS (
    SELECT selection_id,
           count(DISTINCT borrower_id) AS total_borrowers,
           count(*) FILTER (borrower_type = 'Thin File') AS thin_file_count,
           count(*) FILTER (borrower_type = 'Traditional') AS traditional_count,
           100 * count(*) FILTER (loan_status = 'Approved') / nullif(count(application_id), 0)
               AS approval_rate,
           100 * sum(is_default) / nullif(count(*) FILTER (loan_status = 'Approved'), 0)
               AS default_rate,
           avg(risk_probability) AS avg_risk_score,
           avg(approved_loan_amount) AS avg_approved_amount
    FROM selected_rows
    GROUP BY selection_id
)
SELECT * REPLACE (coalesce(total_borrowers, 0) AS total_borrowers)
FROM (SELECT selection_id FROM saved_selections) LEFT JOIN figures USING (selection_id)
