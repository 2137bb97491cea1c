WITH stored (table_name, primary_key, borrower_id) AS (
    SELECT 'borrower_signals', borrower_id, borrower_id FROM borrower_signals
    UNION ALL SELECT 'risk_scores', borrower_id, borrower_id FROM risk_scores
    UNION ALL SELECT 'loan_outcomes', borrower_id, borrower_id FROM loan_outcomes
    UNION ALL SELECT 'loan_requests', borrower_id, borrower_id FROM loan_requests
    UNION ALL SELECT 'loan_applications', application_id, borrower_id FROM loan_applications
),
checked AS (
    SELECT *,
           row_number() OVER (PARTITION BY table_name, primary_key) AS copy_no,
           borrower_id IN (SELECT borrower_id FROM borrower_signals) AS is_known
    FROM stored
)
SELECT table_name,
       count(copy_no) AS row_count,
       count(copy_no) FILTER (primary_key IS NULL) AS null_keys,
       count(primary_key) FILTER (copy_no = 2) AS duplicate_keys,
       count(primary_key) FILTER (copy_no > 1) AS surplus_rows,
       count(copy_no) FILTER (borrower_id IS NULL) AS null_borrowers,
       count(borrower_id) FILTER (NOT is_known) AS orphan_rows,
       (SELECT count(*) FROM borrower_signals) - count(DISTINCT borrower_id) FILTER (is_known)
           AS uncovered_borrowers
FROM (
    VALUES ('borrower_signals'), ('risk_scores'), ('loan_outcomes'), ('loan_requests'),
           ('loan_applications')
) AS lending_tables (table_name)
LEFT JOIN checked USING (table_name)
GROUP BY table_name
