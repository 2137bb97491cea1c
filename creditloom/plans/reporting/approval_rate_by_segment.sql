-- The rate is rounded in integer arithmetic, so that halves always go up.
-- uses: unique_applications, profiles
SELECT borrower_type,
       count(*) AS total_applications,
       count(*) FILTER (loan_status = 'Approved') AS approved_applications,
       ((20000 * approved_applications + count(*)) // (2 * count(*))) / 100 AS approval_rate_pct
FROM unique_applications JOIN profiles USING (borrower_id)
GROUP BY borrower_type
