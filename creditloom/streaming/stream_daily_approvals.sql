-- uses: unique_applications, profiles
SELECT application_date, borrower_type,
       count(*) AS applications,
       count(*) FILTER (loan_status = 'Approved') AS approved_applications,
       coalesce(sum(approved_loan_amount) FILTER (loan_status = 'Approved'), 0) AS approved_total,
       100 * approved_applications / applications AS approval_rate_pct
FROM unique_applications JOIN profiles USING (borrower_id)
WHERE application_date IS NOT NULL
GROUP BY application_date, borrower_type
