-- uses: unique_applications, unique_outcomes
SELECT CASE WHEN approved_loan_amount < 5000 THEN 'Under 5k'
            WHEN approved_loan_amount < 15000 THEN '5k - 15k'
            WHEN approved_loan_amount < 30000 THEN '15k - 30k'
            ELSE '30k+' END AS loan_bucket,
       count(*) AS total_loans,
       count(*) FILTER (is_default = 1) AS defaulted_loans,
       ((20000 * defaulted_loans + total_loans) // (2 * total_loans)) / 100 AS default_rate_pct
FROM unique_applications JOIN unique_outcomes USING (borrower_id)
WHERE loan_status = 'Approved'
GROUP BY loan_bucket
ORDER BY default_rate_pct, loan_bucket
