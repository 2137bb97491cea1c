-- uses: unique_applications, profiles, recorded_tiers, unique_outcomes
SELECT risk_category,
       count(*) AS total_loans,
       count(*) FILTER (is_default = 1) AS defaulted_loans,
       ((20000 * defaulted_loans + total_loans) // (2 * total_loans)) / 100 AS default_rate_pct
FROM unique_applications
JOIN profiles USING (borrower_id)
JOIN recorded_tiers USING (borrower_id)
JOIN unique_outcomes USING (borrower_id)
WHERE loan_status = 'Approved'
GROUP BY risk_category
ORDER BY default_rate_pct, risk_category
