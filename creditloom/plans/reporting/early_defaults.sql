-- uses: unique_applications, profiles, recorded_tiers, unique_outcomes
SELECT borrower_id, application_id, borrower_type, risk_category, approved_loan_amount,
       months_to_default
FROM unique_applications
JOIN profiles USING (borrower_id)
JOIN recorded_tiers USING (borrower_id)
JOIN unique_outcomes USING (borrower_id)
WHERE is_default = 1 AND months_to_default <= 6
ORDER BY months_to_default, borrower_id, application_id
LIMIT 10
