WITH offered (facet, option_value) AS (
    SELECT 'borrower_type', borrower_type FROM borrower_signals
    UNION SELECT 'employment_type', employment_type FROM borrower_signals
    UNION SELECT 'location', location FROM borrower_signals
    UNION SELECT 'loan_status', loan_status FROM loan_applications
)
SELECT facet,
       row_number() OVER (PARTITION BY facet ORDER BY option_value NULLS FIRST)::INTEGER
           AS option_no,
       option_value
FROM offered
UNION ALL SELECT 'risk_category', 1, 'Low Risk'
UNION ALL SELECT 'risk_category', 2, 'Medium Risk'
UNION ALL SELECT 'risk_category', 3, 'High Risk'
UNION ALL SELECT 'age_bounds', 1, min(age)::VARCHAR FROM borrower_signals
UNION ALL SELECT 'age_bounds', 2, max(age)::VARCHAR FROM borrower_signals
