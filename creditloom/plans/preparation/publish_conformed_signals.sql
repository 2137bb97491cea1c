WITH marked AS (
    SELECT *, borrower_type IS DISTINCT FROM 'Thin File' AS has_bureau FROM borrower_signals
)
SELECT * EXCLUDE (has_bureau) REPLACE (
    nullif(location, '') AS location,
    nullif(employment_type, '') AS employment_type,
    nullif(borrower_type, '') AS borrower_type,
    CASE WHEN has_bureau AND credit_score IS NOT NULL
         THEN least(greatest(credit_score, 300), 850) END AS credit_score,
    CASE WHEN has_bureau
         THEN traditional_payment_history_pct END AS traditional_payment_history_pct,
    CASE WHEN has_bureau THEN credit_inquiries END AS credit_inquiries,
    CASE WHEN utility_on_time_pct IS NOT NULL
         THEN least(greatest(utility_on_time_pct, 0), 100) END AS utility_on_time_pct,
    CASE WHEN rent_avg_days_late IS NOT NULL
         THEN least(greatest(rent_avg_days_late, 0), 60) END AS rent_avg_days_late,
    round_even(avg_bank_balance * 100, 0) / 100 AS avg_bank_balance,
    round_even(job_tenure_months, 0) AS job_tenure_months,
    round_even(monthly_income * 100, 0) / 100 AS monthly_income,
    round_even(income_fluctuation_pct * 100, 0) / 100 AS income_fluctuation_pct,
    round_even(existing_debt * 100, 0) / 100 AS existing_debt
)
FROM marked
