-- A row without an id is added so that every column is listed even without borrowers.
WITH validity AS (
    SELECT borrower_id,
           age BETWEEN 18 AND 69 AS age,
           location IN ('Urban', 'Suburban', 'Rural') AS location,
           employment_type IN ('Salaried', 'Self-Employed', 'Gig Worker', 'Unemployed')
               AS employment_type,
           s.borrower_type IN ('Thin File', 'Traditional') AS borrower_type,
           if(credit_score IS NULL, NULL, has_bureau AND credit_score BETWEEN 300 AND 850)
               AS credit_score,
           if(traditional_payment_history_pct IS NULL, NULL,
              has_bureau AND traditional_payment_history_pct BETWEEN 0 AND 100)
               AS traditional_payment_history_pct,
           if(credit_inquiries IS NULL, NULL, has_bureau AND credit_inquiries >= 0)
               AS credit_inquiries,
           utility_on_time_pct BETWEEN 0 AND 100 AS utility_on_time_pct,
           rent_avg_days_late BETWEEN 0 AND 60 AS rent_avg_days_late,
           mobile_disconnects >= 0 AS mobile_disconnects,
           avg_bank_balance >= 0 AS avg_bank_balance,
           overdraft_events >= 0 AS overdraft_events,
           job_tenure_months >= 0 AS job_tenure_months,
           monthly_income >= 0 AS monthly_income,
           income_fluctuation_pct BETWEEN 0 AND 50 AS income_fluctuation_pct,
           existing_debt >= 0 AS existing_debt,
           is_default IN (0, 1) AS is_default
    FROM (
        SELECT *, borrower_type IS DISTINCT FROM 'Thin File' AS has_bureau FROM borrower_signals
    ) AS s
    UNION ALL BY NAME SELECT NULL AS borrower_id
)
SELECT column_name,
       count(borrower_id) AS row_count,
       count(borrower_id) - count(is_valid) AS null_count,
       count(*) FILTER (NOT is_valid) AS invalid_count
FROM validity UNPIVOT INCLUDE NULLS (is_valid FOR column_name IN (COLUMNS(* EXCLUDE borrower_id)))
GROUP BY column_name
