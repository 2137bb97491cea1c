-- uses: loan_book
WITH eligible AS (
    SELECT borrower_id, borrower_type, risk_category, is_default, months_to_default,
           min(application_date) AS first_loan
    FROM loan_book
    WHERE loan_status = 'Approved' AND application_date IS NOT NULL
    GROUP BY ALL
),
members AS (
    SELECT 'Benchmark' AS cohort, * FROM eligible WHERE borrower_type = 'Traditional'
    UNION ALL (
        SELECT 'Pilot', * FROM eligible
        WHERE borrower_type = 'Thin File' AND risk_category = 'Medium Risk'
        ORDER BY first_loan, borrower_id
        LIMIT 1000
    )
)
SELECT cohort,
       count(borrower_id) AS borrowers,
       count(is_default) AS known_outcomes,
       count(*) FILTER (is_default = 1) AS defaults,
       count(*) FILTER (is_default = 1 AND months_to_default <= 3) AS early_defaults,
       100 * defaults / nullif(known_outcomes, 0) AS default_rate_pct,
       default_rate_pct < 35 AS below_limit
FROM (VALUES ('Pilot'), ('Benchmark')) AS cohorts (cohort) LEFT JOIN members USING (cohort)
GROUP BY cohort
