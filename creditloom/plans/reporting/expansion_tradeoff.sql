-- uses: loan_book
WITH loans AS (
    SELECT is_default,
           if(loan_status = 'Approved', approved_loan_amount, requested_loan_amount) AS amount,
           unnest(if(loan_status = 'Approved', ['Current', 'Expanded'], ['Expanded'])) AS scenario
    FROM loan_book
    WHERE has_outcome AND risk_category IS NOT NULL AND (
        loan_status = 'Approved'
        OR loan_status = 'Declined'
           AND borrower_type = 'Thin File' AND risk_category = 'Medium Risk'
    )
),
books AS (
    SELECT scenario,
           count(loans.scenario) AS loans,
           coalesce(sum(amount), 0) AS volume,
           100 * count(*) FILTER (is_default = 1) / nullif(count(loans.scenario), 0)
               AS default_rate_pct
    FROM (VALUES ('Current'), ('Expanded')) AS scenarios (scenario) LEFT JOIN loans USING (scenario)
    GROUP BY scenario
)
SELECT *,
       100 * (volume / nullif(first(volume) OVER today, 0) - 1) AS volume_change_pct,
       default_rate_pct - first(default_rate_pct) OVER today AS default_rate_change_points
FROM books
WINDOW today AS (ORDER BY scenario)
