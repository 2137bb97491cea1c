WITH scored AS (
    SELECT borrower_id,
           0.1e0 * utility_on_time_pct
               - 0.5e0 * coalesce(rent_avg_days_late, median(rent_avg_days_late) OVER ())
               - 2e0 * mobile_disconnects
               + ln(CASE WHEN avg_bank_balance > -1 THEN 1 + avg_bank_balance END)
               - 3e0 * overdraft_events
               + 0.05e0 * job_tenure_months
               - 0.1e0 * income_fluctuation_pct
               + if(borrower_type = 'Traditional', 0.05e0 * (coalesce(credit_score, 0) - 600), 0)
               AS points
    FROM borrower_signals
)
SELECT *,
       CASE WHEN points IS NOT NULL
            THEN least(greatest(1 / (1 + exp(0.1e0 * points)), 0.01e0), 0.95e0)
       END AS risk_probability,
       CASE WHEN risk_probability < 0.2e0 THEN 'Low Risk'
            WHEN risk_probability < 0.6e0 THEN 'Medium Risk'
            ELSE 'High Risk' END AS risk_category
FROM scored
