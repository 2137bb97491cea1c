-- The population (null update_id) and each new reading, with the unscaled derived features.
SELECT *,
       avg_bank_balance / nullif(monthly_income + 1, 0) AS savings_ratio,
       existing_debt / nullif(monthly_income + 1, 0) AS debt_to_income_ratio,
       100 - income_fluctuation_pct AS income_stability_score,
       CASE WHEN employment_type = 'Gig Worker' THEN 1 ELSE 0 END AS is_gig_worker
FROM (
    SELECT * FROM borrower_signals
    UNION ALL BY NAME
    SELECT DISTINCT * EXCLUDE (received_at) FROM signal_updates
)
