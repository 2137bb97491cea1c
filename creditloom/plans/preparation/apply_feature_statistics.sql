-- uses: scaled_signals
SELECT update_id, borrower_id, utility_on_time_pct, rent_avg_days_late, mobile_disconnects,
       avg_bank_balance, overdraft_events, job_tenure_months, savings_ratio, debt_to_income_ratio,
       income_stability_score, is_gig_worker, payment_reliability_score
FROM scaled_signals
WHERE update_id IS NOT NULL
