-- One row per borrower or reading and per feature of their segment's model.
-- uses: scaled_signals
SELECT borrower_id, update_id, borrower_type, feature, feature_value
FROM scaled_signals UNPIVOT INCLUDE NULLS (feature_value FOR feature IN (
    age, utility_on_time_pct, rent_avg_days_late, mobile_disconnects, avg_bank_balance,
    overdraft_events, job_tenure_months, savings_ratio, debt_to_income_ratio,
    income_stability_score, is_gig_worker, payment_reliability_score,
    credit_score, traditional_payment_history_pct, credit_inquiries
))
WHERE borrower_type = 'Traditional'
   OR borrower_type = 'Thin File'
      AND feature NOT IN ('credit_score', 'traditional_payment_history_pct', 'credit_inquiries')
