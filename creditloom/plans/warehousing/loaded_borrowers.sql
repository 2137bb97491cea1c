-- The warehouse loaded from the scores on record, without the columns that the approval draw sets.
-- uses: build_borrower_features, unique_outcomes, application_terms
SELECT borrower_id, borrower_type, age, location, employment_type, is_gig_worker,
       utility_on_time_pct, rent_avg_days_late, mobile_disconnects, avg_bank_balance,
       overdraft_events, job_tenure_months,
       credit_score, traditional_payment_history_pct AS payment_history_pct, credit_inquiries,
       DATE '2024-01-31' AS assessment_date,
       risk_probability,
       CASE WHEN risk_probability < 0.2e0 THEN 'Low Risk'
            WHEN risk_probability < 0.6e0 THEN 'Medium Risk'
            ELSE 'High Risk' END AS risk_category,
       'v1.0' AS model_version,
       features.is_default,
       CASE WHEN features.is_default = 1 THEN months_to_default END AS months_to_default,
       if(features.is_default = 1, 'Charged Off', 'Current') AS final_payment_status,
       application_id, application_date, requested_loan_amount
FROM build_borrower_features AS features
JOIN application_terms USING (borrower_id)
LEFT JOIN risk_scores USING (borrower_id)
LEFT JOIN unique_outcomes USING (borrower_id)
