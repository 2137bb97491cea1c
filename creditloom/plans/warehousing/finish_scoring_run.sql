-- uses: loaded_borrowers, score_with_stored_models
SELECT borrower_id, scores.borrower_type, avg_bank_balance, credit_score, assessment_date,
       scores.risk_probability, scores.risk_category, model_version, months_to_default,
       final_payment_status, application_id, requested_loan_amount
FROM loaded_borrowers JOIN score_with_stored_models AS scores USING (borrower_id)
