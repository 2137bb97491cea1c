-- uses: model_scores
SELECT update_id, borrower_id, observed_at, borrower_type, risk_probability, risk_category
FROM model_scores
WHERE update_id IS NOT NULL
