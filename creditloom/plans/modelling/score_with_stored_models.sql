-- uses: model_scores
SELECT borrower_id, borrower_type, log_odds, risk_probability,
       (risk_probability > 0.5)::INTEGER AS predicted_default, risk_category
FROM model_scores
WHERE update_id IS NULL
