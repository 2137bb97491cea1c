-- uses: model_scores
SELECT borrower_id, update_id, borrower_type, risk_probability, risk_category
FROM model_scores
QUALIFY row_number() OVER (
    PARTITION BY borrower_id ORDER BY observed_at DESC NULLS LAST, update_id DESC
) = 1
