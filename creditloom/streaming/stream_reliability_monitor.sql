-- uses: scaled_signals, build_borrower_features
WITH histories AS (
    SELECT borrower_id, count(*) AS updates, max(observed_at) AS latest_observed_at,
           list(payment_reliability_score ORDER BY observed_at DESC, update_id DESC) AS scores
    FROM scaled_signals
    WHERE update_id IS NOT NULL AND borrower_id IS NOT NULL
    GROUP BY borrower_id
)
SELECT borrower_id, updates, latest_observed_at, scores[1] AS latest_score,
       scores[2] AS previous_score, list_min(scores) AS lowest_score,
       payment_reliability_score AS baseline_score
FROM histories LEFT JOIN build_borrower_features USING (borrower_id)
