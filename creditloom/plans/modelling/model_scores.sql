-- The stored models' score for each borrower (null update_id) and each reading of a borrower.
-- uses: scaled_signals, reached_leaves
WITH sums AS (
    SELECT borrower_id, update_id, sum(leaf_value) AS log_odds FROM reached_leaves GROUP BY ALL
)
SELECT s.borrower_id, s.update_id, observed_at, borrower_type, log_odds,
       1 / (1 + exp(-log_odds)) AS risk_probability,
       CASE WHEN risk_probability < 0.2e0 THEN 'Low Risk'
            WHEN risk_probability < 0.6e0 THEN 'Medium Risk'
            ELSE 'High Risk' END AS risk_category
FROM scaled_signals s
LEFT JOIN sums
  ON sums.borrower_id = s.borrower_id AND sums.update_id IS NOT DISTINCT FROM s.update_id
WHERE s.borrower_id IS NOT NULL
