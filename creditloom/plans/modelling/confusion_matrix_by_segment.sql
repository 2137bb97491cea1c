-- uses: judged_scores
SELECT borrower_type, actual, predicted,
       count(*) FILTER (is_default = actual AND (risk_probability > 0.5)::INTEGER = predicted)
           AS borrowers
FROM judged_scores, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells (actual, predicted)
GROUP BY borrower_type, actual, predicted
