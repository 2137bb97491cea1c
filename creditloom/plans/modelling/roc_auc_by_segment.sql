-- The area from the rank sum of the defaults, with ties sharing their mean rank.
-- uses: judged_scores
WITH ranked AS (
    SELECT borrower_type, is_default,
           (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM judged_scores
    WINDOW by_score AS (PARTITION BY borrower_type ORDER BY risk_probability)
)
SELECT borrower_type,
       count(*) FILTER (is_default = 1) AS positives,
       count(*) FILTER (is_default = 0) AS negatives,
       (sum(mean_rank * is_default) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS roc_auc
FROM ranked
GROUP BY borrower_type
