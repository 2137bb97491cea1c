-- uses: judged_scores
WITH points AS (
    SELECT borrower_type,
           dense_rank() OVER downwards AS point_no,
           risk_probability AS threshold,
           (sum(is_default) OVER downwards)::BIGINT AS true_positives,
           (sum(1 - is_default) OVER downwards)::BIGINT AS false_positives
    FROM judged_scores
    WINDOW downwards AS (PARTITION BY borrower_type ORDER BY risk_probability DESC)
    UNION
    SELECT borrower_type, 0, NULL, 0, 0 FROM judged_scores
)
SELECT *,
       true_positives / nullif(max(true_positives) OVER segment, 0) AS true_positive_rate,
       false_positives / nullif(max(false_positives) OVER segment, 0) AS false_positive_rate
FROM points
WINDOW segment AS (PARTITION BY borrower_type)
