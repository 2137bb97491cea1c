-- uses: confusion_matrix_by_segment
WITH counts AS (
    SELECT borrower_type, class,
           sum(borrowers) FILTER (actual = class AND predicted = class) AS correct,
           sum(borrowers) FILTER (predicted = class) AS predictions,
           (sum(borrowers) FILTER (actual = class))::BIGINT AS support
    FROM confusion_matrix_by_segment, (VALUES (0), (1)) AS classes (class)
    GROUP BY borrower_type, class
),
measures AS (
    SELECT *,
           coalesce(correct / nullif(predictions, 0), 0) AS p,
           coalesce(correct / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM counts
)
SELECT borrower_type, class::VARCHAR AS label, p AS "precision", r AS recall, f AS f1_score, support
FROM measures
UNION ALL
SELECT borrower_type, 'accuracy', NULL, NULL, sum(correct) / sum(support), sum(support)::BIGINT
FROM measures GROUP BY borrower_type
UNION ALL
SELECT borrower_type, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
FROM measures GROUP BY borrower_type
UNION ALL
SELECT borrower_type, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support),
       weighted_avg(f, support), sum(support)::BIGINT
FROM measures GROUP BY borrower_type
