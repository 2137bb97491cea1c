-- uses: judged_scores
WITH ranked AS (
    SELECT *,
           10 * (row_number() OVER (
               PARTITION BY borrower_type ORDER BY risk_probability DESC, borrower_id
           ) - 1) // count(*) OVER (PARTITION BY borrower_type) + 1 AS tenth
    FROM judged_scores
),
deciles AS (
    SELECT borrower_type,
           tenth::INTEGER AS decile,
           count(*) AS borrowers,
           count(*) FILTER (is_default = 1) AS defaults,
           min(risk_probability) AS min_probability,
           max(risk_probability) AS max_probability,
           avg(risk_probability) AS mean_probability,
           defaults / borrowers AS default_share
    FROM ranked
    GROUP BY borrower_type, tenth
)
SELECT *,
       sum(defaults) OVER (PARTITION BY borrower_type ORDER BY decile)
           / nullif(sum(defaults) OVER (PARTITION BY borrower_type), 0) AS captured_share
FROM deciles
