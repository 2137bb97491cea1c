-- uses: reached_leaves
WITH staged AS (
    SELECT borrower_type, boosting_round, is_default,
           1 / (1 + exp(-sum(sum(leaf_value)) OVER (
               PARTITION BY borrower_id ORDER BY boosting_round
           ))) AS p
    FROM reached_leaves JOIN borrower_signals USING (borrower_id, borrower_type)
    WHERE update_id IS NULL AND is_default IS NOT NULL
    GROUP BY borrower_id, borrower_type, boosting_round, is_default
),
losses AS (
    SELECT borrower_type, boosting_round, count(p) AS borrowers,
           avg(-ln(if(is_default = 1, p, 1 - p))) AS log_loss
    FROM (SELECT DISTINCT borrower_type, boosting_round FROM model_trees)
    LEFT JOIN staged USING (borrower_type, boosting_round)
    GROUP BY borrower_type, boosting_round
)
SELECT *,
       log_loss IS NOT NULL
           AND row_number() OVER (PARTITION BY borrower_type ORDER BY log_loss, boosting_round) = 1
           AS is_best
FROM losses
