-- uses: recorded_tiers, merge_risk_scores
WITH moves AS (
    SELECT coalesce(recorded_tiers.risk_category, 'Unscored') AS from_category,
           merge_risk_scores.risk_category AS to_category,
           count(*) AS borrowers
    FROM merge_risk_scores LEFT JOIN recorded_tiers USING (borrower_id)
    GROUP BY ALL
)
SELECT *, 100 * borrowers / sum(borrowers) OVER (PARTITION BY from_category) AS share_of_from_pct
FROM moves
