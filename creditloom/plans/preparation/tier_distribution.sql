-- uses: recorded_tiers
SELECT risk_category,
       list_position(['Low Risk', 'Medium Risk', 'High Risk'], risk_category) AS tier_order,
       borrower_type,
       count(*) AS borrowers,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY borrower_type) AS share_of_type_pct
FROM recorded_tiers JOIN borrower_signals USING (borrower_id)
WHERE borrower_type IS NOT NULL
GROUP BY risk_category, borrower_type
ORDER BY tier_order, borrower_type
