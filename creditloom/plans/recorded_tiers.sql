-- The scores on record with their tiers.
SELECT *,
       CASE WHEN risk_probability < 0.2e0 THEN 'Low Risk'
            WHEN risk_probability < 0.6e0 THEN 'Medium Risk'
            ELSE 'High Risk' END AS risk_category
FROM risk_scores
