-- uses: merge_risk_scores
SELECT risk_category, count(*) AS borrowers, count(rescore_id) AS rescored_borrowers,
       avg(risk_probability) AS avg_risk_probability
FROM merge_risk_scores
GROUP BY risk_category
