SELECT borrower_id, assessment_date, risk_probability,
       CASE WHEN risk_probability < 0.2e0 THEN 'Low Risk'
            WHEN risk_probability < 0.6e0 THEN 'Medium Risk'
            ELSE 'High Risk' END AS risk_category,
       model_version, rescore_id
FROM (SELECT * FROM risk_scores UNION ALL BY NAME SELECT * FROM risk_score_updates)
QUALIFY row_number() OVER (
    PARTITION BY borrower_id ORDER BY assessment_date DESC, rescore_id DESC NULLS LAST
) = 1
