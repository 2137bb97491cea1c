-- uses: unique_applications, score_with_stored_models, ranked_contributions
WITH reasons AS (
    SELECT borrower_id, list(feature ORDER BY place) AS features
    FROM ranked_contributions
    WHERE direction > 0
    GROUP BY borrower_id
)
SELECT application_id, borrower_id, application_date, risk_probability,
       features[1] AS reason_1, features[2] AS reason_2, features[3] AS reason_3
FROM unique_applications
LEFT JOIN score_with_stored_models USING (borrower_id)
LEFT JOIN reasons USING (borrower_id)
WHERE loan_status = 'Declined'
