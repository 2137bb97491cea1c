-- Probabilities are averaged as whole units of 1e-12, so that halves are met exactly.
-- uses: profiles
WITH borrowers AS (
    SELECT employment_type, location,
           CASE WHEN age < 25 THEN 'Under 25' WHEN age <= 40 THEN '25 - 40' ELSE 'Over 40' END
               AS age_group,
           (risk_probability * 1e12)::HUGEINT AS units
    FROM profiles JOIN risk_scores USING (borrower_id)
)
SELECT employment_type, location, age_group,
       ((sum(units) + 50000000 * count(units)) // (100000000 * count(units))) / 10000
           AS avg_risk_probability
FROM borrowers
GROUP BY ALL
ORDER BY avg_risk_probability DESC NULLS LAST,
         employment_type NULLS FIRST, location NULLS FIRST, age_group
LIMIT 10
