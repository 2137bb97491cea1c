-- uses: profiles
SELECT 'Medium Risk Expansion' AS scenario,
       count(*) FILTER (risk_probability >= 0.2e0 AND risk_probability < 0.6e0)
           AS new_approvals_possible,
       ((20000 * new_approvals_possible + count(*)) // nullif(2 * count(*), 0)) / 100
           AS pct_volume_increase
FROM risk_scores JOIN profiles USING (borrower_id)
WHERE borrower_type = 'Thin File'
