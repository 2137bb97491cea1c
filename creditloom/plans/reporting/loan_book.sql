-- Every borrower with whatever score and outcome they have, once per application or else once.
-- uses: unique_applications, profiles, recorded_tiers, unique_outcomes
SELECT *, unique_outcomes.borrower_id IS NOT NULL AS has_outcome
FROM profiles
LEFT JOIN unique_applications USING (borrower_id)
LEFT JOIN recorded_tiers USING (borrower_id)
LEFT JOIN unique_outcomes USING (borrower_id)
