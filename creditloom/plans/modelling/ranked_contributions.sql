-- Each borrower's contributions, ranked by size within their direction.
-- uses: feature_contributions
SELECT borrower_id, feature, sign(contribution) AS direction,
       row_number() OVER (
           PARTITION BY borrower_id, sign(contribution) ORDER BY abs(contribution) DESC, feature
       ) AS place
FROM feature_contributions
