-- uses: feature_contributions
SELECT borrower_type, feature,
       count(*) AS borrowers,
       avg(abs(contribution)) AS mean_abs_contribution,
       min(contribution) AS min_contribution,
       max(contribution) AS max_contribution,
       covar_pop(feature_value, contribution) AS value_covariance,
       row_number() OVER (
           PARTITION BY borrower_type ORDER BY avg(abs(contribution)) DESC, feature
       )::INTEGER AS impact_rank
FROM feature_contributions
GROUP BY borrower_type, feature
