-- A row of nulls is added so that every feature is listed even without borrowers.
-- uses: derived_signals
SELECT feature,
       count(value) AS known_values,
       min(value) AS min_value,
       max(value) AS max_value,
       CASE WHEN feature = 'rent_avg_days_late' THEN median(value) END AS fill_value
FROM (SELECT * FROM derived_signals WHERE update_id IS NULL UNION ALL BY NAME SELECT NULL AS age)
UNPIVOT INCLUDE NULLS (value FOR feature IN (
    utility_on_time_pct, rent_avg_days_late, mobile_disconnects, avg_bank_balance, overdraft_events,
    job_tenure_months, savings_ratio, debt_to_income_ratio, income_stability_score
))
GROUP BY feature
