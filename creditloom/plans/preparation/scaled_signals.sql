-- The features of the population and of each new reading, from the population's statistics.
-- uses: derived_signals, fit_feature_statistics
WITH fitted AS (
    SELECT map(list(feature), list(min_value)) AS low,
           map(list(feature), list(coalesce(nullif(max_value - min_value, 0), 1))) AS span,
           max(fill_value) AS rent_fill
    FROM fit_feature_statistics
),
scaled AS (
    SELECT derived_signals.* REPLACE (
        (utility_on_time_pct - low['utility_on_time_pct'])
            / span['utility_on_time_pct'] AS utility_on_time_pct,
        (coalesce(rent_avg_days_late, rent_fill) - low['rent_avg_days_late'])
            / span['rent_avg_days_late'] AS rent_avg_days_late,
        (mobile_disconnects - low['mobile_disconnects'])
            / span['mobile_disconnects'] AS mobile_disconnects,
        (avg_bank_balance - low['avg_bank_balance'])
            / span['avg_bank_balance'] AS avg_bank_balance,
        (overdraft_events - low['overdraft_events'])
            / span['overdraft_events'] AS overdraft_events,
        (job_tenure_months - low['job_tenure_months'])
            / span['job_tenure_months'] AS job_tenure_months,
        (savings_ratio - low['savings_ratio'])
            / span['savings_ratio'] AS savings_ratio,
        (debt_to_income_ratio - low['debt_to_income_ratio'])
            / span['debt_to_income_ratio'] AS debt_to_income_ratio,
        (income_stability_score - low['income_stability_score'])
            / span['income_stability_score'] AS income_stability_score
    )
    FROM derived_signals, fitted
)
SELECT *,
       0.5e0 * utility_on_time_pct
           + 0.3e0 * (1 - rent_avg_days_late)
           + 0.2e0 * (1 - mobile_disconnects) AS payment_reliability_score
FROM scaled
