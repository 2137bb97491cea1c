-- uses: build_borrower_features
WITH feature_values AS (
    SELECT borrower_type, feature, value
    FROM build_borrower_features UNPIVOT (value FOR feature IN (
        age, utility_on_time_pct, rent_avg_days_late, avg_bank_balance, payment_reliability_score,
        income_stability_score
    ))
    WHERE borrower_type IS NOT NULL
),
boxes AS (
    SELECT borrower_type, feature,
           quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3,
           q1 - 1.5e0 * (q3 - q1) - 1e-12 AS low_fence,
           q3 + 1.5e0 * (q3 - q1) + 1e-12 AS high_fence
    FROM feature_values
    GROUP BY borrower_type, feature
)
SELECT borrower_type, feature, count(*) AS known_values, q1, median, q3,
       least(q1, min(value) FILTER (value BETWEEN low_fence AND high_fence)) AS whisker_low,
       greatest(q3, max(value) FILTER (value BETWEEN low_fence AND high_fence)) AS whisker_high,
       count(*) FILTER (value < low_fence) AS outliers_low,
       count(*) FILTER (value > high_fence) AS outliers_high
FROM feature_values JOIN boxes USING (borrower_type, feature)
GROUP BY borrower_type, feature, q1, median, q3
