-- uses: build_borrower_features
WITH segments AS (
    SELECT segment,
           count(borrower_id) AS borrowers,
           (SELECT nullif(count(*), 0) FROM borrower_signals) AS everybody,
           sum(is_default) AS defaults,
           count(is_default) AS labelled,
           avg(age) AS mean_age,
           avg(utility_on_time_pct) AS mean_utility_on_time_pct,
           avg(rent_avg_days_late) AS mean_rent_avg_days_late,
           avg(avg_bank_balance) AS mean_avg_bank_balance,
           avg(payment_reliability_score) AS mean_payment_reliability_score,
           avg(income_stability_score) AS mean_income_stability_score
    FROM (VALUES ('Thin File'), ('Traditional'), ('Overall')) AS labels (segment)
    LEFT JOIN build_borrower_features ON segment IN (borrower_type, 'Overall')
    GROUP BY segment
)
SELECT segment,
       borrowers,
       ((20000 * borrowers + everybody) // (2 * everybody)) / 100 AS share_pct,
       ((20000 * defaults + labelled) // (2 * labelled)) / 100 AS default_rate_pct,
       COLUMNS('mean_.*')
FROM segments
