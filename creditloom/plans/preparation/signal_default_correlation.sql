WITH signal_values AS (
    SELECT borrower_type, signal, value, is_default
    FROM borrower_signals UNPIVOT (value FOR signal IN (
        utility_on_time_pct, rent_avg_days_late, mobile_disconnects, avg_bank_balance,
        overdraft_events, job_tenure_months
    ))
),
measured AS (
    SELECT borrower_type, signal, count(is_default) AS pairs,
           nullif(corr(value, is_default), 'NaN'::DOUBLE) AS correlation
    FROM (
        SELECT borrower_type,
               unnest(['utility_on_time_pct', 'rent_avg_days_late', 'mobile_disconnects',
                       'avg_bank_balance', 'overdraft_events', 'job_tenure_months']) AS signal
        FROM (VALUES ('Thin File'), ('Traditional')) AS segments (borrower_type)
    )
    LEFT JOIN signal_values USING (borrower_type, signal)
    GROUP BY borrower_type, signal
)
SELECT *,
       row_number() OVER (
           PARTITION BY borrower_type ORDER BY abs(correlation) DESC NULLS LAST, signal
       )::INTEGER AS strength_rank
FROM measured
