-- uses: model_scores
WITH monthly AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(observed_at)))::DATE AS observed_month
    FROM signal_updates
    WHERE borrower_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY borrower_id, observed_month ORDER BY observed_at DESC, update_id DESC
    ) = 1
),
sides AS (
    SELECT own.*, scores.risk_probability
    FROM (SELECT * FROM monthly UNION ALL BY NAME SELECT * FROM borrower_signals) AS own
    JOIN model_scores AS scores
        ON own.borrower_id = scores.borrower_id
        AND own.update_id IS NOT DISTINCT FROM scores.update_id
    WHERE own.borrower_type IN ('Thin File', 'Traditional')
),
measured AS (
    SELECT observed_month, borrower_type, measure, amount
    FROM sides UNPIVOT INCLUDE NULLS (amount FOR measure IN (
        age, credit_score, traditional_payment_history_pct, credit_inquiries, utility_on_time_pct,
        rent_avg_days_late, mobile_disconnects, avg_bank_balance, overdraft_events,
        job_tenure_months, monthly_income, income_fluctuation_pct, existing_debt, risk_probability
    ))
),
ordered AS (
    SELECT borrower_type, measure, list(amount ORDER BY amount) AS amounts
    FROM measured
    WHERE observed_month IS NULL AND amount IS NOT NULL
    GROUP BY ALL
),
cuts AS (
    SELECT borrower_type, measure,
           [amounts[(k * len(amounts) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM ordered
),
binned AS (
    SELECT observed_month, borrower_type, measure, amount,
           if(amount IS NULL, 10, coalesce(len([e FOR e IN edges IF e < amount]), 0)) AS bin
    FROM measured LEFT JOIN cuts USING (borrower_type, measure)
),
totals AS (
    SELECT observed_month, borrower_type, measure,
           count(*) AS size, avg(amount) AS mean, histogram(bin) AS counts
    FROM binned
    GROUP BY ALL
),
floored AS (
    SELECT *, [greatest(coalesce(counts[b], 0) / size, 1e-4) FOR b IN range(11)] AS shares
    FROM totals
)
SELECT now.observed_month, now.borrower_type, now.measure,
       coalesce(old.size, 0) AS baseline_rows, now.size AS readings,
       old.mean AS baseline_mean, now.mean AS current_mean,
       list_sum([
           (now.shares[b] - old.shares[b]) * ln(now.shares[b] / old.shares[b]) FOR b IN range(1, 12)
       ]) AS stability_index
FROM floored AS now
LEFT JOIN (SELECT * FROM floored WHERE observed_month IS NULL) AS old USING (borrower_type, measure)
WHERE now.observed_month IS NOT NULL
