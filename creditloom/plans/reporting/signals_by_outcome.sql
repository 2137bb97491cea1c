-- uses: build_borrower_features, unique_outcomes
SELECT unique_outcomes.is_default,
       count(*) AS count,
       round(avg(utility_on_time_pct)::DECIMAL(18, 15), 2)::DOUBLE AS avg_utility_on_time_pct,
       round(avg(rent_avg_days_late)::DECIMAL(18, 15), 2)::DOUBLE AS avg_rent_days_late,
       round(avg(avg_bank_balance)::DECIMAL(18, 15), 2)::DOUBLE AS avg_bank_balance,
       round(avg(overdraft_events)::DECIMAL(18, 15), 2)::DOUBLE AS avg_overdraft_events
FROM build_borrower_features JOIN unique_outcomes USING (borrower_id)
WHERE borrower_type = 'Thin File'
GROUP BY ALL
