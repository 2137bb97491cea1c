-- uses: ranked_contributions
WITH phrases (feature, phrase) AS (
    -- The words that borrowers read for each feature.
    VALUES ('utility_on_time_pct', 'on-time utility payments'),
           ('rent_avg_days_late', 'rent payment lateness'),
           ('mobile_disconnects', 'mobile service disconnects'),
           ('avg_bank_balance', 'average bank balance'),
           ('overdraft_events', 'bank overdraft frequency'),
           ('job_tenure_months', 'job tenure'),
           ('savings_ratio', 'savings-to-income ratio'),
           ('debt_to_income_ratio', 'debt-to-income ratio'),
           ('income_stability_score', 'income stability'),
           ('is_gig_worker', 'gig-worker status'),
           ('payment_reliability_score', 'overall payment reliability'),
           ('credit_score', 'credit score'),
           ('traditional_payment_history_pct', 'traditional payment history'),
           ('credit_inquiries', 'recent credit inquiries')
)
SELECT borrower_id,
       coalesce(
           string_agg(
               '- ' || coalesce(phrase, feature) || if(direction > 0, ' increased', ' decreased')
                   || ' the predicted risk',
               chr(10) ORDER BY direction DESC, place
           ) FILTER (direction <> 0 AND place <= 3),
           'No strong risk drivers identified.'
       ) AS explanation
FROM ranked_contributions LEFT JOIN phrases USING (feature)
GROUP BY borrower_id
