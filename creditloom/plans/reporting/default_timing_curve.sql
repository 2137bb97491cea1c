-- uses: unique_applications, recorded_tiers, unique_outcomes
SELECT risk_category,
       month::INTEGER AS month_on_book,
       count(*) AS total_loans,
       count(*) FILTER (is_default = 1 AND months_to_default = month) AS new_defaults,
       count(*) FILTER (is_default = 1 AND months_to_default <= month) AS cumulative_defaults,
       100 * cumulative_defaults / total_loans AS cumulative_default_pct
FROM unique_applications
     JOIN recorded_tiers USING (borrower_id)
     JOIN unique_outcomes USING (borrower_id),
     generate_series(1, 35) AS months (month)
WHERE loan_status = 'Approved'
GROUP BY risk_category, month
