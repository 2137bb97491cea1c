-- uses: build_borrower_features
SELECT borrower_type,
       is_gig_worker,
       CASE WHEN payment_reliability_score IS NOT NULL
            THEN least(floor(10 * payment_reliability_score + 1e-9), 9)::INTEGER
       END AS reliability_band,
       count(*) AS borrowers,
       count(*) FILTER (is_default = 1) AS defaults,
       100 * defaults / borrowers AS default_rate_pct,
       avg(income_fluctuation_pct) AS mean_income_fluctuation_pct
FROM build_borrower_features
WHERE borrower_type IN ('Thin File', 'Traditional') AND is_default IS NOT NULL
GROUP BY borrower_type, is_gig_worker, reliability_band
