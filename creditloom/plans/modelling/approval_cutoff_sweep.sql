-- uses: judged_scores
SELECT borrower_type,
       cutoff::INTEGER AS cutoff_pct,
       count(*) FILTER (risk_probability < cutoff / 100) AS approved_borrowers,
       count(*) FILTER (risk_probability < cutoff / 100 AND is_default = 1) AS approved_defaults,
       100 * approved_borrowers / count(*) AS approval_rate_pct,
       100 * approved_defaults / nullif(approved_borrowers, 0) AS default_rate_pct
FROM judged_scores, generate_series(5, 100, 5) AS cutoffs (cutoff)
GROUP BY borrower_type, cutoff
