-- Percentages are rounded in integer arithmetic, so that halves always go up.
WITH types AS (
    SELECT borrower_type, count(*) AS borrowers, sum(count(*)) OVER () AS everybody,
           sum(is_default) AS defaults, count(is_default) AS labelled
    FROM borrower_signals
    GROUP BY borrower_type
)
SELECT borrower_type,
       borrowers,
       ((20000 * borrowers + everybody) // (2 * everybody)) / 100 AS share_pct,
       ((20000 * defaults + labelled) // (2 * labelled)) / 100 AS default_rate_pct
FROM types
ORDER BY borrowers DESC, borrower_type NULLS FIRST
