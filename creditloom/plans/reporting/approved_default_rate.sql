-- uses: selected_rows
SELECT selection_id, borrower_type,
       100 * count(*) FILTER (is_default = 1) / count(*) AS default_rate
FROM selected_rows
WHERE loan_status = 'Approved' AND has_outcome AND risk_category IS NOT NULL
GROUP BY ALL
