-- uses: selected_rows
SELECT selection_id, employment_type,
       100 * count(*) FILTER (loan_status = 'Approved') / count(*) AS approval_rate
FROM selected_rows
WHERE application_id IS NOT NULL
GROUP BY ALL
ORDER BY selection_id, approval_rate DESC, employment_type NULLS FIRST
