-- uses: selected_rows
SELECT selection_id, borrower_type, count(DISTINCT borrower_id) AS count
FROM selected_rows
GROUP BY ALL
