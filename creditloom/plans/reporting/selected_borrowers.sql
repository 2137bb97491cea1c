-- uses: selected_rows
SELECT selection_id, borrower_id, risk_category, count(application_id) AS matching_applications
FROM selected_rows
GROUP BY ALL
