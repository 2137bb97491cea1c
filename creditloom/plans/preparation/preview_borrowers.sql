SELECT * FROM borrower_signals ORDER BY borrower_id LIMIT 5
