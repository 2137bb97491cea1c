-- The columns that describe a borrower.
SELECT borrower_id, borrower_type, age, location, employment_type FROM borrower_signals
