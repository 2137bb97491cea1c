-- Each application once.
SELECT DISTINCT * FROM loan_applications
