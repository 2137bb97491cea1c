-- Each borrower's outcome once.
SELECT DISTINCT * FROM loan_outcomes
