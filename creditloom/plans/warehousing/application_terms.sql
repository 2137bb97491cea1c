-- The columns of a newly built application that do not depend on the approval draw.
SELECT printf('APP_%06d', row_number() OVER (ORDER BY borrower_id) - 1) AS application_id,
       borrower_id,
       DATE '2024-01-31' - 365 + day_offset AS application_date,
       round_even(monthly_income * income_multiple * 100, 0) / 100 AS requested_loan_amount
FROM borrower_signals LEFT JOIN loan_requests USING (borrower_id)
