-- uses: loan_book
SELECT grouping(borrower_type, risk_category, employment_type, location, loan_status)::INTEGER
           AS rolled_up,
       borrower_type, risk_category, employment_type, location, loan_status,
       count(DISTINCT borrower_id) AS borrowers,
       count(application_id) AS applications,
       count(*) FILTER (loan_status = 'Approved') AS approved_applications,
       coalesce(sum(approved_loan_amount) FILTER (loan_status = 'Approved'), 0) AS approved_total
FROM loan_book
GROUP BY CUBE (borrower_type, risk_category, employment_type, location, loan_status)
HAVING count(*) > 0
