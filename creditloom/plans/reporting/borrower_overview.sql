-- uses: loan_book
SELECT borrower_id, borrower_type, risk_probability, risk_category, is_default, months_to_default,
       count(application_id) AS applications,
       count(*) FILTER (loan_status = 'Approved') AS approved_applications,
       coalesce(sum(approved_loan_amount) FILTER (loan_status = 'Approved'), 0) AS approved_total,
       max(application_date) AS last_application_date,
       first(loan_status ORDER BY application_date DESC NULLS LAST, application_id DESC)
           AS last_loan_status
FROM loan_book
GROUP BY ALL
