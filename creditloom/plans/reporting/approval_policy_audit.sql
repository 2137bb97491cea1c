-- uses: loan_book
SELECT risk_category, borrower_type,
       count(*) AS decided,
       count(*) FILTER (loan_status = 'Approved') AS approved,
       100 * approved / decided AS approval_rate_pct,
       CASE risk_category WHEN 'Low Risk' THEN 100 WHEN 'Medium Risk' THEN 70 ELSE 20 END
           AS policy_rate_pct,
       count(*) FILTER (
           (approved_loan_amount = if(loan_status = 'Approved', requested_loan_amount, 0))
               IS NOT TRUE
       ) AS amount_exceptions
FROM loan_book
WHERE loan_status IN ('Approved', 'Declined') AND risk_category IS NOT NULL
GROUP BY risk_category, borrower_type
