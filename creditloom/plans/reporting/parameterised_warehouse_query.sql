-- uses: unique_applications, profiles
SELECT location, borrower_type,
       count(*) AS loans,
       count(DISTINCT borrower_id) AS borrowers,
       count(approved_loan_amount) AS known_amounts,
       sum(approved_loan_amount) AS total_amount,
       avg(approved_loan_amount) AS avg_amount,
       min(approved_loan_amount) AS min_amount,
       max(approved_loan_amount) AS max_amount
FROM unique_applications JOIN profiles USING (borrower_id)
WHERE loan_status = 'Approved'
  AND application_date BETWEEN DATE '2023-07-01' AND DATE '2023-12-31'
  AND location <> 'Ferryman''s Reach'
GROUP BY location, borrower_type
