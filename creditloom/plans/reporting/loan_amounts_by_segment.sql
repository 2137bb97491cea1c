-- Amounts are averaged as whole millionths, so that halves of a cent are met exactly.
-- uses: unique_applications, profiles
WITH loans AS (
    SELECT borrower_type, approved_loan_amount::DECIMAL(28, 6) AS amount,
           (amount * 1000000)::HUGEINT AS millionths
    FROM unique_applications JOIN profiles USING (borrower_id)
    WHERE loan_status = 'Approved'
)
SELECT borrower_type,
       count(*) AS num_approved_loans,
       sign(sum(millionths))
           * ((abs(sum(millionths)) + 5000 * count(amount)) // (10000 * count(amount)))
           / 100 AS avg_loan_amount,
       round(min(amount), 2)::DOUBLE AS min_loan_amount,
       round(max(amount), 2)::DOUBLE AS max_loan_amount
FROM loans
GROUP BY borrower_type
