-- The columns of a streamed decision that do not depend on the approval draw.
-- uses: unique_applications, recorded_tiers
SELECT application_id, borrower_id, requested_loan_amount, risk_probability,
       coalesce(risk_category, 'High Risk') AS risk_category
FROM unique_applications LEFT JOIN recorded_tiers USING (borrower_id)
