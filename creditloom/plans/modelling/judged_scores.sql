-- The scores on record of the labelled borrowers in the two segments.
SELECT borrower_id, borrower_type, assessment_date, risk_probability, is_default
FROM risk_scores JOIN borrower_signals USING (borrower_id)
WHERE borrower_type IN ('Thin File', 'Traditional')
  AND risk_probability IS NOT NULL
  AND is_default IS NOT NULL
