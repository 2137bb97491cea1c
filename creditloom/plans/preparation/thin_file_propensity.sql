SELECT borrower_id,
       (CASE WHEN age < 25 THEN 0.6 ELSE 0.2 END
           + CASE WHEN employment_type = 'Gig Worker' THEN 0.3 ELSE 0 END)::DOUBLE AS propensity,
       CASE WHEN borrower_type = 'Thin File' THEN 1 ELSE 0 END AS is_thin_file
FROM borrower_signals
