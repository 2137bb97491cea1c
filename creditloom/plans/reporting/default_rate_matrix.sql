-- uses: selected_rows
WITH loans AS (
    SELECT selection_id, risk_category AS tier, borrower_type, if(is_default = 1, 100, 0) AS lost
    FROM selected_rows
    WHERE loan_status = 'Approved' AND has_outcome AND risk_category IS NOT NULL
)
SELECT selection_id, risk_category, tier_order,
       avg(lost) FILTER (tier = risk_category AND borrower_type = 'Thin File') AS thin_file,
       avg(lost) FILTER (tier = risk_category AND borrower_type = 'Traditional') AS traditional
FROM loans, (
    VALUES ('Low Risk', 1), ('Medium Risk', 2), ('High Risk', 3)
) AS tiers (risk_category, tier_order)
GROUP BY selection_id, risk_category, tier_order
