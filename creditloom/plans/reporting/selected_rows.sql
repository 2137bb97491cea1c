-- The rows of the loan book, once for each saved selection that they pass.
-- uses: loan_book, filter_options
WITH offered AS (
    SELECT map(list(facet), list(option_values)) AS options
    FROM (SELECT facet, list(option_value) AS option_values FROM filter_options GROUP BY facet)
),
selections AS (
    SELECT saved_selections.*,
           borrower_types = [] OR list_has_all(borrower_types, options['borrower_type'])
               AS any_borrower_type,
           risk_categories = [] OR list_has_all(risk_categories, options['risk_category'])
               AS any_risk_category,
           employment_types = [] OR list_has_all(employment_types, options['employment_type'])
               AS any_employment_type,
           locations = [] OR list_has_all(locations, options['location'])
               AS any_location,
           loan_statuses = [] OR list_has_all(loan_statuses, options['loan_status'])
               AS any_loan_status
    FROM saved_selections, offered
)
SELECT selection_id, loan_book.*
FROM loan_book JOIN selections ON age BETWEEN age_min AND age_max
WHERE (any_borrower_type OR list_contains(borrower_types, borrower_type))
  AND (any_risk_category OR list_contains(risk_categories, risk_category))
  AND (any_employment_type OR list_contains(employment_types, employment_type))
  AND (any_location OR list_contains(locations, location))
  AND (any_loan_status OR list_contains(loan_statuses, loan_status))
