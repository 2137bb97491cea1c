-- uses: portfolio_kpis, borrower_distribution, approved_default_rate
-- uses: default_rate_matrix, approval_rate_by_employment, safest_approved_thin_files
-- uses: selected_early_defaults
WITH published (selection_id, dataset, is_row, control) AS (
    SELECT selection_id, 'portfolio_kpis', d.selection_id, total_borrowers
    FROM saved_selections LEFT JOIN portfolio_kpis AS d USING (selection_id)
    UNION ALL
    SELECT selection_id, 'borrower_distribution', d.selection_id, count
    FROM saved_selections LEFT JOIN borrower_distribution AS d USING (selection_id)
    UNION ALL
    SELECT selection_id, 'approved_default_rate', d.selection_id, default_rate
    FROM saved_selections LEFT JOIN approved_default_rate AS d USING (selection_id)
    UNION ALL
    SELECT selection_id, 'default_rate_matrix', d.selection_id, thin_file
    FROM saved_selections LEFT JOIN default_rate_matrix AS d USING (selection_id)
    UNION ALL
    SELECT selection_id, 'approval_rate_by_employment', d.selection_id, approval_rate
    FROM saved_selections LEFT JOIN approval_rate_by_employment AS d USING (selection_id)
    UNION ALL
    SELECT selection_id, 'safest_approved_thin_files', d.selection_id, approved_loan_amount
    FROM saved_selections LEFT JOIN safest_approved_thin_files AS d USING (selection_id)
    UNION ALL
    SELECT selection_id, 'selected_early_defaults', d.selection_id, approved_loan_amount
    FROM saved_selections LEFT JOIN selected_early_defaults AS d USING (selection_id)
)
SELECT selection_id, dataset, count(is_row) AS row_count,
       coalesce(sum(control), 0) AS control_total
FROM published
GROUP BY selection_id, dataset
