-- uses: approval_rate_by_segment, default_rate_by_tier, signals_by_outcome
-- uses: loan_amounts_by_segment, default_rate_by_amount, medium_risk_expansion
-- uses: riskiest_cohorts, early_defaults
WITH totals (report, row_count, control_total) AS (
    SELECT 'approval_rate_by_segment', count(*), sum(approved_applications)
    FROM approval_rate_by_segment
    UNION ALL
    SELECT 'default_rate_by_tier', count(*), sum(defaulted_loans)
    FROM default_rate_by_tier
    UNION ALL
    SELECT 'signals_by_outcome', count(*), sum(count)
    FROM signals_by_outcome
    UNION ALL
    SELECT 'loan_amounts_by_segment', count(*), sum(num_approved_loans)
    FROM loan_amounts_by_segment
    UNION ALL
    SELECT 'default_rate_by_amount', count(*), sum(defaulted_loans)
    FROM default_rate_by_amount
    UNION ALL
    SELECT 'medium_risk_expansion', count(*), sum(new_approvals_possible)
    FROM medium_risk_expansion
    UNION ALL
    SELECT 'riskiest_cohorts', count(*), sum(avg_risk_probability)
    FROM riskiest_cohorts
    UNION ALL
    SELECT 'early_defaults', count(*), sum(approved_loan_amount)
    FROM early_defaults
)
SELECT report, row_count, coalesce(control_total, 0)::DOUBLE AS control_total FROM totals
