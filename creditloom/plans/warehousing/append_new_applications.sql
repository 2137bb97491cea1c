-- uses: unique_applications
WITH dated AS (
    SELECT *,
           date_trunc('month', application_date)::DATE AS application_month,
           date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS received_month
    FROM unique_applications
)
SELECT application_month,
       count(*) AS applications,
       count(*) FILTER (received_month > application_month) AS late_applications,
       count(*) FILTER (loan_status = 'Approved') AS approved_applications,
       coalesce(sum(approved_loan_amount) FILTER (loan_status = 'Approved'), 0) AS approved_total
FROM dated
GROUP BY application_month
