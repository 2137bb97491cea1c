SELECT * EXCLUDE (received_at)
         REPLACE (max(is_default) OVER (PARTITION BY borrower_id) AS is_default)
FROM (SELECT * FROM borrower_signals UNION ALL BY NAME SELECT * FROM signal_updates)
WHERE borrower_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY borrower_id ORDER BY observed_at DESC NULLS LAST, update_id DESC
) = 1
