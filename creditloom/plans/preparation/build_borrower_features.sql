-- uses: scaled_signals
SELECT * EXCLUDE (update_id, observed_at) FROM scaled_signals WHERE update_id IS NULL
