-- uses: ingest_signal_files
SELECT lines.file_name,
       count(*) AS total_lines,
       count(*) - count(parsed.line_id) AS skipped,
       count(parsed.line_id) - count(reject_reason) AS accepted,
       count(*) FILTER (reject_reason = 'shape') AS rejected_shape,
       count(*) FILTER (reject_reason = 'number') AS rejected_number,
       count(*) FILTER (reject_reason = 'key') AS rejected_key
FROM signal_file_lines AS lines LEFT JOIN ingest_signal_files AS parsed USING (line_id)
GROUP BY lines.file_name
