-- uses: segmentation_report
SELECT replace(measure, 'mean_', '') AS feature,
       max(mean) FILTER (segment = 'Thin File') AS thin_file,
       max(mean) FILTER (segment = 'Traditional') AS traditional
FROM segmentation_report UNPIVOT INCLUDE NULLS (mean FOR measure IN (COLUMNS('mean_.*')))
GROUP BY feature
ORDER BY feature
