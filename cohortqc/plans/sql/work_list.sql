WITH paths AS (
    SELECT run_id, gz_file, coalesce(string_split(gz_file, '/')[-2], '') AS cohort,
        string_split(gz_file, '/')[-1] AS file_name
    FROM saved_manifests WHERE note = 'NORMAL' AND gz_file <> ''
)
SELECT p.*,
    'filtered_gvcf/' || cohort || '/' || regexp_replace(file_name, '\.gz$', '') || '.het_dp20_gq30.gz'
        AS output_path,
    e.line_no IS NOT NULL AS done
FROM paths p LEFT JOIN latest_counts e ON e.run_id = p.run_id AND e.gz_file = p.file_name
