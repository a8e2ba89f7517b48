SELECT run_id, cohort, sample_id, gz_file, line_no,
    n_records, after_gt_het, after_dp, after_gq, het_count
FROM (SELECT * REPLACE (string_split(gz_file, '/')[-1] AS gz_file) FROM normalize_missing)
LEFT JOIN latest_counts USING (run_id, gz_file)
