SELECT
    CASE WHEN sample_id NOT IN (FROM missing_markers) THEN sample_id END AS sample_id,
    CASE WHEN age NOT IN (FROM missing_markers) THEN age END AS age,
    CASE WHEN ancestry NOT IN (FROM missing_markers) THEN ancestry END AS ancestry,
    CASE WHEN iq NOT IN (FROM missing_markers) THEN iq END AS iq,
    cohort, file_name AS gz_file, filtered_gz_file,
    n_records, after_gt_het, after_dp, after_gq, het_count
FROM matched_rows LEFT JOIN filter_gvcfs USING (cohort, file_name)
