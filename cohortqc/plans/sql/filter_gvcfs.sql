SELECT cohort, file_name, regexp_replace(file_name, '\.gz$', '.het_dp20_gq30.gz') AS filtered_gz_file,
    coalesce(n_records, 0) AS n_records, coalesce(gt_missing, 0) AS gt_missing,
    coalesce(after_gt_het, 0) AS after_gt_het, coalesce(after_dp, 0) AS after_dp,
    coalesce(after_gq, 0) AS after_gq, coalesce(het_count, 0) AS het_count
FROM file_owners LEFT JOIN filter_funnel USING (cohort, file_name)
