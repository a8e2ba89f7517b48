SELECT m.run_id, sample_id, age, ancestry, iq, cohort, string_split(m.gz_file, '/')[-1] AS gz_file,
    coalesce(m.filtered_gz_file, e.filtered_gz_file) AS filtered_gz_file,
    n_records, after_gt_het, after_dp, after_gq, het_count
FROM normalize_missing m LEFT JOIN latest_counts e
  ON e.run_id = m.run_id AND e.gz_file = string_split(m.gz_file, '/')[-1]
