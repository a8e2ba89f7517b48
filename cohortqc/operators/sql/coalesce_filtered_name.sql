SELECT run_id, cohort, sample_id, gz_file, filtered_gz_file FROM merge_run_counts
