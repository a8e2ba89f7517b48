SELECT cohort, row_no, sample_id, note, file_name, het_count
FROM matched_rows LEFT JOIN filter_gvcfs USING (cohort, file_name)
