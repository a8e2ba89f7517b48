SELECT cohort, row_no, sample_id, age, ancestry, iq, cohort || '/' || file_name AS gz_file,
    line_count, note
FROM matched_rows LEFT JOIN file_line_counts USING (cohort, file_name)
