SELECT cohort, file_name, cohort || '/' || file_name AS path, size_bytes
FROM input_files WHERE starts_with(cohort, 'Cohort_') AND ends_with(file_name, '.gz')
