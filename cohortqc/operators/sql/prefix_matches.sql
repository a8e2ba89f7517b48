-- Each distinct id with each file that it matches.
SELECT DISTINCT s.cohort, s.sample_id, f.file_name
FROM samples s JOIN input_files f
  ON f.cohort = s.cohort AND ends_with(f.file_name, '.gz')
 AND starts_with(left(f.file_name, length(f.file_name) - 3), s.sample_id)
