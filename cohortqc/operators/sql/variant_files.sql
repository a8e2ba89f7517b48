-- The files that have any line.
SELECT DISTINCT cohort, file_name FROM gvcf_lines
