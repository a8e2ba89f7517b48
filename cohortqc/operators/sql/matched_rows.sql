-- The sheet rows of cohort folders with their note and their only match.
SELECT s.*, CASE WHEN count(m.file_name) = 1 THEN min(m.file_name) END AS file_name,
    CASE count(m.file_name) WHEN 0 THEN 'MISSING' WHEN 1 THEN 'NORMAL' ELSE 'MULTIPLE_MATCH' END AS note
FROM samples s LEFT JOIN prefix_matches m USING (cohort, sample_id)
WHERE starts_with(s.cohort, 'Cohort_')
GROUP BY ALL
