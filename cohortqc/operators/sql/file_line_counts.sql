SELECT cohort, file_name, count(line_no) AS line_count
FROM file_owners LEFT JOIN gvcf_lines USING (cohort, file_name)
GROUP BY ALL
