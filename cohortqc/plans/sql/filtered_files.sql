-- What a finished filter run has stored for each file.
SELECT cohort, file_name, count(*) FILTER (starts_with(line, '#')) AS header_lines,
    count(*) FILTER (NOT starts_with(line, '#')) AS het_count, max(line_no) AS last_line_no
FROM variant_files LEFT JOIN filtered_variants USING (cohort, file_name)
GROUP BY ALL
