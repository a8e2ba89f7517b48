SELECT cohort, file_name, line_no,
    row_number() OVER (PARTITION BY cohort, file_name ORDER BY line_no) AS out_line_no, line
FROM (
    SELECT cohort, file_name, line_no, line FROM gvcf_lines WHERE starts_with(line, '#')
    UNION ALL SELECT cohort, file_name, line_no, line FROM decoded_records WHERE passes
)
