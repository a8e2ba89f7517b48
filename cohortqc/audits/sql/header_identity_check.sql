WITH named AS (
    SELECT cohort, file_name, string_split(line, chr(9))[10] AS header_sample
    FROM gvcf_lines WHERE starts_with(line, '#CHROM')
    QUALIFY row_number() OVER (PARTITION BY cohort, file_name ORDER BY line_no) = 1
)
SELECT cohort, row_no, sample_id, file_name, header_sample,
    CASE WHEN header_sample IS NULL THEN 'NO_NAME' WHEN header_sample = sample_id THEN 'OK'
        ELSE 'MISMATCH' END AS status,
    EXISTS (FROM samples s WHERE s.cohort = m.cohort AND s.sample_id = header_sample) AS in_sheet
FROM matched_rows m LEFT JOIN named USING (cohort, file_name) WHERE note = 'NORMAL'
