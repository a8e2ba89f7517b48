WITH marked AS (
    SELECT cohort, file_name, line_no, l.line, f, chrom, pos, starts_with(l.line, '#') AS is_header,
        min(line_no) FILTER (f IS NOT NULL) OVER (PARTITION BY cohort, file_name) AS first_record,
        lag(pos) OVER (PARTITION BY cohort, file_name, chrom, pos IS NULL ORDER BY line_no) AS previous
    FROM gvcf_lines l LEFT JOIN decoded_records USING (cohort, file_name, line_no)
)
SELECT cohort, file_name, count(*) FILTER (is_header) AS n_headers,
    count(*) FILTER (NOT is_header AND f IS NULL) AS n_short, count(f) AS n_records,
    count(*) FILTER (is_header AND line_no > first_record) AS late_headers,
    count(*) FILTER (len(f) > 10) AS extra_fields, count(f) - count(pos) AS bad_positions,
    count(pos) - count(DISTINCT (chrom, pos)) FILTER (pos IS NOT NULL) AS repeated_sites,
    count(*) FILTER (pos < previous) AS out_of_order,
    max_by(NOT is_header AND f IS NULL AND line <> '', line_no) AS ends_short
FROM marked GROUP BY ALL
