WITH counts AS (
    SELECT cohort, row_no,
        [CASE WHEN c NOT IN markers THEN c END FOR c IN [sample_id, age, ancestry, iq]]
        || [cohort, file_name, filtered_gz_file]
        || [n_records, after_gt_het, after_dp, after_gq, het_count]::VARCHAR[] AS cells
    FROM matched_rows LEFT JOIN filter_gvcfs USING (cohort, file_name),
        (SELECT list(marker) AS markers FROM missing_markers)
), tabular AS (
    SELECT 'file_check.tsv' AS output, cohort, row_no, '' AS blank,
        [sample_id, age, ancestry, iq, cohort, gz_file, line_count::VARCHAR, note] AS cells
    FROM sample_manifest
    UNION ALL
    SELECT unnest(['all_cohorts', cohort]) || '_progressive_counts.tsv', cohort, row_no, 'NA', cells
    FROM counts
), written AS (
    SELECT output, cohort, row_no, array_to_string([
        if(regexp_matches(c, '["\t\r\n]'), '"' || replace(c, '"', '""') || '"', coalesce(c, blank))
        FOR c IN cells
    ], chr(9)) AS line
    FROM tabular
    UNION ALL
    SELECT 'gz_index.txt', cohort, row_no, gz_file FROM sample_manifest WHERE note = 'NORMAL'
    UNION ALL
    SELECT 'file_check.tsv', NULL, NULL,
        replace('SampleID Age Ancestry IQ Cohort GZ_File Line_Count Note', ' ', chr(9))
    UNION ALL
    SELECT name || '_progressive_counts.tsv', NULL, NULL, replace(
        'SampleID Age Ancestry IQ Cohort GZ_File Filtered_GZ_File '
        || 'N_Records After_GT_Het After_DP After_GQ Het_Count', ' ', chr(9))
    FROM (SELECT cohort AS name FROM counts UNION SELECT 'all_cohorts')
)
SELECT output, row_number() OVER (PARTITION BY output ORDER BY cohort NULLS FIRST, row_no) AS position,
    line
FROM written
