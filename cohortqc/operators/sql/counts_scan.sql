WITH present AS (
    SELECT *, CASE WHEN cell NOT IN (FROM missing_markers) THEN cell END AS text
    FROM counts_cells LEFT JOIN cell_numbers USING (cell)
    WHERE regexp_full_match(file_name, 'Cohort_.*_progressive_counts\.tsv', 's')
      AND heading IN ('SampleID', 'Age', 'Ancestry', 'IQ', 'Cohort', 'Het_Count')
)
SELECT regexp_replace(file_name, '_progressive_counts\.tsv$', '') AS dataset,
    max(text) FILTER (heading = 'SampleID') AS sample_id,
    max(number) FILTER (heading = 'Age') AS age,
    max(text) FILTER (heading = 'Ancestry') AS ancestry,
    max(number) FILTER (heading = 'IQ') AS iq,
    max(text) FILTER (heading = 'Cohort') AS cohort,
    (max(number) FILTER (heading = 'Het_Count' AND number = floor(number) AND abs(number) < 1e15))::BIGINT
        AS het_count
FROM present GROUP BY file_name, line_no HAVING count(*) = 6
