WITH typed AS (
    SELECT *, CASE WHEN cell NOT IN (FROM missing_markers) THEN cell END AS text,
        CASE WHEN regexp_full_match(cell, '[0-9]{1,12}') THEN cell::BIGINT END AS value,
        list_position(['N_Records', 'After_GT_Het', 'After_DP', 'After_GQ', 'Het_Count'], heading) AS stage
    FROM counts_cells
), checked AS (
    SELECT file_name, line_no, max(text) FILTER (heading = 'SampleID') AS sample_id,
        count(text) FILTER (stage > 0) AS n_present, list(value ORDER BY stage) FILTER (stage > 0) AS n
    FROM typed GROUP BY ALL HAVING count(stage) = 5 AND n_present > 0
)
SELECT file_name, line_no, sample_id,
    CASE WHEN n_present < 5 THEN 'INCOMPLETE' WHEN list_count(n) < 5 THEN 'NOT_INTEGER'
        WHEN n[2] > n[1] OR n[3] > n[2] OR n[4] > n[3] THEN 'RISING'
        WHEN n[5] <> n[4] THEN 'HET_DIFFERS' END AS problem
FROM checked WHERE problem IS NOT NULL
