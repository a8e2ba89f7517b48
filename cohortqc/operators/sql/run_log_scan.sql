WITH found AS (
    SELECT run_id, line_no,
        regexp_extract_all(line, '[\pL\pN_]+=[^\t-\r\x1c-\x1f\x85\pZ]+') AS pairs
    FROM run_logs WHERE starts_with(line, '[OK]')
), texts AS (
    SELECT run_id, line_no, list_transform(
        ['in=', 'out=', 'N_Records=', 'After_GT_Het=', 'After_DP=', 'After_GQ=', 'Het_Count='],
        lambda k: substr(list_filter(pairs, lambda p: starts_with(p, k))[-1], length(k) + 1)
    ) AS v
    FROM found
), typed AS (
    SELECT *,
        list_transform(v, lambda x: CASE WHEN regexp_full_match(x, '[0-9]{1,12}') THEN x::BIGINT END) AS n
    FROM texts WHERE v[1] IS NOT NULL
)
SELECT run_id, line_no, v[1] AS gz_file,
    CASE WHEN v[2] NOT IN (FROM missing_markers) THEN v[2] END AS filtered_gz_file,
    n[3] AS n_records, n[4] AS after_gt_het, n[5] AS after_dp, n[6] AS after_gq, n[7] AS het_count
FROM typed
