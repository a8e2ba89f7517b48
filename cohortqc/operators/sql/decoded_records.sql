-- Every record with its fields, its call and the filter's tests.
WITH split AS (
    SELECT *, string_split(line, chr(9)) AS f FROM gvcf_lines WHERE NOT starts_with(line, '#')
), paired AS (
    SELECT *, list_zip(string_split(f[9], ':'), string_split(f[10], ':'), true) AS pairs,
        CASE WHEN regexp_full_match(f[2], '[0-9]{1,12}') THEN f[2]::BIGINT END AS pos,
        list_filter(string_split(f[8], ';'), lambda e: regexp_full_match(e, 'END=[0-9]{1,12}')) AS ends
    FROM split WHERE len(f) >= 10
), called AS (
    SELECT cohort, file_name, line_no, line, f, f[1] AS chrom, pos, f[4] AS ref, f[5] AS alt,
        CASE WHEN pos IS NOT NULL THEN substr(ends[1], 5)::BIGINT END AS block_end,
        list_filter(pairs, lambda p: p[1] = 'GT')[-1][2] AS gt,
        list_filter(pairs, lambda p: p[1] = 'DP')[-1][2] AS dp,
        list_filter(pairs, lambda p: p[1] = 'GQ')[-1][2] AS gq,
        list_filter(pairs, lambda p: p[1] = 'AD')[-1][2] AS ad,
        list_filter(pairs, lambda p: p[1] = 'MIN_DP')[-1][2] AS min_dp
    FROM paired
), valued AS (
    SELECT *, pos IS NOT NULL AND block_end IS NULL AS is_variant,
        coalesce(gt IN ('.', './.', '.|.'), true) AS no_call,
        coalesce(gt IN ('0|1', '1|0'), false) AS is_het,
        CASE WHEN regexp_full_match(dp, '[0-9]+') THEN dp::DOUBLE END AS depth,
        CASE WHEN regexp_full_match(gq, '[0-9]+') THEN gq::DOUBLE END AS quality
    FROM called
)
SELECT *, coalesce(is_het AND depth > 20 AND quality >= 30, false) AS passes FROM valued
