SELECT cohort, f[9] AS format_keys, count(*) AS n_records, count(DISTINCT file_name) AS n_files,
    count(*) FILTER (len(string_split(f[9], ':')) <> len(string_split(f[10], ':'))) AS n_uneven,
    count(*) FILTER (no_call) AS n_nocall, count(*) - count(depth) AS n_bad_dp,
    count(*) - count(quality) AS n_bad_gq
FROM decoded_records GROUP BY ALL
