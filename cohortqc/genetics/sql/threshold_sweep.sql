WITH per_file AS (
    SELECT cohort, file_name, dp_above, gq_from,
        count(*) FILTER (is_het AND depth > dp_above AND quality >= gq_from) AS n
    FROM variant_files LEFT JOIN decoded_records USING (cohort, file_name),
        unnest([0, 10, 15, 20, 25, 30, 40]) d(dp_above), unnest([0, 20, 30, 40, 60]) q(gq_from)
    GROUP BY ALL
)
SELECT cohort, dp_above, gq_from, sum(n)::BIGINT AS total_het, avg(n) AS mean_het,
    median(n) AS median_het, max(n) AS max_het
FROM per_file GROUP BY ALL
