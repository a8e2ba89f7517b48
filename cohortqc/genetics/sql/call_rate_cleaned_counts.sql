WITH tries AS (
    SELECT cohort, file_name, chrom, pos, bool_and(no_call) AS failed, count(*) FILTER (passes) AS n
    FROM decoded_records WHERE is_variant GROUP BY ALL
), labelled AS (
    SELECT *, 10 * sum(failed::INT) OVER site > count(*) OVER site AS is_bad
    FROM tries WINDOW site AS (PARTITION BY chrom, pos)
)
SELECT cohort, file_name, count(*) FILTER (NOT is_bad) AS n_tried,
    count(*) FILTER (NOT is_bad AND failed) AS n_failed,
    coalesce(sum(n) FILTER (NOT is_bad), 0)::BIGINT AS het_count,
    coalesce(sum(n) FILTER (is_bad), 0)::BIGINT AS het_removed, 10 * n_failed > n_tried AS low_call_rate
FROM variant_files LEFT JOIN labelled USING (cohort, file_name) GROUP BY cohort, file_name
