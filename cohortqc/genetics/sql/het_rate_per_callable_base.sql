WITH good AS (
    SELECT *, coalesce(block_end, pos) AS last_pos
    FROM (SELECT *, if(is_variant, dp, coalesce(min_dp, dp)) AS least_depth FROM decoded_records)
    WHERE pos <= coalesce(block_end, pos) AND NOT no_call AND quality >= 30
      AND regexp_full_match(least_depth, '[0-9]+') AND try_cast(least_depth AS DOUBLE) > 20
), edges AS (
    SELECT cohort, file_name, chrom, unnest([pos, last_pos + 1]) AS edge, unnest([1, -1]) AS step FROM good
), stretches AS (
    SELECT cohort, file_name, lead(edge) OVER along - edge AS bases, sum(step) OVER along AS cover
    FROM edges WINDOW along AS (PARTITION BY cohort, file_name, chrom ORDER BY edge)
), lengths AS (
    SELECT cohort, file_name, sum(bases)::BIGINT AS bases FROM stretches WHERE cover > 0 GROUP BY ALL
), hets AS (
    SELECT cohort, file_name, count(DISTINCT (chrom, pos)) AS n FROM good WHERE is_variant AND is_het
    GROUP BY ALL
)
SELECT cohort, file_name, coalesce(bases, 0) AS callable_bases, coalesce(n, 0) AS het_sites,
    1e6 * het_sites / bases AS het_per_mb
FROM (SELECT DISTINCT cohort, file_name FROM decoded_records WHERE block_end IS NOT NULL)
LEFT JOIN lengths USING (cohort, file_name) LEFT JOIN hets USING (cohort, file_name)
