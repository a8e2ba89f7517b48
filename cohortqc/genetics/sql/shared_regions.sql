WITH taking_part AS (
    SELECT *, count(*) OVER () AS n_taking_part
    FROM (SELECT DISTINCT cohort, file_name FROM decoded_records WHERE block_end IS NOT NULL)
), good AS (
    SELECT cohort, file_name, n_taking_part, chrom, pos, coalesce(block_end, pos) AS last_pos
    FROM (SELECT *, if(is_variant, dp, coalesce(min_dp, dp)) AS least_depth FROM decoded_records)
    JOIN taking_part USING (cohort, file_name)
    WHERE pos <= coalesce(block_end, pos) AND NOT no_call AND quality >= 30
      AND regexp_full_match(least_depth, '[0-9]+') AND try_cast(least_depth AS DOUBLE) > 20
), edges AS (
    SELECT DISTINCT n_taking_part, chrom, unnest([pos, last_pos + 1]) AS start_pos FROM good
), judged AS (
    SELECT e.chrom, start_pos,
        2 * count(DISTINCT cohort || '/' || file_name) >= min(e.n_taking_part) AS is_shared
    FROM edges e LEFT JOIN good g ON e.chrom = g.chrom AND start_pos BETWEEN pos AND last_pos
    GROUP BY ALL
), changes AS (
    FROM judged
    QUALIFY is_shared IS DISTINCT FROM lag(is_shared) OVER (PARTITION BY chrom ORDER BY start_pos)
)
SELECT chrom, start_pos, lead(start_pos) OVER (PARTITION BY chrom ORDER BY start_pos) - 1 AS end_pos
FROM changes QUALIFY is_shared
