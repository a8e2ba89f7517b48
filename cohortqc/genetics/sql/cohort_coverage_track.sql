WITH taking_part AS (
    SELECT *, count(*) OVER (PARTITION BY cohort) AS n_taking_part
    FROM (SELECT DISTINCT cohort, file_name FROM decoded_records WHERE block_end IS NOT NULL)
), good AS (
    SELECT cohort, file_name, n_taking_part, chrom, pos, coalesce(block_end, pos) AS last_pos
    FROM (SELECT *, if(is_variant, dp, coalesce(min_dp, dp)) AS least_depth FROM decoded_records)
    JOIN taking_part USING (cohort, file_name)
    WHERE pos <= coalesce(block_end, pos) AND NOT no_call AND quality >= 30
      AND regexp_full_match(least_depth, '[0-9]+') AND try_cast(least_depth AS DOUBLE) > 20
), edges AS (
    SELECT DISTINCT cohort, n_taking_part, chrom, unnest([pos, last_pos + 1]) AS start_pos FROM good
), counted AS (
    SELECT e.*, count(DISTINCT file_name) AS n_files
    FROM edges e LEFT JOIN good g
      ON e.cohort = g.cohort AND e.chrom = g.chrom AND start_pos BETWEEN pos AND last_pos
    GROUP BY ALL
), changes AS (
    FROM counted
    QUALIFY n_files IS DISTINCT FROM lag(n_files) OVER (PARTITION BY cohort, chrom ORDER BY start_pos)
)
SELECT cohort, chrom, start_pos,
    lead(start_pos) OVER (PARTITION BY cohort, chrom ORDER BY start_pos) - 1 AS end_pos,
    n_files, n_files / n_taking_part AS share
FROM changes QUALIFY n_files > 0
