WITH sites AS (
    SELECT chrom, pos, count(*) AS holders, count(DISTINCT cohort) AS cohorts FROM held_sites GROUP BY ALL
)
SELECT cohort, file_name, count(holders) AS n_sites, count(*) FILTER (holders = 1) AS n_private,
    count(*) FILTER (holders BETWEEN 2 AND 10) AS n_rare, count(*) FILTER (holders > 10) AS n_common,
    count(*) FILTER (holders > 1 AND cohorts = 1) AS n_cohort_only
FROM variant_files LEFT JOIN held_sites USING (cohort, file_name) LEFT JOIN sites USING (chrom, pos)
GROUP BY ALL
