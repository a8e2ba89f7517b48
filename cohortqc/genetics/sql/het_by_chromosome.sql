WITH counted AS (
    SELECT cohort, file_name, chrom, count(*) FILTER (passes) AS het_count
    FROM variant_files JOIN (SELECT DISTINCT cohort, chrom FROM decoded_records) USING (cohort)
    LEFT JOIN decoded_records USING (cohort, file_name, chrom)
    GROUP BY ALL
)
SELECT *, avg(het_count) OVER (PARTITION BY cohort, chrom) AS cohort_mean,
    het_count / nullif(sum(het_count) OVER (PARTITION BY cohort, file_name), 0) AS file_share
FROM counted
