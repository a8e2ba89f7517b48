WITH rare AS (
    SELECT *, count(*) OVER (PARTITION BY cohort, file_name) AS n_rare
    FROM (SELECT * FROM held_sites QUALIFY count(*) OVER (PARTITION BY chrom, pos) <= 10)
)
SELECT a.cohort AS cohort_a, a.file_name AS file_a, b.cohort AS cohort_b, b.file_name AS file_b,
    count(*) AS n_shared, max(a.n_rare) AS rare_a, max(b.n_rare) AS rare_b,
    n_shared / least(rare_a, rare_b) AS overlap
FROM rare a JOIN rare b USING (chrom, pos) WHERE [a.cohort, a.file_name] < [b.cohort, b.file_name]
GROUP BY 1, 2, 3, 4 HAVING n_shared >= 5
