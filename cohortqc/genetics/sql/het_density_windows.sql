SELECT cohort, chrom, (pos // 250000 - back) * 250000 AS window_start, count(*) AS n_calls,
    count(DISTINCT pos) AS n_sites, count(DISTINCT file_name) AS n_files,
    count(*) / max(cohort_files) AS calls_per_file
FROM decoded_records
JOIN (SELECT cohort, count(*) AS cohort_files FROM variant_files GROUP BY ALL) USING (cohort),
    range(4) steps(back)
WHERE passes AND pos // 250000 >= back GROUP BY ALL
