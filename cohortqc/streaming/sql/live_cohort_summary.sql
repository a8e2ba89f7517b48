SELECT grouping(cohort) = 1 AS is_total, cohort, measure, count(*) AS n, avg(value) AS mean,
    stddev_samp(value) AS std, min(value) AS min, max(value) AS max
FROM measure_values GROUP BY GROUPING SETS ((cohort, measure), (measure))
