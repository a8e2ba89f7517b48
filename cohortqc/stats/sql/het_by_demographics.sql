SELECT grouping(cohort, ancestry, age_decade)::INT AS level, cohort, ancestry, age_decade, count(*) AS n,
    avg(het_count) AS mean, stddev_samp(het_count) AS std, min(het_count) AS min, max(het_count) AS max
FROM (
    SELECT *, CASE WHEN age >= 0 AND age < 130 THEN (floor(age / 10) * 10)::INT END AS age_decade
    FROM coerce_numeric WHERE het_count IS NOT NULL
)
GROUP BY CUBE (cohort, ancestry, age_decade) HAVING n > 0
