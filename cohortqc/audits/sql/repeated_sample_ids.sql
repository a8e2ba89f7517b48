SELECT sample_id, count(*) AS n_rows, count(DISTINCT cohort) AS n_cohorts,
    max(in_cohort) AS most_in_one_cohort, count(DISTINCT (age, ancestry, iq, het_count)) AS n_versions
FROM (SELECT *, count(*) OVER (PARTITION BY sample_id, cohort) AS in_cohort FROM coerce_numeric)
WHERE sample_id IS NOT NULL GROUP BY ALL HAVING n_rows > 1
