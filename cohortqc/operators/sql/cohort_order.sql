SELECT cohort, row_number() OVER (ORDER BY cohort) AS cohort_order
FROM (SELECT DISTINCT cohort FROM published_rows WHERE cohort IS NOT NULL)
