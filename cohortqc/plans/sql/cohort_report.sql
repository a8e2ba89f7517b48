SELECT cohort, measure, o.cohort_order, s.* EXCLUDE (cohort, measure)
FROM cohort_summary s LEFT JOIN cohort_order o USING (cohort)
