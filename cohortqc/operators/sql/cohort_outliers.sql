SELECT cohort, measure, sample_id, value, CASE WHEN value < q1 THEN 'low' ELSE 'high' END AS side
FROM measure_values JOIN cohort_box_stats USING (cohort, measure)
WHERE value < whisker_low OR value > whisker_high
