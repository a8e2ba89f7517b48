SELECT cohort, measure, n, q1, median, q3,
    least(q1, min(value) FILTER (value >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
    greatest(q3, max(value) FILTER (value <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
    count(*) FILTER (value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM measure_values JOIN cohort_summary USING (cohort, measure)
GROUP BY cohort, measure, n, q1, median, q3
