WITH arrivals AS (
    SELECT cohort, row_no, date_trunc('quarter', delivered_at AT TIME ZONE 'UTC')::DATE AS batch_start,
        count(*) AS n_new, max(coalesce(het_count, 0)) AS new_count
    FROM samples JOIN prefix_matches USING (cohort, sample_id)
    JOIN input_files USING (cohort, file_name) LEFT JOIN filter_funnel USING (cohort, file_name)
    WHERE starts_with(cohort, 'Cohort_')
    GROUP BY ALL
), states AS (
    SELECT cohort, row_no, batch_start,
        CASE WHEN sum(n_new) OVER history = 1 THEN 'NORMAL' ELSE 'MULTIPLE_MATCH' END AS note,
        CASE WHEN sum(n_new) OVER history = 1 THEN new_count END AS het_count
    FROM arrivals WINDOW history AS (PARTITION BY cohort, row_no ORDER BY batch_start)
)
SELECT cohort, row_no, batch_start, lag(note, 1, 'MISSING') OVER earlier AS old_note, note,
    lag(het_count) OVER earlier AS old_het_count, het_count
FROM states WINDOW earlier AS (PARTITION BY cohort, row_no ORDER BY batch_start)
QUALIFY old_note <> note
