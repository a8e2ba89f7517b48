WITH per_run AS (
    SELECT cohort, sample_id, run_id, max(het_count) AS het_count FROM merge_run_counts
    WHERE cohort IS NOT NULL AND sample_id IS NOT NULL AND het_count IS NOT NULL GROUP BY ALL
)
SELECT cohort, sample_id, run_id, lag(run_id) OVER history AS previous_run_id, het_count,
    lag(het_count) OVER history AS previous_het_count, het_count - previous_het_count AS difference
FROM per_run WINDOW history AS (PARTITION BY cohort, sample_id ORDER BY run_id)
QUALIFY difference <> 0
