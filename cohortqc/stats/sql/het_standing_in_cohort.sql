SELECT cohort, sample_id, het_count,
    (rank() OVER rising - 1 + count(*) OVER rising) / 2 / count(*) OVER whole AS percentile,
    (het_count - median(het_count) OVER whole) / nullif(1.4826 * mad(het_count) OVER whole, 0) AS robust_z
FROM coerce_numeric WHERE cohort IS NOT NULL AND het_count IS NOT NULL
WINDOW whole AS (PARTITION BY cohort), rising AS (PARTITION BY cohort ORDER BY het_count)
