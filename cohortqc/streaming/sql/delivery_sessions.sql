WITH gaps AS (
    SELECT *, epoch_us(modified_at) - lag(epoch_us(modified_at))
        OVER (PARTITION BY cohort ORDER BY modified_at) AS gap
    FROM input_files WHERE ends_with(file_name, '.gz')
), numbered AS (
    SELECT *, count(*) FILTER (gap > 24 * 3600e6) OVER (PARTITION BY cohort ORDER BY modified_at) AS no
    FROM gaps
)
SELECT cohort, min(modified_at) AS first_modified, max(modified_at) AS last_modified,
    count(*) AS n_files, sum(size_bytes)::BIGINT AS total_bytes,
    count(*) FILTER (epoch_us(delivered_at) - epoch_us(modified_at) > 48 * 3600e6) AS n_late
FROM numbered GROUP BY cohort, no
