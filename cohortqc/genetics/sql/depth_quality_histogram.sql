WITH bins AS (
    SELECT cohort,
        (CASE WHEN depth IS NULL THEN -1 ELSE least(floor(depth / 5) * 5, 100) END)::INT AS dp_bin,
        (CASE WHEN quality IS NULL THEN -1 ELSE least(floor(quality / 10) * 10, 100) END)::INT AS gq_bin,
        count(*) AS n_calls
    FROM decoded_records WHERE is_het GROUP BY ALL
)
SELECT *, n_calls / sum(n_calls) OVER (PARTITION BY cohort) AS share FROM bins
