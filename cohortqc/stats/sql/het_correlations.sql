WITH ranked AS (
    SELECT *,
        rank() OVER by_x + count(*) OVER by_x AS x_rank, rank() OVER by_y + count(*) OVER by_y AS y_rank
    FROM scatter_series
    WINDOW by_x AS (PARTITION BY cohort, x_measure ORDER BY x),
        by_y AS (PARTITION BY cohort, x_measure ORDER BY het_count)
)
SELECT cohort, x_measure, count(*) AS n, nullif(corr(x, het_count), 'nan') AS pearson,
    nullif(corr(x_rank, y_rank), 'nan') AS spearman
FROM ranked GROUP BY ALL
