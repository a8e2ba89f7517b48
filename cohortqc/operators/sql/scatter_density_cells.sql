WITH scaled AS (
    SELECT *, row_number() OVER () AS point,
        coalesce((x - min(x) OVER plot) / nullif(max(x) OVER plot - min(x) OVER plot, 0), 0) AS across,
        coalesce((het_count - min(het_count) OVER plot)
            / nullif(max(het_count) OVER plot - min(het_count) OVER plot, 0), 0) AS up
    FROM scatter_series WINDOW plot AS (PARTITION BY x_measure)
), placed AS (
    SELECT *, least(floor(across * 2 ** level), 2 ** level - 1)::INT AS cell_x,
        least(floor(up * 2 ** level), 2 ** level - 1)::INT AS cell_y
    FROM (SELECT *, unnest(range(11))::INT AS level FROM scaled)
), undivided AS (
    FROM placed QUALIFY level = 10 OR count(*) OVER (PARTITION BY x_measure, level, cell_x, cell_y) = 1
), leaves AS (
    SELECT *, count(*) OVER (PARTITION BY x_measure, level, cell_x, cell_y, cohort) AS of_cohort
    FROM undivided QUALIFY level = min(level) OVER (PARTITION BY point)
)
SELECT x_measure, level, cell_x, cell_y, count(*) AS n, count(DISTINCT cohort) AS n_cohorts,
    first(cohort ORDER BY of_cohort DESC, cohort) AS top_cohort, avg(x) AS mean_x, avg(het_count) AS mean_y
FROM leaves GROUP BY ALL
