WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
        count(*) OVER (PARTITION BY measure, value) AS ties,
        avg(value) OVER (PARTITION BY measure) AS grand_mean
    FROM measure_values WHERE cohort IS NOT NULL WINDOW rising AS (PARTITION BY measure ORDER BY value)
), cohorts AS (
    SELECT measure, count(*) AS size, count(*) * pow(avg(value - grand_mean), 2) AS among,
        count(*) * var_pop(value) AS inside, pow(sum(mean_rank), 2) / count(*) AS rank_term,
        sum(pow(ties, 2) - 1) AS tie_term, max(ties) AS most_ties
    FROM ranked GROUP BY measure, cohort
), sums AS (
    SELECT measure, sum(size)::BIGINT AS n, count(*) AS n_cohorts, sum(among) AS among,
        sum(inside) AS inside, sum(rank_term) AS rank_term, sum(tie_term) AS tie_term,
        count(*) > 1 AND max(most_ties) < sum(size) AS testable
    FROM cohorts GROUP BY measure
)
SELECT measure, n, n_cohorts, CASE WHEN testable THEN among / (among + inside) END AS eta_squared,
    CASE WHEN testable AND inside > 0 THEN among / (n_cohorts - 1) / (inside / (n - n_cohorts)) END
        AS f_value,
    CASE WHEN testable THEN (12 * rank_term / n / (n + 1) - 3 * (n + 1)) / (1 - tie_term / (pow(n, 3) - n))
        END AS h_value
FROM sums
