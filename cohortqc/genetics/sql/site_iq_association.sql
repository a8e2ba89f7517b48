WITH people AS (
    SELECT cohort, file_name, number AS score FROM file_owners JOIN cell_numbers ON cell = iq
    WHERE number BETWEEN 0 AND 250
), held AS (
    SELECT *, true AS holds FROM held_sites SEMI JOIN people USING (cohort, file_name)
), compared AS (
    SELECT chrom, pos, count(holds) AS n_holders, count(*) - count(holds) AS n_others,
        avg(score) FILTER (holds) AS mean_holders, avg(score) FILTER (holds IS NULL) AS mean_others,
        var_pop(score) FILTER (holds) AS var_holders, var_pop(score) FILTER (holds IS NULL) AS var_others
    FROM (SELECT * FROM people, (SELECT chrom, pos FROM held GROUP BY ALL HAVING count(*) >= 5))
    LEFT JOIN held USING (cohort, file_name, chrom, pos)
    GROUP BY ALL
)
SELECT * EXCLUDE (var_holders, var_others), (mean_holders - mean_others) / nullif(sqrt(
    (n_holders * var_holders + n_others * var_others) / (n_holders + n_others - 2)
    * (1 / n_holders + 1 / n_others)), 0) AS t_value
FROM compared WHERE n_others >= 5
