WITH people AS (
    SELECT * FROM file_owners WHERE ancestry NOT IN (FROM missing_markers)
), held AS (
    SELECT * FROM held_sites JOIN people USING (cohort, file_name)
), common AS (
    SELECT chrom, pos FROM held GROUP BY ALL HAVING 20 * count(*) >= (SELECT count(*) FROM people)
), wanted AS (
    SELECT * FROM common, (SELECT ancestry, count(*) AS n_people FROM people GROUP BY ALL)
)
SELECT chrom, pos, ancestry, n_people, count(file_name) AS n_holders, n_holders / n_people AS het_share
FROM wanted LEFT JOIN held USING (chrom, pos, ancestry) GROUP BY chrom, pos, ancestry, n_people
