WITH RECURSIVE links AS (
    SELECT [cohort_a, file_a] AS one, [cohort_b, file_b] AS other FROM related_file_pairs
    UNION ALL SELECT [cohort_b, file_b], [cohort_a, file_a] FROM related_file_pairs
), reached AS (
    SELECT cohort, file_name, [cohort, file_name] AS member FROM variant_files
    UNION SELECT cohort, file_name, other FROM reached JOIN links ON one = member
)
SELECT cohort, file_name, min(member)[1] AS family_cohort, min(member)[2] AS family_file,
    count(*) AS family_size, count(DISTINCT member[1]) AS n_cohorts
FROM reached GROUP BY ALL
