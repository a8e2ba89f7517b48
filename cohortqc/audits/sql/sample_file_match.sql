SELECT cohort, sample_id, file_name, count(*) OVER (PARTITION BY cohort, sample_id) AS id_matches,
    count(*) OVER (PARTITION BY cohort, file_name) AS file_claims,
    substr(file_name, length(sample_id) + 1, 1) IN ('.', '_') AS whole_id
FROM prefix_matches
