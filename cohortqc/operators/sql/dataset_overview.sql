SELECT count(*) AS n_rows, 6::BIGINT AS n_columns, count(DISTINCT sample_id) AS n_samples,
    count(DISTINCT [cohort]) AS n_cohorts
FROM published_rows
