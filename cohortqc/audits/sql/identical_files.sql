WITH contents AS (
    SELECT cohort, file_name, string_agg(line, chr(10) ORDER BY line_no) AS content,
        count(*) AS n_records
    FROM decoded_records GROUP BY ALL
)
SELECT cohort, file_name, (min([cohort, file_name]) OVER twins)[1] AS first_cohort,
    (min([cohort, file_name]) OVER twins)[2] AS first_file, count(*) OVER twins AS group_size, n_records
FROM contents WINDOW twins AS (PARTITION BY content) QUALIFY group_size > 1
