WITH names AS (
    SELECT run_id, count(*) AS n_expected, count(*) FILTER (NOT done) AS n_pending
    FROM (SELECT DISTINCT run_id, file_name, done FROM work_list)
    WHERE NOT regexp_matches(file_name, '[\t-\r\x1c-\x1f\x85\pZ]') GROUP BY ALL
), endings AS (
    SELECT run_id, max(line_no) AS last_line_no, starts_with(max_by(line, line_no), '[ERROR]') AS failed
    FROM run_logs GROUP BY ALL
)
FROM names JOIN endings USING (run_id) WHERE n_pending > 0
