WITH shared AS (
    SELECT run_id, string_split(gz_file, '/')[-1] AS file_name, count(DISTINCT gz_file) AS n_paths,
        count(*) AS n_rows
    FROM normalize_missing GROUP BY ALL HAVING n_paths > 1
)
SELECT s.*, count(line_no) AS n_entries, min(het_count) AS min_het_count,
    max(het_count) AS max_het_count
FROM shared s LEFT JOIN run_log_scan e ON e.run_id = s.run_id AND e.gz_file = s.file_name
GROUP BY ALL
