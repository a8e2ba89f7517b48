SELECT run_id, gz_file, * EXCLUDE (run_id, gz_file) FROM run_log_scan
QUALIFY row_number() OVER (PARTITION BY run_id, gz_file ORDER BY line_no DESC) = 1
