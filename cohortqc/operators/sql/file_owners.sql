-- Each claimed file with the first sheet row that claims it.
SELECT * FROM matched_rows WHERE note = 'NORMAL'
QUALIFY row_number() OVER (PARTITION BY cohort, file_name ORDER BY row_no) = 1
