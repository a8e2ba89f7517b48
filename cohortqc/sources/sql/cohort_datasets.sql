SELECT cohort AS dataset, * EXCLUDE (row_no) FROM cohort_table
