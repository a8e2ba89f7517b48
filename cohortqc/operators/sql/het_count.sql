SELECT cohort, file_name, het_count FROM filter_funnel
