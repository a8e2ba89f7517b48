SELECT cohort, regexp_replace(file_name, '\.gz$', '') || '.het_dp20_gq30.gz' AS filtered_gz_file,
    out_line_no AS line_no, line
FROM filtered_variants
