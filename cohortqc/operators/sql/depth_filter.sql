SELECT cohort, file_name, line_no, gt, dp, gq FROM decoded_records WHERE depth > 20
